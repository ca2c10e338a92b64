"""The chase worklist, its filters, work queues and per-point summaries.

The worklist is every latest-snapshot parcel with a delivery point, with
overdue days, dwell, dwell band ('Sem data' when undated), urgency and a
display label for the incident reason.  Besides the 17 report columns it
carries ``is_alert``, ``alert_label`` and ``not_chased`` from the incident
rules, which the filters and summaries below use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.functions.dates import ColumnOrDate
from dwellwatch.functions.labels import (count_where, has_courier, needs_attention,
                                         severity, urgency_label)
from dwellwatch.operators.incidents import with_reason_flags, with_reason_label
from dwellwatch.operators.ranking import ordered_positions
from dwellwatch.operators.views import (attach_supervisor, latest_date, latest_snapshot,
                                        with_ages)

WORKLIST_COLUMNS = ("point", "supervisor", "status", "courier", "waybill", "dest_city",
                    "dest_state", "due_at", "last_scan_at", "last_scan", "reason",
                    "days_overdue", "days_at_point", "band", "urgency", "reason_label",
                    "has_courier")
_HELPER_COLUMNS = ("is_alert", "alert_label", "not_chased")
_SOURCE_COLUMNS = ("point", "status", "courier", "waybill", "dest_city", "dest_state",
                   "due_at", "last_scan_at", "last_scan", "reason", "inbound_at",
                   "snapshot_date")


def worklist(parcels: DataFrame, supervisors: DataFrame, incident_rules: DataFrame,
             as_of: ColumnOrDate | None = None, latest: ColumnOrDate | None = None) -> DataFrame:
    """Latest-snapshot parcels with a point, labelled for chasing (all states, all reasons).

    ``as_of`` defaults to the latest snapshot date.
    """
    if latest is None:
        latest = latest_date(parcels)
    if as_of is None:
        as_of = latest
    base = latest_snapshot(parcels, latest).where(F.col("point").isNotNull()).select(*_SOURCE_COLUMNS)
    aged = with_ages(base, as_of, undated_band=rules.UNDATED_BAND)
    with_sup = attach_supervisor(aged, supervisors)
    flagged = with_reason_label(with_reason_flags(with_sup, incident_rules), incident_rules)
    return flagged.select(
        *[c for c in WORKLIST_COLUMNS if c not in ("urgency", "has_courier")],
        urgency_label("days_overdue").alias("urgency"),
        has_courier("courier").alias("has_courier"),
        *_HELPER_COLUMNS).select(*WORKLIST_COLUMNS, *_HELPER_COLUMNS)


def report_columns(df: DataFrame, *extra: str) -> DataFrame:
    """The 17 worklist report columns, plus ``extra`` ones."""
    return df.select(*WORKLIST_COLUMNS, *extra)


def chaseable(wl: DataFrame) -> DataFrame:
    """Drop parcels whose reason is exactly a reason not to be chased (closed losses)."""
    return wl.where(~F.col("not_chased"))


def by_supervisors(wl: DataFrame, names: Sequence[str] | Column) -> DataFrame:
    """Keep parcels of the given supervisors; an empty list keeps everything.

    ``names`` may be a Python list or an array Column (for example a scalar
    subquery over the supervisor table).
    """
    if isinstance(names, Column):
        return wl.where((F.size(names) == 0) | F.array_contains(names, F.col("supervisor")))
    names = list(names)
    return wl.where(F.col("supervisor").isin(*names)) if names else wl


def first_supervisors(supervisors: DataFrame, n: int) -> Column:
    """The ``n`` smallest distinct supervisor names (binary order), as an array Column."""
    names = (supervisors.where(F.col("supervisor").isNotNull())
             .select("supervisor").distinct().orderBy("supervisor").limit(n))
    return names.agg(F.coalesce(F.array_sort(F.collect_list("supervisor")),
                                F.array().cast("array<string>"))).scalar()


def by_bands(wl: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Keep parcels in the given dwell bands; an empty list keeps everything."""
    bands = list(bands)
    return wl.where(F.col("band").isin(*bands)) if bands else wl


def min_overdue(wl: DataFrame, n: int) -> DataFrame:
    """Keep parcels at least ``n`` days overdue (no deadline counts as 0); n = 0 keeps all."""
    if n <= 0:
        return wl
    return wl.where(F.coalesce(F.col("days_overdue"), F.lit(0)) >= n)


def anomalies(wl: DataFrame) -> DataFrame:
    """Keep parcels whose status mentions an anomaly, ignoring case."""
    return wl.where(F.coalesce(F.col("status").ilike("%anomalia%"), F.lit(False)))


def filtered(wl: DataFrame, supervisors: Sequence[str] | Column = (), bands: Sequence[str] = (),
             overdue_at_least: int = 0, anomalies_only: bool = False) -> DataFrame:
    """All chase filters at once; they commute."""
    out = min_overdue(by_bands(by_supervisors(wl, supervisors), bands), overdue_at_least)
    return anomalies(out) if anomalies_only else out


def queue_of() -> Column:
    """The work queue of a worklist row: courier first, then by exact status."""
    q = F.when(F.col("has_courier"), F.lit(rules.COURIER_QUEUE))
    for status, name in rules.STATUS_QUEUES:
        q = q.when(F.col("status") == status, F.lit(name))
    return q.otherwise(F.lit(rules.OTHER_QUEUE))


def work_queues(wl: DataFrame) -> DataFrame:
    """Add the disjoint work ``queue`` of every row."""
    return wl.withColumn("queue", queue_of())


def queue_counts(queued: DataFrame) -> DataFrame:
    """Rows per queue, all six queues present (zeros included)."""
    wide = queued.agg(*[count_where(F.col("queue") == q).alias(q) for q in rules.ALL_QUEUES])
    entries = F.array(*[F.struct(F.lit(q).alias("queue"), F.col(q).alias("n"))
                        for q in rules.ALL_QUEUES])
    return wide.select(F.inline(entries))


def chase_queues(queued: DataFrame) -> DataFrame:
    """Rows of the five chase queues (the remainder queue is not chased)."""
    return queued.where(F.col("queue") != rules.OTHER_QUEUE)


def worklist_kpis(wl: DataFrame) -> DataFrame:
    """Total, with and without courier, needing attention and alert-reason parcels."""
    return (wl.agg(F.count(F.lit(1)).alias("total"),
                   count_where(F.col("has_courier")).alias("with_courier"),
                   count_where(needs_attention("band")).alias("n_attention"),
                   count_where(F.col("is_alert")).alias("n_alert"))
            .select("total", "with_courier",
                    (F.col("total") - F.col("with_courier")).alias("without_courier"),
                    "n_attention", "n_alert"))


PIVOT_BANDS = tuple(zip(rules.BAND_COLUMNS + ("undated",), rules.DWELL_BANDS + (rules.UNDATED_BAND,)))


def point_band_pivot(wl: DataFrame) -> DataFrame:
    """Per point: parcels per band (undated included), total, supervisor and courier split.

    One ``groupBy(point)`` computes all the conditional counts; points are
    then numbered by total in range partitions, so no task ranks them all.
    """
    has_wb = F.col("waybill").isNotNull()
    # The supervisor is joined per point, so grouping by (point, supervisor)
    # gives the point groups while keeping a hash aggregate (a string min
    # would force a sort-based one over all rows).
    wide = wl.groupBy("point", "supervisor").agg(
        *[count_where(has_wb & (F.col("band") == b)).alias(c) for c, b in PIVOT_BANDS],
        count_where(F.col("has_courier")).alias("with_courier"),
        count_where(~F.col("has_courier")).alias("without_courier"))
    wide = wide.withColumn("total", sum(F.col(c) for c, _ in PIVOT_BANDS))
    return (wide.transform(ordered_positions, [], [F.desc("total"), F.asc_nulls_first("point"),
                                                   F.asc_nulls_first("supervisor")], "rank")
        .select("point", *[c for c, _ in PIVOT_BANDS], "total", "supervisor",
                "with_courier", "without_courier", "rank"))


def point_summary(queued: DataFrame) -> DataFrame:
    """Per chase queue and point: parcels, supervisor, critical count, oldest dwell,
    severity colour and whether the point is shown expanded."""
    critical = F.coalesce(F.col("days_overdue"), F.lit(0)) >= rules.CRITICAL_OVERDUE_DAYS
    agg = chase_queues(queued).groupBy("queue", "point", F.col("supervisor").alias("_sup")).agg(
        F.count(F.lit(1)).alias("total"),
        count_where(critical).alias("critical"),
        F.max("days_at_point").alias("max_days_at_point"))
    return agg.select(
        "queue", "point", "total",
        F.coalesce(F.col("_sup"), F.lit(rules.NO_SUPERVISOR)).alias("supervisor"),
        "critical", "max_days_at_point",
        severity("critical", "total").alias("severity"),
        (F.col("total") >= rules.EXPAND_FROM).alias("expanded"))


def point_alert_summary(queued: DataFrame) -> DataFrame:
    """Per chase queue and point with alerts: alert count and 'label (kx)' items.

    Labels are counted first per (queue, point, label); the second level
    gathers at most one entry per alert label, so the list stays tiny.
    """
    per_label = (chase_queues(queued).where(F.col("is_alert"))
                 .groupBy("queue", "point", "reason_label").agg(F.count(F.lit(1)).alias("k")))
    items = F.array_sort(F.collect_list(F.struct((-F.col("k")).alias("neg_k"),
                                                 F.col("reason_label").alias("label"))))
    text = F.transform(items, lambda e: F.format_string("%s (%dx)", e["label"], -e["neg_k"]))
    return per_label.groupBy("queue", "point").agg(
        F.sum("k").cast("long").alias("n_alert"), F.array_join(text, ", ").alias("summary"))


def courier_summary(queued: DataFrame) -> DataFrame:
    """Courier queue per point and courier: parcels, oldest dwell, alerts, point total."""
    per_courier = (queued.where(F.col("queue") == rules.COURIER_QUEUE)
                   .groupBy("point", "courier").agg(
                       F.count(F.lit(1)).alias("n"),
                       F.max("days_at_point").alias("max_days_at_point"),
                       count_where(F.col("is_alert")).alias("n_alert")))
    return per_courier.withColumn("point_n", F.sum("n").over(Window.partitionBy("point"))
                                  .cast("long")).select(
        "point", "courier", "n", "max_days_at_point", "point_n", "n_alert")


def courier_workload(wl: DataFrame) -> DataFrame:
    """Per courier (exact name) across points: parcels, points, oldest dwell,
    attention and alert cases, for balancing routes."""
    per_point = wl.where(F.col("has_courier")).groupBy("courier", "point").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.max("days_at_point").alias("max_days_at_point"),
        count_where(needs_attention("band")).alias("n_attention"),
        count_where(F.col("is_alert")).alias("n_alert"))
    return per_point.groupBy("courier").agg(
        F.sum("parcels").cast("long").alias("parcels"),
        F.count("point").alias("points"),
        F.max("max_days_at_point").alias("max_days_at_point"),
        F.sum("n_attention").cast("long").alias("n_attention"),
        F.sum("n_alert").cast("long").alias("n_alert"))
