"""The parcel views every report starts from.

``latest_snapshot`` keeps the parcels seen by the most recent load;
``current_view`` adds the supervisor and the ages at a report date (the
'total' mode); ``active_view`` drops resolved incidents (the default mode);
``regional_scope`` keeps delivery points in the monitored states and
``facet_filter`` applies the optional overview filters.

All views keep the parcel table's named columns so Catalyst can prune the
scan to the handful of columns a report reads; ``to_payload`` builds the
87-element payload array only where a result asks for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.functions.dates import ColumnOrDate, as_date_column, days_since
from dwellwatch.functions.labels import dwell_band, idle_band, needs_attention
from dwellwatch.sources.tables import LINEAGE_COLUMNS

AGE_COLUMNS = ("days_at_point", "days_idle", "days_overdue", "band")
VIEW_EXTRA_COLUMNS = ("supervisor",) + AGE_COLUMNS


def latest_date(parcels: DataFrame) -> Column:
    """The parcel table's most recent snapshot date, as a scalar subquery."""
    return parcels.select(F.max("snapshot_date")).scalar()


def latest_snapshot(parcels: DataFrame, latest: ColumnOrDate | None = None) -> DataFrame:
    """Parcels whose snapshot date is the table-wide maximum (taken before any filter).

    ``latest`` is that maximum when the caller already knows it; as a literal
    it is pushed into the scan, where Parquet statistics skip older row groups.
    """
    latest = latest_date(parcels) if latest is None else as_date_column(latest)
    return parcels.where(F.col("snapshot_date") == latest)


def with_ages(df: DataFrame, as_of: ColumnOrDate, undated_band: str | None = None) -> DataFrame:
    """Add dwell, idle and overdue days at ``as_of`` and the dwell band.

    Dwell is counted from ``inbound_at`` and is NULL for placeholders starting
    with ``--``; idle is counted from ``last_scan_at``, overdue from
    ``due_at`` (negative before the deadline).
    """
    as_of = as_date_column(as_of)
    inbound = F.col("inbound_at")
    return (df.withColumns({
        "days_at_point": F.when(inbound.startswith("--"), F.lit(None).cast("int"))
                          .otherwise(days_since(inbound, as_of)),
        "days_idle": days_since("last_scan_at", as_of),
        "days_overdue": days_since("due_at", as_of),
    }).withColumn("band", dwell_band("days_at_point", undated_band)))


def supervisor_by_point(supervisors: DataFrame) -> DataFrame:
    """One supervisor per point: the smallest non-NULL name, exact point text.

    The result has one row per delivery point, so it is small whatever the
    parcel volume and the join below is planned as a broadcast hash join.
    """
    return (supervisors.where(F.col("supervisor").isNotNull())
            .groupBy("point").agg(F.min("supervisor").alias("supervisor")))


def attach_supervisor(df: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Left-join each parcel to its point's supervisor (NULL when none)."""
    sup = supervisor_by_point(supervisors).withColumnRenamed("point", "_sup_point")
    return (df.join(sup, df["point"] == sup["_sup_point"], "left").drop("_sup_point"))


def current_view(parcels: DataFrame, supervisors: DataFrame, as_of: ColumnOrDate | None = None,
                 undated_band: str | None = None, latest: ColumnOrDate | None = None) -> DataFrame:
    """Latest-snapshot parcels with supervisor, ages and dwell band ('total' mode).

    ``as_of`` defaults to the latest snapshot date.
    """
    if latest is None:
        latest = latest_date(parcels)
    if as_of is None:
        as_of = latest
    return attach_supervisor(with_ages(latest_snapshot(parcels, latest), as_of, undated_band),
                             supervisors)


def resolved_reasons(incident_rules: DataFrame) -> DataFrame:
    """Reasons of incidents that are already settled (hidden from the active view).

    Used only in an anti join, where repeated reasons change nothing.
    """
    return incident_rules.where(F.col("resolved")).select(F.col("reason").alias("_resolved"))


def active_view(view: DataFrame, incident_rules: DataFrame) -> DataFrame:
    """Drop parcels whose reason exactly equals a resolved reason; NULL reasons stay."""
    res = resolved_reasons(incident_rules)
    return view.join(res, view["reason"] == res["_resolved"], "left_anti")


def regional_scope(view: DataFrame, states: Sequence[str] = rules.REGION_STATES) -> DataFrame:
    """Parcels whose entry point's state is one of ``states`` (exact, case-sensitive)."""
    return view.where(F.col("point_state").isin(*states))


FACETS = ("point_state", "point", "supervisor", "status", "merchant", "client")


def facet_filter(view: DataFrame, **facets: Sequence[str]) -> DataFrame:
    """Keep rows matching every non-empty facet list; an empty list does not filter."""
    unknown = set(facets) - set(FACETS)
    if unknown:
        raise ValueError(f"unknown facets: {sorted(unknown)}")
    for name in FACETS:
        values = list(facets.get(name) or ())
        if values:
            view = view.where(F.col(name).isin(*values))
    return view


def parcel_ages(parcels: DataFrame, as_of: ColumnOrDate | None = None) -> DataFrame:
    """Per-parcel ages, bands and attention flag at ``as_of`` over every snapshot date."""
    if as_of is None:
        as_of = latest_date(parcels)
    aged = with_ages(parcels, as_of)
    return aged.select(
        "waybill", "days_at_point", "days_idle", "days_overdue", "band",
        idle_band("days_idle").alias("idle_band"),
        needs_attention("band").alias("needs_attention"))


def to_payload(df: DataFrame, payload_columns: Sequence[str],
               extra: Sequence[str] = ()) -> DataFrame:
    """Parcel rows as ``waybill, payload array, lineage`` plus ``extra`` columns."""
    return df.select(
        "waybill",
        F.array(*[F.col(c) for c in payload_columns]).alias("payload"),
        *LINEAGE_COLUMNS, *extra)
