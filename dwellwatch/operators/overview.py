"""Overview and point-board aggregates over a parcel scope.

A *scope* is a view (``current_view`` or ``active_view``) after
``regional_scope`` and optionally ``facet_filter``.  Every function here is
one partial + final aggregation over that scope; ranked results rank the
aggregated groups, never the parcels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.functions.dates import ColumnOrDate, as_date_column
from dwellwatch.functions.labels import (band_order, count_where, idle_band,
                                         needs_attention, percent)
from dwellwatch.operators.ranking import count_groups, ordered_positions, ranked_counts

BAND_COUNT_COLUMNS = dict(zip(rules.BAND_COLUMNS, rules.DWELL_BANDS))


def _band_counts() -> list[Column]:
    return [count_where(F.col("band") == b).alias(c) for c, b in BAND_COUNT_COLUMNS.items()]


def parcel_count(scope: DataFrame) -> DataFrame:
    """Number of parcels in scope, undated ones included."""
    return scope.agg(F.count(F.lit(1)).alias("n"))


def _kpi_columns() -> list[Column]:
    return [F.count(F.lit(1)).alias("total"),
            F.avg("days_idle").alias("avg_days_idle"),
            F.avg("days_at_point").alias("avg_days_at_point"),
            count_where(needs_attention("band")).alias("n_attention")]


def overview_kpis(scope: DataFrame) -> DataFrame:
    """Parcels, mean idle and dwell days, parcels needing attention and their share of all."""
    return (scope.agg(*_kpi_columns())
            .withColumn("pct_attention", percent("n_attention", "total")))


def filtered_overview_kpis(scope: DataFrame) -> DataFrame:
    """``overview_kpis`` plus the four band counts and the undated count."""
    return (scope.agg(*_kpi_columns(), *_band_counts(),
                      count_where(F.col("band").isNull()).alias("undated"))
            .select("total", "avg_days_idle", "avg_days_at_point", "n_attention",
                    percent("n_attention", "total").alias("pct_attention"),
                    *rules.BAND_COLUMNS, "undated"))


def band_distribution(scope: DataFrame) -> DataFrame:
    """Parcels per dwell band (dated parcels only) with each band's share, in band order."""
    counts = count_groups(scope, "band")
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("band", "n", percent("n", total).alias("pct"),
                         band_order("band").alias("band_order"))


def idle_distribution(scope: DataFrame) -> DataFrame:
    """Parcels per idle band in business order; parcels without a scan date left out."""
    counts = count_groups(scope, idle_band("days_idle"), "idle_band")
    return counts.select("idle_band", "n",
                         band_order("idle_band", rules.IDLE_BANDS).alias("band_order"))


def supervisor_band_matrix(scope: DataFrame) -> DataFrame:
    """Parcels per supervisor and band, zero-filled, supervisors ranked by banded total.

    One aggregate yields the four band counts per supervisor; unpivoting that
    row gives the dense grid, so no cross join with the band list is needed.
    """
    sup = F.coalesce(F.col("supervisor"), F.lit(rules.NO_SUPERVISOR_MATRIX))
    wide = (scope.where(F.col("band").isNotNull()).groupBy(sup.alias("supervisor"))
            .agg(*_band_counts()))
    wide = wide.withColumn("sup_total", sum(F.col(c) for c in rules.BAND_COLUMNS))
    wide = wide.withColumn("sup_rank", F.row_number().over(
        Window.orderBy(F.desc("sup_total"), F.asc("supervisor"))))
    entries = F.array(*[F.struct(F.lit(b).alias("band"), F.col(c).alias("n"),
                                 F.lit(i + 1).alias("band_order"))
                        for i, (c, b) in enumerate(BAND_COUNT_COLUMNS.items())])
    return (wide.select("supervisor", "sup_total", "sup_rank", F.inline(entries))
            .select("supervisor", "band", "n", "sup_total", "sup_rank", "band_order"))


def count_by_state(scope: DataFrame) -> DataFrame:
    """Parcels per entry-point state, largest first."""
    return ranked_counts(scope, "point_state")


def count_by_status(scope: DataFrame) -> DataFrame:
    """Parcels per exact status text, largest first."""
    return ranked_counts(scope, "status")


def _board_supervisor() -> Column:
    return F.coalesce(F.col("supervisor"), F.lit(rules.NO_SUPERVISOR_BOARD))


def count_by_supervisor(scope: DataFrame) -> DataFrame:
    """Parcels per supervisor (missing ones grouped), all bands, largest first."""
    return ranked_counts(scope, _board_supervisor(), "supervisor")


def top_points(scope: DataFrame, n: int = rules.TOP_GROUPS) -> DataFrame:
    """The ``n`` entry points with the most parcels."""
    return ranked_counts(scope, "point", limit=n)


def top_merchants(scope: DataFrame, n: int = rules.TOP_GROUPS) -> DataFrame:
    """The ``n`` merchants with the most parcels (exact text)."""
    return ranked_counts(scope, "merchant", limit=n)


def top_couriers(scope: DataFrame, n: int = rules.TOP_GROUPS) -> DataFrame:
    """The ``n`` couriers with the most parcels; empty and blank names are groups too."""
    return ranked_counts(scope, "courier", limit=n)


def top_critical_reasons(scope: DataFrame, n: int = rules.TOP_REASONS) -> DataFrame:
    """The ``n`` most frequent reasons among parcels needing attention."""
    return ranked_counts(scope.where(needs_attention("band")), "reason", limit=n)


OLDEST_COLUMNS = ("rank", "waybill", "point", "supervisor", "status", "merchant", "reason",
                  "days_idle", "days_at_point", "band")


def oldest_parcels(scope: DataFrame, n: int = rules.OLDEST_PARCELS) -> DataFrame:
    """The ``n`` parcels with the longest dwell, undated last, ties by waybill."""
    order = [F.desc_nulls_last("days_at_point"), F.asc("waybill")]
    top = scope.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(*OLDEST_COLUMNS)


_BOARD_KEYS = ("band", "point_state", "supervisor", "point", "courier")
_TOP_PANELS = ("point", "courier")


def point_board(scope: DataFrame, n: int = rules.TOP_GROUPS) -> DataFrame:
    """The point board's six panels from a single scan of the scope.

    One grouping-sets aggregate computes the total and the counts per band,
    state, supervisor, point and courier; panels are then told apart by
    ``grouping_id``.  Bands rank in business order, the other panels by
    count with ties by label, and the point and courier panels keep ``n``.
    """
    keyed = scope.select(F.col("band"), F.col("point_state"), _board_supervisor().alias("supervisor"),
                         F.col("point"), F.col("courier"), F.lit(1).alias("_weight"))
    # A weightless all-NULL anchor row makes the grand-total group exist even
    # over an empty scope (grouping sets give no row for an empty input); its
    # other groups have NULL labels and are not panel entries.
    anchor = scope.sparkSession.range(1).select(
        *[F.lit(None).cast("string").alias(k) for k in _BOARD_KEYS], F.lit(0).alias("_weight"))
    sets = [[]] + [[F.col(k)] for k in _BOARD_KEYS]
    agg = keyed.unionByName(anchor).groupingSets(sets, *_BOARD_KEYS).agg(
        F.sum("_weight").cast("long").alias("n"), F.grouping_id().alias("_gid"))
    full = (1 << len(_BOARD_KEYS)) - 1
    panel = F.when(F.col("_gid") == full, F.lit("total"))
    label = F.lit(None).cast("string")
    for i, k in enumerate(_BOARD_KEYS):
        gid = full ^ (1 << (len(_BOARD_KEYS) - 1 - i))
        panel = panel.when(F.col("_gid") == gid, F.lit(k if k != "point_state" else "state"))
        label = F.when(F.col("_gid") == gid, F.col(k)).otherwise(label)
    # Groups with a NULL label are not panel entries, except the grand total.
    entries = (agg.select(panel.alias("panel"), label.alias("label"), "n")
               .where(F.col("label").isNotNull() | (F.col("panel") == "total")))
    return ranked_panels(entries, n)


def ranked_panels(entries: DataFrame, n: int = rules.TOP_GROUPS, boards: Sequence[str] = ()) -> DataFrame:
    """Entries ``(panel, label, n)`` with their rank; ``boards`` are the columns that tell several boards apart."""
    by_count = Window.partitionBy(*boards, "panel").orderBy(F.desc("n"), F.asc("label"))
    # Points and couriers can be many.  Their limit is a plain filter on a row
    # number, which lets every task drop all but its own first ``n`` before the
    # shuffle; an entry of another panel is a group of its own and always stays.
    own = F.when(~F.col("panel").isin(*_TOP_PANELS), F.coalesce("label", F.lit("")))
    first = F.row_number().over(Window.partitionBy(*boards, "panel", own).orderBy(F.desc("n"), F.asc("label")))
    few = entries.withColumn("_place", first).where(F.col("_place") <= n)
    rank = (F.when(F.col("panel") == "total", F.lit(1))
            .when(F.col("panel") == "band", band_order("label"))
            .otherwise(F.row_number().over(by_count)))
    return few.select(*boards, "panel", "label", "n", rank.cast("int").alias("rank"))


def unassigned_points(view: DataFrame) -> DataFrame:
    """Points with parcels but no supervisor: parcels, attention cases and state."""
    per_state = (view.where(F.col("point").isNotNull() & F.col("supervisor").isNull())
                 .groupBy("point", "point_state").agg(
                     F.count(F.lit(1)).alias("n"),
                     count_where(needs_attention("band")).alias("n_attention")))
    # The string minimum runs on the (point, state) counts, not on parcels.
    return per_state.groupBy("point").agg(
        F.min("point_state").alias("point_state"),
        F.sum("n").cast("long").alias("n"),
        F.sum("n_attention").cast("long").alias("n_attention"))


def supervisor_scorecard(scope: DataFrame) -> DataFrame:
    """Per supervisor: parcels, distinct points, attention and alert cases, mean ages.

    ``scope`` must carry ``is_alert`` (see ``incidents.with_reason_flags``).
    """
    sup = F.coalesce(F.col("supervisor"), F.lit(rules.NO_SUPERVISOR_MATRIX))
    # Two hash aggregates instead of a distinct count next to other
    # aggregates (which would duplicate every row): per (supervisor, point)
    # first, then per supervisor counting the non-NULL points.
    per_point = scope.groupBy(sup.alias("supervisor"), F.col("point")).agg(
        F.count(F.lit(1)).alias("parcels"),
        count_where(needs_attention("band")).alias("n_attention"),
        count_where(F.col("is_alert")).alias("n_alert"),
        F.sum("days_at_point").alias("_dwell_sum"), F.count("days_at_point").alias("_dwell_n"),
        F.sum("days_idle").alias("_idle_sum"), F.count("days_idle").alias("_idle_n"))
    per_sup = per_point.groupBy("supervisor").agg(
        F.sum("parcels").cast("long").alias("parcels"),
        F.count("point").alias("points"),
        F.sum("n_attention").cast("long").alias("n_attention"),
        F.sum("n_alert").cast("long").alias("n_alert"),
        F.try_divide(F.sum("_dwell_sum"), F.sum("_dwell_n")).alias("avg_days_at_point"),
        F.try_divide(F.sum("_idle_sum"), F.sum("_idle_n")).alias("avg_days_idle"))
    return per_sup.withColumn("pct_attention", percent("n_attention", "parcels"))


# Relative rank accuracy of the approximate quantiles (1 / accuracy of n).
QUANTILE_ACCURACY = 10_000


def dwell_quantiles_by_point(scope: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of dwell days per point.

    ``percentile_approx`` keeps a bounded quantile summary per point, so a
    point holding a large share of the parcels costs no more memory than a
    small one; the answer is always an observed value of that point.
    """
    q = F.percentile_approx("days_at_point", [0.5, 0.9], accuracy)
    return (scope.where(F.col("point").isNotNull() & F.col("days_at_point").isNotNull())
            .groupBy("point").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("point", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


# log2 of the number of HLL buckets: relative standard error about 0.8%.
COURIER_SKETCH_LG_K = 14


def distinct_couriers_by_point(scope: DataFrame, lg_k: int = COURIER_SKETCH_LG_K) -> DataFrame:
    """Parcels and approximate distinct couriers per point.

    A fixed-size HyperLogLog sketch per point merges across tasks without
    shuffling courier values; small counts are kept exactly by the sketch's
    coupon-list mode.
    """
    courier = F.when(F.col("courier").isNotNull() & (F.col("courier") != ""), F.col("courier"))
    return (scope.where(F.col("point").isNotNull()).groupBy("point").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.hll_sketch_estimate(F.hll_sketch_agg(courier, lg_k)).alias("couriers")))


def snapshot_freshness(parcels: DataFrame, as_of: ColumnOrDate) -> DataFrame:
    """Latest snapshot date, its age at ``as_of``, a freshness status and its row count."""
    as_of = as_date_column(as_of)
    latest = parcels.agg(F.max("snapshot_date").alias("latest"))
    rows_latest = (parcels.where(F.col("snapshot_date") == latest.scalar())
                   .agg(F.count(F.lit(1)).alias("rows_latest")))
    age = F.datediff(as_of, F.col("latest"))
    return (latest.withColumn("rows_latest", rows_latest.scalar())
            .select("latest", age.alias("age_days"),
                    F.when(F.col("latest").isNull(), F.lit(rules.FRESH_EMPTY))
                     .when(age == 0, F.lit(rules.FRESH_TODAY))
                     .otherwise(F.lit(rules.FRESH_STALE)).alias("status"),
                    "rows_latest"))


def snapshot_profile(parcels: DataFrame, states=rules.REGION_STATES) -> DataFrame:
    """Parcels last seen on each snapshot date: the tail that stopped appearing."""
    # Per (date, file) first, then per date: no distinct aggregate over parcels.
    per_file = parcels.groupBy("snapshot_date", "source_file").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("point_state").isin(*states)).alias("regional"))
    per_date = per_file.groupBy("snapshot_date").agg(
        F.sum("n").cast("long").alias("n"), F.sum("regional").cast("long").alias("regional"),
        F.count("source_file").alias("files"))
    latest = F.max("snapshot_date").over(Window.partitionBy())
    return per_date.select("snapshot_date", "n", "regional", "files",
                           (F.col("snapshot_date") == latest).alias("is_latest"),
                           F.datediff(latest, F.col("snapshot_date")).alias("days_before_latest"))


FACET_COLUMNS = ("point", "supervisor", "status", "merchant", "client")


def facet_values(view: DataFrame, supervisors: DataFrame,
                 states=rules.REGION_STATES) -> DataFrame:
    """Choices of each overview filter, ranked in binary order within the facet."""
    stacked = (view.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("facet"), F.col(f).alias("value")) for f in FACET_COLUMNS]))
        .alias("_e")).select("_e.*").where(F.col("value").isNotNull()).distinct())
    spark = view.sparkSession
    regional = spark.createDataFrame([(s,) for s in states], "value string").select(
        F.lit("point_state").alias("facet"), "value")
    worklist = (supervisors.where(F.col("supervisor").isNotNull())
                .select(F.lit("worklist_supervisor").alias("facet"),
                        F.col("supervisor").alias("value")).distinct())
    allv = stacked.unionByName(regional).unionByName(worklist)
    # A facet such as merchant or client has as many values as the data, so
    # its values are numbered by range, never all on the task of one facet.
    return ordered_positions(allv, ["facet"], [F.asc("value")]).select("facet", "value", "pos")


VANISHED_COLUMNS = ("waybill", "point", "supervisor", "point_state", "status", "reason",
                    "last_seen", "days_since_seen", "days_at_point", "band")


def vanished_parcels(parcels: DataFrame, supervisors: DataFrame, latest: ColumnOrDate) -> DataFrame:
    """Parcels absent from the latest load: when they were last seen and how old they were.

    A parcel that stops appearing in the exports keeps its last-seen row; the
    ones missing for long, with a high dwell, are the presumed losses to
    review.  Ages are as of the latest load date.
    """
    from dwellwatch.operators.views import attach_supervisor, with_ages
    latest = as_date_column(latest)
    gone = parcels.where(F.col("snapshot_date") < latest)
    aged = attach_supervisor(with_ages(gone, latest), supervisors)
    return aged.select(
        "waybill", "point", "supervisor", "point_state", "status", "reason",
        F.col("snapshot_date").alias("last_seen"),
        F.datediff(latest, F.col("snapshot_date")).alias("days_since_seen"),
        "days_at_point", "band")
