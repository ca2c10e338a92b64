"""The daily regional history: rollup, trend series, upsert and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.functions.labels import count_where

HISTORY_COLUMNS = ("snapshot_date", "total", *rules.BAND_COLUMNS,
                   "avg_days_at_point", "avg_days_idle")


def rollup_columns():
    """Aggregates of one history row over aged parcels (band, days_at_point, days_idle)."""
    return [F.count(F.lit(1)).alias("total"),
            *[count_where(F.col("band") == b).alias(c)
              for c, b in zip(rules.BAND_COLUMNS, rules.DWELL_BANDS)],
            F.avg("days_at_point").alias("avg_days_at_point"),
            F.avg("days_idle").alias("avg_days_idle")]


def daily_rollup(regional_current: DataFrame) -> DataFrame:
    """One history row per snapshot date of a regional 'total'-mode view.

    Over ``current_view`` there is a single date, the latest; an empty scope
    gives no row, so nothing is recorded for it.
    """
    return regional_current.groupBy("snapshot_date").agg(*rollup_columns()).select(*HISTORY_COLUMNS)


def band_trend(history: DataFrame) -> DataFrame:
    """History as four band series ``(snapshot_date, band, n, total)``; gaps stay gaps."""
    entries = F.array(*[F.struct(F.lit(b).alias("band"), F.col(c).alias("n"))
                        for c, b in zip(rules.BAND_COLUMNS, rules.DWELL_BANDS)])
    return history.select("snapshot_date", "total", F.inline(entries)).select(
        "snapshot_date", "band", "n", "total")


def upsert_history(history: DataFrame, rollup: DataFrame) -> DataFrame:
    """Insert the rollup rows into history, replacing rows of the same date entirely."""
    # Old and new rows together, so that the rollup is computed once; of each
    # date only the rows of its newest source stay.
    both = history.select(*HISTORY_COLUMNS, F.lit(0).alias("_new")).unionByName(
        rollup.select(*HISTORY_COLUMNS, F.lit(1).alias("_new")))
    newest = F.max("_new").over(Window.partitionBy("snapshot_date"))
    return both.withColumn("_newest", newest).where("_new = _newest").select(*HISTORY_COLUMNS)


def history_gaps(history: DataFrame) -> DataFrame:
    """Calendar days strictly between the first and last history dates with no row.

    ``gap_len`` is the length of the run of consecutive missing days; runs are
    found by the classic date-minus-row-number grouping over the (calendar
    sized) list of missing days.
    """
    bounds = history.agg(F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi"))
    days = bounds.where(F.datediff("hi", "lo") > 1).select(
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("missing_date"))
    present = history.select(F.col("snapshot_date").alias("_d")).distinct()
    missing = days.join(present, days["missing_date"] == present["_d"], "left_anti")
    run = F.date_sub(F.col("missing_date"),
                     F.row_number().over(Window.orderBy("missing_date")))
    grouped = missing.withColumn("_run", run)
    return grouped.select(
        "missing_date",
        F.dayofweek("missing_date").alias("_dow"),
        F.count(F.lit(1)).over(Window.partitionBy("_run")).cast("int").alias("gap_len"),
    ).select("missing_date", ((F.col("_dow") + 5) % 7 + 1).cast("int").alias("weekday"), "gap_len")
