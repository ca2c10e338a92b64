"""Ranking helpers: counts per group, top-k lists and skew-safe positions.

Counting always aggregates first (partial aggregation on the map side), so
what is ranked is one row per group.  Top-k lists use ``orderBy().limit()``,
which Spark plans as a per-partition top-k merged on one task; full rankings
are only used for groups whose number is bounded by a small vocabulary
(states, statuses, supervisors, bands).

``ordered_positions`` numbers rows inside groups that can be arbitrarily
large (a delivery point may hold a third of all parcels): rows are range
partitioned on the complete sort key, so one large group is spread over
many tasks, and each task's rows are then offset by the counts of the
preceding tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch.operators.sizing import broadcast_if_small

# Largest offsets table (group slices) that is broadcast to the numbered rows.
MAX_BROADCAST_SLICES = 2_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_groups(df: DataFrame, key: Column | str, name: str | None = None,
                 keep_null: bool = False) -> DataFrame:
    """Rows per value of ``key`` as ``(name, n)``; NULL keys dropped unless ``keep_null``."""
    k = _c(key)
    name = name or (key if isinstance(key, str) else "key")
    src = df if keep_null else df.where(k.isNotNull())
    return src.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias("n"))


def rank_counts(counts: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Rank ``(key, n)`` rows by ``n`` descending, ties by ``key`` ascending (binary).

    With ``limit`` only the first ``limit`` groups are kept.
    """
    order = [F.desc("n"), F.asc(key)]
    if limit is not None:
        counts = counts.orderBy(*order).limit(limit)
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def ranked_counts(df: DataFrame, key: Column | str, name: str | None = None,
                  limit: int | None = None, keep_null: bool = False) -> DataFrame:
    """``count_groups`` followed by ``rank_counts``."""
    name = name or (key if isinstance(key, str) else "key")
    return rank_counts(count_groups(df, key, name, keep_null), name, limit).select(name, "n", "rank")


def ordered_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                      name: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group.

    ``order_cols`` must make the order total (end with a unique key).  The
    rows are range partitioned on ``group_cols + order_cols``; each task
    numbers its rows in order with a monotonically increasing id, the
    per-task counts of every group give each task's offset, and a broadcast
    join adds the offset back.  That offsets table has at most one row per
    group plus one per task (each task holds a contiguous key range), so it
    is bounded by the number of groups, never by the number of rows.  No
    group is ever held by a single task, and the only full shuffle is the
    range repartition.
    """
    keys = [F.asc_nulls_first(g) for g in group_cols] + list(order_cols)
    # The range bounds come from sampling, and a sample of shuffled input is
    # not reproducible: the numbered rows are therefore checkpointed to the
    # shared checkpoint folder, so the offsets and the rows they apply to
    # come from one and the same partitioning, also after an executor loss.
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges; merged partitions still hold contiguous key ranges.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else \
        df.repartitionByRange(*keys)
    ranged = (ranged.sortWithinPartitions(*keys)
              .withColumns({"_part": F.spark_partition_id(),
                            "_seq": F.monotonically_increasing_id()})
              .checkpoint(eager=True))
    slices = (ranged.groupBy("_part", *group_cols)
              .agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_len")))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_len").over(before), F.lit(0)))
    offsets = offsets.select(F.col("_part").alias("_o_part"),
                             *[F.col(g).alias(f"_g_{g}") for g in group_cols], "_first", "_offset")
    cond = [ranged["_part"] == offsets["_o_part"]] + [
        ranged[g].eqNullSafe(offsets[f"_g_{g}"]) for g in group_cols]
    if group_cols:
        offsets = broadcast_if_small(offsets, MAX_BROADCAST_SLICES, "group offsets")
    else:
        # Without groups there is one offset per task.
        offsets = F.broadcast(offsets)
    joined = ranged.join(offsets, cond, "inner")
    return (joined.withColumn(name, (F.col("_seq") - F.col("_first") + F.col("_offset") + 1)
                              .cast("int"))
            .drop("_part", "_o_part", "_seq", "_first", "_offset",
                  *[f"_g_{g}" for g in group_cols]))
