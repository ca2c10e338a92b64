"""Where losses, thefts and damage cluster."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.labels import count_where
from dwellwatch.operators.incidents import with_reason_flags

FACTORS = ("client", "merchant", "sender_city", "hub1_center", "point", "courier", "dest_city")


def loss_hotspots(parcels: DataFrame, incident_rules: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Every value of a factor, and every pair of values, that holds a lost parcel.

    A parcel is lost if its reason is one that isn't chased any more.
    ``expected`` is what the group would hold at the overall share of losses,
    and ``score`` tells by how many standard deviations it holds more.
    Surrounding spaces are cut; blank values don't count.
    """
    values = {c: F.nullif(F.trim(c), F.lit("")).alias(c) for c in factors}
    rows = with_reason_flags(parcels.select(*factors, "reason"), incident_rules).select(
        *values.values(), F.col("not_chased").alias("is_lost"))
    none = F.lit(None).cast("string")

    def group(first: str, second: str | None = None) -> Column:
        return F.struct(F.lit(first).alias("factor1"), F.col(first).alias("value1"),
                        (F.lit(second) if second else none).alias("factor2"),
                        (F.col(second) if second else none).alias("value2"))
    groups = F.array(*map(group, factors), *[group(a, b) for a, b in combinations(factors, 2)])
    counted = (rows.select("is_lost", F.inline(groups))
               .where("value1 is not null and (factor2 is null or value2 is not null)")
               .groupBy("factor1", "value1", "factor2", "value2")
               .agg(F.count(F.lit(1)).alias("parcels"), count_where(F.col("is_lost")).cast("long").alias("lost"))
               .where("lost > 0"))
    share = rows.agg(F.try_divide(count_where(F.col("is_lost")), F.count(F.lit(1)))).scalar()
    spread = F.sqrt(F.col("expected") * (1 - F.col("_share")))
    return (counted.withColumn("_share", share).withColumn("expected", F.col("parcels") * F.col("_share"))
            .withColumn("score", F.round(F.try_divide(F.col("lost") - F.col("expected"), spread), 4)).drop("_share"))
