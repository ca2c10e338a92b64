"""How many parcels each entry point will hold on the coming days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch.functions.dates import ColumnOrDate, as_date_column
from dwellwatch.operators.flow import arrived

#: Days behind the network's rate of new parcels, and behind each point's share of them.
RATE_DAYS, SHARE_DAYS = 7, 28


def _staying(stays: DataFrame, days: int) -> Column:
    """Logarithm of the share of parcels that stay at least as many days as the position says, as a scalar.

    ``stays(age, gone, n)`` counts parcels by their days at the point; those
    that aren't gone are known to stay longer than any day before their age.
    """
    ages = stays.groupBy("age").agg(F.sum(F.when(F.col("gone"), F.col("n")).otherwise(0)).alias("left"),
                                    F.sum("n").alias("n"))
    every = ages.agg(F.explode(F.sequence(F.lit(0), F.max("age") + days)).alias("age"))
    longer = Window.orderBy(F.desc("age"))
    shorter = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each day of age, so a single task sees few rows.
    at_risk = every.join(ages, "age", "left").na.fill(0).withColumn(
        "at_risk", F.sum("n").over(longer) - F.col("n") + F.col("left"))
    # One more parcel at risk keeps the share above 0 where the last ones left.
    daily = at_risk.select("age", F.log(1 - F.col("left") / (F.col("at_risk") + 1)).alias("stay"))
    total = daily.select("age", F.coalesce(F.sum("stay").over(shorter), F.lit(0.0)).alias("stay"))
    return total.agg(F.transform(F.array_sort(F.collect_list(F.struct("age", "stay"))), lambda r: r["stay"])).scalar()


def stock_forecast(parcels: DataFrame, known_day: ColumnOrDate, days: int = 14) -> DataFrame:
    """Expected parcels on hand per point on each of the ``days`` after ``known_day``.

    Only what was known on that day counts: parcels that had arrived, and
    departures before it.  Parcels on hand leave as others of their age did.
    New ones come at the last week's rate of the whole network, shared out by
    the arrivals of four weeks.
    """
    known = as_date_column(known_day)
    stays = (arrived(parcels).where((F.col("inbound") <= known) & F.col("point").isNotNull())
             .groupBy("point", F.datediff(F.least("snapshot_date", known), "inbound").alias("age"),
                      (F.col("snapshot_date") < known).alias("gone"),
                      F.datediff(known, "inbound").alias("since")).agg(F.count(F.lit(1)).alias("n"))
             .checkpoint(eager=True))

    def recent(limit: int) -> Column:
        return F.sum(F.when(F.col("since") < limit, F.col("n")).otherwise(0))
    staying = _staying(stays, days)
    pace = stays.agg(F.coalesce(F.try_divide(recent(RATE_DAYS), recent(SHARE_DAYS) * RATE_DAYS), F.lit(0.0))).scalar()
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    left = stays.where("not gone").groupBy("point", "age").agg(F.sum("n").alias("n")).select(
        "point", "age", "n", ahead).withColumn("log_stay", staying).select("point", "ahead", (
            F.col("n") * F.exp(F.get("log_stay", F.col("age") + F.col("ahead")) - F.get("log_stay", F.col("age")))
        ).alias("expected"))
    new = stays.groupBy("point").agg(recent(SHARE_DAYS).alias("n")).select("point", "n", ahead).withColumns(
        {"log_stay": staying, "pace": pace}).select("point", "ahead", (F.col("n") * F.col("pace") * F.aggregate(
            F.slice("log_stay", F.lit(1), F.col("ahead")), F.lit(0.0), lambda total, s: total + F.exp(s))).alias("expected"))
    return left.unionByName(new).groupBy("point", "ahead").agg(F.sum("expected").alias("on_hand")).select(
        F.date_add(known, F.col("ahead")).alias("day"), "point", "on_hand")
