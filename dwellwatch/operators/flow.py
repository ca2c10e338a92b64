"""How parcels move through the network: outlook, daily stock, survival, hub delays, steps and wrong turns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch.functions.dates import ColumnOrDate, as_date_column, text_date, text_seconds
from dwellwatch.functions.labels import count_where

# Dwell days from which a parcel is critical, and from which it counts as lost.
CRITICAL_FROM, LOST_FROM = 14, 21
# Recorded times that are deadlines or repeat the latest event, not steps of the journey.
NO_STEPS = ("last_scan_at", "due_at", "closed_loop_due_at")
# The reason couriers give for a parcel that another point should deliver.
WRONG_BASE_REASON = "Pacote não pertence à Base"


def ageing_outlook(scope: DataFrame, as_of: ColumnOrDate, days: int = 14) -> DataFrame:
    """Critical and lost parcels per supervisor on each of the next ``days`` days if nothing moves.

    Parcels are first counted per supervisor and dwell, so what is repeated
    for every day is that small table.
    """
    dwell = (scope.where(F.col("days_at_point").isNotNull())
             .groupBy("supervisor", "days_at_point").agg(F.count(F.lit(1)).alias("n")))
    coming = dwell.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
    then = F.col("days_at_point") + F.col("ahead")

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("long").alias(name)
    return coming.groupBy(F.date_add(as_date_column(as_of), F.col("ahead")).alias("report_date"), "supervisor").agg(
        total((then >= CRITICAL_FROM) & (then < LOST_FROM), "critical"), total(then >= LOST_FROM, "lost"),
        total(then == CRITICAL_FROM, "turns_critical"), total(then == LOST_FROM, "turns_lost"))


def arrived(parcels: DataFrame) -> DataFrame:
    """Parcels with the date they arrived at their point, where it is known and not after the last load."""
    inbound = F.when(~F.col("inbound_at").startswith("--"), text_date("inbound_at"))
    return parcels.withColumn("inbound", inbound).where(F.col("inbound") <= F.col("snapshot_date"))


def point_timeline(parcels: DataFrame, attention_from: int = CRITICAL_FROM) -> DataFrame:
    """Per day and point: parcels on hand, arrived, gone and in need of attention.

    A parcel lies at its point from its arrival to its last snapshot date.
    Every stay becomes a step up on one day and a step down on another; the
    steps are summed per point and day, so running totals see days, not parcels.
    """
    bounds = parcels.agg(F.min("snapshot_date").alias("low"), F.max("snapshot_date").alias("high"))
    low, high = bounds.first() or (None, None)
    stays = arrived(parcels).where(F.col("point").isNotNull()).groupBy("point", "inbound", "snapshot_date").agg(
        F.count(F.lit(1)).alias("n"))
    n, zero = F.col("n"), F.lit(0).cast("long")

    def step(day: Column, stock: Column, arrived: Column, gone: Column, attention: Column) -> Column:
        return F.struct(day.alias("day"), stock.alias("stock"), arrived.alias("arrived"), gone.alias("gone"),
                        attention.alias("attention"))
    # A stay shorter than the limit needs attention on no day: up and down cancel out.
    ageing = F.date_add("inbound", attention_from)
    aged = F.when(ageing <= F.col("snapshot_date"), n).otherwise(0)
    steps = F.array(step(F.col("inbound"), n, n, zero, zero), step(ageing, zero, zero, zero, aged),
                    step(F.col("snapshot_date"), zero, zero, n, zero),
                    step(F.date_add("snapshot_date", 1), -n, zero, zero, -aged))
    # Steps before the first day count as stock of that day.
    daily = stays.select("point", F.inline(steps)).groupBy(
        "point", F.greatest(F.col("day"), F.lit(low)).alias("day")).agg(
        F.sum("stock").alias("stock"), F.sum(F.when(F.col("day") >= F.lit(low), F.col("arrived"))).alias("arrived"),
        F.sum("gone").alias("gone"), F.sum("attention").alias("attention"))
    days = stays.select("point").distinct().select(
        "point", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("day"))
    so_far = Window.partitionBy("point").orderBy("day")
    gone = F.when(F.col("day") == F.lit(high), 0).otherwise(F.coalesce("gone", F.lit(0)))
    return days.join(daily, ["point", "day"], "left").select(
        "day", "point", F.coalesce(F.sum("stock").over(so_far), F.lit(0)).alias("on_hand"),
        F.coalesce("arrived", F.lit(0)).alias("arrived"), gone.cast("long").alias("gone"),
        F.coalesce(F.sum("attention").over(so_far), F.lit(0)).alias("attention"))


def dwell_survival(parcels: DataFrame) -> DataFrame:
    """Kaplan-Meier share of parcels still waiting after each dwell, per state of the point.

    Parcels of the newest load still wait, so their dwell is a lower bound;
    the others left at their last snapshot date.
    """
    latest = parcels.select(F.max("snapshot_date")).scalar()
    counts = arrived(parcels).select(
        "point_state", F.datediff("snapshot_date", "inbound").alias("days"),
        (F.col("snapshot_date") < latest).alias("left")).groupBy("point_state", "days").agg(
        F.count(F.lit(1)).alias("n"), count_where(F.col("left")).alias("n_left"))
    longer = Window.partitionBy("point_state").orderBy(F.desc("days"))
    shorter = Window.partitionBy("point_state").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(longer)).where("n_left > 0")
    stays = 1 - F.col("n_left") / F.col("at_risk")
    # A product as a sum of logarithms; once everyone has left, the share stays 0.
    share = F.when(F.min(stays).over(shorter) <= 0, 0.0).otherwise(
        F.exp(F.sum(F.when(stays > 0, F.log(stays))).over(shorter)))
    return at_risk.select("point_state", "days", "at_risk", F.col("n_left").cast("long"), share.alias("still_there"))


def hub_delays(parcels: DataFrame, hubs: int = 3) -> DataFrame:
    """Visits of each sorting hub and the hours they took, over all hub positions of a parcel.

    A visit is timed if both of its times are complete and in order.
    """
    visits = parcels.select(F.inline(F.array(*[
        F.struct(F.col(f"hub{i}_center").alias("center"),
                 ((text_seconds(f"hub{i}_out_at") - text_seconds(f"hub{i}_in_at")) / 3600).alias("hours"))
        for i in range(1, hubs + 1)]))).where("center is not null")
    hours = F.when(F.col("hours") >= 0, F.col("hours"))
    # Equal durations are counted together before the exact median is taken.
    counted = visits.groupBy("center", hours.alias("hours")).agg(F.count(F.lit(1)).alias("n"))
    timed = F.when(F.col("hours").isNotNull(), F.col("n")).otherwise(0)
    return counted.groupBy("center").agg(
        F.sum("n").alias("visits"), F.sum(timed).cast("long").alias("timed"),
        F.try_divide(F.sum(F.col("hours") * F.col("n")), F.sum(timed)).alias("avg_hours"),
        F.percentile("hours", F.lit(0.5), F.col("n")).alias("median_hours"), F.max("hours").alias("max_hours"))


def journey_steps(parcels: DataFrame, payload_columns: Sequence[str]) -> DataFrame:
    """How often one recorded step directly follows another, and after how many hours.

    Steps with equal times keep the order of ``payload_columns``.  The last
    step of a parcel is followed by NULL, without hours.
    """
    steps = [c for c in payload_columns if c.endswith("_at") and c not in NO_STEPS]
    reached = F.array_sort(F.filter(F.array(*[
        F.struct(text_seconds(c).alias("at"), F.lit(i).alias("place"), F.lit(c).alias("step"))
        for i, c in enumerate(steps)]), lambda s: s["at"].isNotNull()))
    pairs = F.transform("reached", lambda s, i: F.struct(
        s["step"].alias("from_step"), F.get("reached", i + 1)["step"].alias("to_step"),
        ((F.get("reached", i + 1)["at"] - s["at"]) / 3600).alias("hours")))
    # Equal durations are counted together before the exact median is taken.
    counted = (parcels.select(reached.alias("reached")).select(F.inline(pairs))
               .groupBy("from_step", "to_step", "hours").agg(F.count(F.lit(1)).alias("n")))
    return counted.groupBy("from_step", "to_step").agg(
        F.sum("n").alias("parcels"), (F.sum(F.col("hours") * F.col("n")) / F.sum("n")).alias("avg_hours"),
        F.percentile("hours", F.lit(0.5), F.col("n")).alias("median_hours"))


def _place_name(name: str) -> Column:
    """A state or point in upper case without surrounding spaces; blank is NULL."""
    return F.nullif(F.upper(F.trim(name)), F.lit(""))


def misrouted_parcels(parcels: DataFrame, latest: ColumnOrDate) -> DataFrame:
    """Current parcels in the wrong state or reported at the wrong point, with the point to send them to.

    That is the point in the destination's state which most parcels for the
    same city reach, apart from the one where the parcel lies.
    """
    placed = parcels.withColumns({"_state": _place_name("dest_state"), "_at_state": _place_name("point_state"),
                                  "_point": _place_name("point")})
    served = placed.where((F.col("_state") == F.col("_at_state")) & F.col("_point").isNotNull()
                          & (F.trim("dest_city") != "")).groupBy("_state", "dest_city", "_point").agg(
        F.count(F.lit(1)).alias("n"))
    # The two busiest points are enough: at most one of them is the parcel's own.
    busiest = Window.partitionBy("_state", "dest_city").orderBy(F.desc("n"), "_point")
    first_two = (served.withColumn("place", F.row_number().over(busiest)).where("place <= 2")
                 .groupBy("_state", "dest_city").agg(*[
                     F.max(F.when(F.col("place") == i, F.col("_point"))).alias(f"_busy{i}") for i in (1, 2)]))
    wrong = placed.where(F.col("snapshot_date") == as_date_column(latest)).withColumns({
        "wrong_state": F.coalesce(F.col("_state") != F.col("_at_state"), F.lit(False)),
        "reported": F.coalesce(F.col("reason") == WRONG_BASE_REASON, F.lit(False))}).where("wrong_state or reported")
    send_to = F.when(F.col("_busy1").eqNullSafe(F.col("_point")), F.col("_busy2")).otherwise(F.col("_busy1"))
    return wrong.join(first_two, ["_state", "dest_city"], "left").select(
        "waybill", "point", "dest_state", "dest_city", "wrong_state", "reported", send_to.alias("send_to"))
