"""The point board after every upload of a load, from counts instead of one scan per upload.

Parcels are counted once by the uploads where their row version starts and
ends.  Running sums over the upload order then give each panel entry's count
after every upload, so the work grows with the parcels and with what the
uploads changed, not with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.functions.dates import days_since
from dwellwatch.functions.labels import dwell_band
from dwellwatch.operators.load import Replay, steps
from dwellwatch.operators.overview import ranked_panels
from dwellwatch.operators.views import active_view, attach_supervisor

#: Payload columns that the replay must carry for the board.
FIELDS = ("point_state", "inbound_at", "point", "courier", "reason")


def boards_after_uploads(replay: Replay, supervisors: DataFrame, incident_rules: DataFrame,
                         states: Sequence[str] = rules.REGION_STATES, n: int = rules.TOP_GROUPS) -> DataFrame:
    """``(file_name, received_at, panel, label, n, rank)`` of the state after each accepted upload.

    Each board ages parcels to the day its upload arrived.  It always has a
    total, 0 for a state without parcels in scope.
    """
    asked = replay.latest_dates().checkpoint(eager=True)
    day, names = ("snapshot_date", "load_date"), [f"_{c}" for c in FIELDS]
    days = asked.select(*day).distinct()
    if replay.broadcast_uploads:
        days, asked = F.broadcast(days), F.broadcast(asked)
    rows = replay.lifecycle.select("snapshot_date", "_ord", "_end", *[
        F.col(c).alias(c[1:]) for c in names]).where(F.col("point_state").isin(*states))
    rows = active_view(rows, incident_rules).join(days, "snapshot_date")
    dwell = F.when(~F.coalesce(F.col("inbound_at").startswith("--"), F.lit(False)),
                   days_since("inbound_at", F.col("load_date")))
    lifetime = (*day, "_ord", "_end")
    counted = attach_supervisor(
        rows.withColumn("band", dwell_band(dwell)).groupBy(*lifetime, "band", "point_state", "point", "courier")
        .agg(F.count(F.lit(1)).alias("n")), supervisors)
    panels = {"total": F.lit(None).cast("string"), "band": F.col("band"), "state": F.col("point_state"),
              "supervisor": F.coalesce("supervisor", F.lit(rules.NO_SUPERVISOR_BOARD)),
              "point": F.col("point"), "courier": F.col("courier")}
    entries = counted.select(*lifetime, "n", F.inline(F.array(*[
        F.struct(F.lit(panel).alias("panel"), label.alias("label")) for panel, label in panels.items()]))).where(
        "label is not null or panel = 'total'").groupBy(*lifetime, "panel", "label").agg(F.sum("n").alias("n"))
    changes = steps(entries).groupBy(*day, "panel", "label", "at").agg(F.sum(F.col("sign") * F.col("n")).alias("n"))
    so_far = Window.partitionBy(*day, "panel", "label").orderBy("at")
    levels = changes.select(*day, "panel", "label", F.sum("n").over(so_far).alias("n"), F.col("at").alias("since"),
                            F.lead("at").over(so_far).alias("until")).where("n > 0")
    held = levels.join(asked, list(day)).where(
        "load_order >= since and (until is null or load_order < until)").select("load_order", "panel", "label", "n")
    uploads = replay.uploads.where("accepted").select("load_order", "file_name", "received_at")
    # Every board has a total, also without parcels.
    empty = uploads.join(held.where("panel = 'total'"), "load_order", "left_anti").select(
        "load_order", F.lit("total").alias("panel"), F.lit(None).cast("string").alias("label"),
        F.lit(0).cast("long").alias("n"))
    return ranked_panels(held.unionByName(empty), n, ["load_order"]).join(uploads, "load_order").select(
        "file_name", "received_at", "panel", "label", "n", "rank")
