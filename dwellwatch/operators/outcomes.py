"""What became of chased parcels once the next uploads arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.dates import text_seconds
from dwellwatch.functions.labels import count_where
from dwellwatch.operators.incidents import with_reason_flags
from dwellwatch.operators.load import Replay
from dwellwatch.operators.views import attach_supervisor

#: Payload columns that the replay must carry.
FIELDS = ("point", "reason", "last_scan_at")


def chase_outcomes(replay: Replay, supervisors: DataFrame, incident_rules: DataFrame) -> DataFrame:
    """Per load date and supervisor: chased parcels, and how many are gone, moved or stuck by its end.

    Chased are those of the worklist before the date's first accepted upload.
    After its last one they have left the newest load, show a later scan, or
    neither.  Both states are read off the row versions of one replay: a
    version counts for the dates on which its snapshot is the newest.
    """
    latest = replay.latest_by_order().checkpoint(eager=True)
    days = replay.uploads.where("accepted").groupBy("load_date").agg(
        (F.min("load_order") - 1).alias("before"), F.max("load_order").alias("after"))
    versions = replay.lifecycle.select("waybill", "snapshot_date", "_ord", "_end", *[
        F.col(f"_{c}").alias(c) for c in FIELDS])

    def seen(moment: str) -> DataFrame:
        """Rows of the newest snapshot in the state after upload number ``moment`` of each load date."""
        shown = days.select("load_date", F.col(moment).alias("load_order")).join(latest, "load_order")
        if replay.broadcast_uploads:
            shown = F.broadcast(shown)
        return versions.join(shown, "snapshot_date").where(
            "_ord <= load_order and (_end is null or _end > load_order)")
    chased = with_reason_flags(seen("before").where("point is not null"), incident_rules).where(~F.col("not_chased"))
    chased = attach_supervisor(chased, supervisors).select(
        "load_date", "waybill", "supervisor", text_seconds("last_scan_at").alias("scan_before"))
    later = seen("after").select("load_date", "waybill", text_seconds("last_scan_at").alias("scan_after"),
                                 F.lit(True).alias("there"))
    there, moved = F.col("there").isNotNull(), F.coalesce(F.col("scan_after") > F.col("scan_before"), F.lit(False))
    return chased.join(later, ["load_date", "waybill"], "left").groupBy("load_date", "supervisor").agg(
        F.count(F.lit(1)).alias("chased"), *[count_where(which).cast("long").alias(name) for name, which in {
            "gone": ~there, "moved": there & moved, "stuck": there & ~moved}.items()])
