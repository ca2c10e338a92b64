"""Alerts as uploads arrive: parcels that show a new alert reason.

The export stream is read as in ``streaming.ingest``: an upload counts once
it is whole, and every batch writes a version that counts once it is
complete.  A version holds the alerts that the batch raised and the last
reason of every waybill uploaded so far, which the next batch compares with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellwatch.operators.incidents import with_reason_flags
from dwellwatch.plans.loading import plan_load
from dwellwatch.sources.exports import UPLOAD_KEY, staged_batch
from dwellwatch.sources.tables import Tables
from dwellwatch.streaming.ingest import (Version, committed, committed_versions, latest_version, mark_committed,
                                         new_version, run_ingest, under_way)

ALERT_COLUMNS = (*UPLOAD_KEY, "waybill", "point", "courier", "reason", "alert_label")


def _with_previous(staged: DataFrame, parcels: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Uploaded rows with the waybill's reason before: of the last upload that held it, else of the state."""
    uploaded = staged.select("waybill").distinct()
    sources = [parcels] if seen is None else [parcels, seen]
    rows = staged.withColumn("_age", F.lit(len(sources)))
    for age, source in enumerate(sources):
        known = source.select("waybill", "reason").join(uploaded, "waybill", "left_semi")
        rows = rows.unionByName(known.withColumn("_age", F.lit(age)), allowMissingColumns=True)
    order = Window.partitionBy("waybill").orderBy("_age", "received_at", "file_name")
    return rows.withColumn("_before", F.lag("reason").over(order)).where(F.col("_age") == len(sources))


def raise_alerts(tables: Tables, work_dir: str, batch: DataFrame, batch_id: int, closed: bool = False) -> Version:
    """Write the alerts of the whole uploads of a batch; ``closed`` takes waiting rows too."""
    done = committed(work_dir, batch_id, closed)
    if done:
        return done
    spark = batch.sparkSession
    prev = latest_version(work_dir, before=(batch_id, closed))
    if prev:
        batch = batch.unionByName(spark.read.schema(batch.schema).parquet(f"{prev.path}/pending"))
    seen = spark.read.parquet(f"{prev.path}/reasons") if prev else None
    rows = batch.persist()
    try:
        waiting = under_way(rows, closed)
        plan = plan_load(tables, export_rows=rows.where(~waiting), materialize=False)
        place = plan.payload_columns.index
        staged = staged_batch(plan.parsed).select(*UPLOAD_KEY, "waybill", *[
            F.col("payload")[place(c)].alias(c) for c in ("point", "courier", "reason")]).checkpoint(eager=True)
        version = new_version(work_dir, batch_id, closed)
        changed = _with_previous(staged, tables.parcels, seen).where(~F.col("reason").eqNullSafe(F.col("_before")))
        alerts = with_reason_flags(changed, tables.incident_rules).where("is_alert")
        alerts.select(*ALERT_COLUMNS).write.parquet(f"{version.path}/alerts")
        reasons = staged.groupBy("waybill").agg(F.max_by("reason", F.struct("received_at", "file_name")).alias("reason"))
        if seen is not None:
            reasons = reasons.unionByName(seen.join(reasons, "waybill", "left_anti"))
        reasons.write.parquet(f"{version.path}/reasons")
        rows.where(waiting).write.parquet(f"{version.path}/pending")
        mark_committed(version.path)
    finally:
        rows.unpersist()
    return version


def run_alerts(spark: SparkSession, tables: Tables, source: str, work_dir: str,
               max_files_per_trigger: int | None = None, closed: bool = False) -> DataFrame:
    """Drain the export stream and return all alerts raised so far in ``work_dir``."""
    run_ingest(spark, tables, source, work_dir, max_files_per_trigger, closed, apply=raise_alerts)
    paths = [f"{v.path}/alerts" for v in committed_versions(work_dir)]
    if not paths:
        return spark.createDataFrame([], "file_name string, received_at timestamp_ntz, waybill string, point string, "
                                         "courier string, reason string, alert_label string")
    return spark.read.parquet(*paths)
