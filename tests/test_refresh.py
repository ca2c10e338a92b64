"""Uploads are applied once and as a whole, over runs, files and restarts."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import diff, spark_rows
from conftest import folder
from dwellwatch import jobs
from dwellwatch.operators.views import to_payload
from dwellwatch.plans.refresh import _late_rows, apply_new_uploads, incremental_refresh, upload_log
from dwellwatch.sources.tables import Tables
from dwellwatch.streaming.ingest import apply_batch, committed_versions, latest_version, run_ingest
from test_plans import plan_text


def test_runs_apply_every_upload_once(spark, tmp_path):
    path = folder("sf0.01")
    t, work = Tables(spark, path), str(tmp_path / "runs")
    runs = [r.asDict() for r in incremental_refresh(t, work).orderBy("run").collect()]
    assert all(r["offered"] == r["skipped"] + r["applied"] + r["rejected"] for r in runs)
    assert runs[-1]["skipped"] == runs[-1]["offered"]
    assert (runs[-1]["parcels"], runs[-1]["history_days"]) == (runs[-2]["parcels"], runs[-2]["history_days"])
    last = latest_version(work)
    state = to_payload(spark.read.parquet(last.state), t.payload_columns())
    assert diff(spark_rows(state), spark_rows(jobs.load_exports(spark, path))) == ""
    assert diff(spark_rows(spark.read.parquet(last.history)), spark_rows(jobs.history_refresh(spark, path))) == ""
    assert diff(spark_rows(upload_log(spark, work)), spark_rows(jobs.load_audit_log(spark, path))) == ""
    assert apply_new_uploads(t, work, t.export_rows) is None


def test_upload_split_over_files_and_restarts(spark, tmp_path):
    path = folder("sf0.001")
    t, inbox, work = Tables(spark, path), tmp_path / "inbox", str(tmp_path / "work")
    inbox.mkdir()
    rows = pq.read_table(os.path.join(path, "export_rows.parquet")).sort_by(
        [("received_at", "ascending"), ("file_name", "ascending"), ("row_num", "ascending")])
    last = rows["received_at"][-1]
    cut = pc.index(rows["received_at"], last).as_py() + 5
    for i, part in enumerate((rows.slice(0, cut), rows.slice(cut))):
        pq.write_table(pa.table(part), inbox / f"part-{i}.parquet")
        version = run_ingest(spark, t, str(inbox), work, closed=i == 1)
        if i == 0:
            assert spark.read.parquet(f"{version.path}/pending").count() == 5
    got = to_payload(spark.read.parquet(version.state), t.payload_columns())
    assert diff(spark_rows(got), spark_rows(jobs.load_exports(spark, path))) == ""
    assert all(spark.read.parquet(f"{v.path}/unmatched").isEmpty() for v in committed_versions(work))


def test_upload_split_over_nightly_runs(spark, tmp_path):
    path = folder("sf0.001")
    t, work = Tables(spark, path), str(tmp_path / "runs")
    newest = t.export_rows.agg(F.max(F.struct("received_at", "file_name")).alias("k")).first()["k"]
    is_newest = (F.col("received_at") == newest["received_at"]) & (F.col("file_name") == newest["file_name"])
    half = t.export_rows.where(~is_newest | (F.col("row_num") < 5))
    first = apply_new_uploads(t, work, half, closed=False)
    assert spark.read.parquet(f"{first.path}/audit").where(is_newest).isEmpty()
    last = apply_new_uploads(t, work, t.export_rows)
    got = to_payload(spark.read.parquet(last.state), t.payload_columns())
    assert diff(spark_rows(got), spark_rows(jobs.load_exports(spark, path))) == ""
    assert spark.read.parquet(f"{last.path}/unmatched").isEmpty()


def test_rows_after_their_upload_was_logged_are_reported_once(spark, tmp_path):
    t, work = Tables(spark, folder("sf0.001")), str(tmp_path / "runs")
    largest = t.export_rows.groupBy("file_name", "received_at").count().orderBy(F.desc("count")).first()
    late = ((F.col("file_name") == largest["file_name"]) & (F.col("received_at") == largest["received_at"])
            & (F.col("row_num") > largest["count"] // 2))
    apply_new_uploads(t, work, t.export_rows.where(~late))
    version = apply_new_uploads(t, work, t.export_rows)
    assert diff(spark_rows(spark.read.parquet(f"{version.path}/unmatched")),
                spark_rows(t.export_rows.where(late))) == ""
    assert apply_new_uploads(t, work, t.export_rows) is None
    # Once nothing is late, the cells of logged uploads are not read again.
    assert "Scan parquet" not in plan_text(_late_rows(spark, work, t.export_rows))


def test_looking_for_header_rows_shuffles_no_cells(spark, tmp_path):
    t, plans = Tables(spark, folder("sf0.001")), []
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        apply_batch(t, str(tmp_path / "work"), t.export_rows, 0, closed=True,
                    report=lambda plan, _: plans.append(plan_text(plan.export_rows)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]


def test_uploads_without_a_day_are_in_no_run(spark, tmp_path):
    path = folder("sf0.001")
    rows = Tables(spark, path).export_rows
    undated = rows.where("row_num < 2").withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    t = Tables(spark, path, frames={"export_rows": rows.unionByName(undated)})
    runs = incremental_refresh(t, str(tmp_path / "runs")).orderBy("run").collect()
    assert (runs[0]["offered"], runs[0]["skipped"], runs[0]["applied"]) == (0, 0, 0)
    assert runs[-1]["offered"] == runs[-1]["skipped"] == rows.select("file_name", "received_at").distinct().count()
