"""Workbooks that arrive in a folder, over several runs, against one load of their decoded rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from conftest import folder
from dwellwatch import jobs
from dwellwatch.operators.views import to_payload
from dwellwatch.plans.loading import plan_load
from dwellwatch.sources.tables import WORKBOOK_FILES, Tables
from dwellwatch.sources.workbooks import decode_workbooks
from dwellwatch.streaming import inbox
from dwellwatch.streaming.ingest import committed_versions, latest_version


@pytest.fixture(scope="module")
def whole(spark):
    """Tables of a folder and one load of all its workbooks."""
    t = Tables(spark, folder("sf0.001"))
    files = t.read(WORKBOOK_FILES)
    return t, plan_load(t, export_rows=decode_workbooks(files)[0], periods=files, key=inbox.FILE)


def same(spark, work, whole):
    t, plan = whole
    last = latest_version(work)
    state = to_payload(spark.read.parquet(last.state), t.payload_columns())
    assert diff(spark_rows(state), spark_rows(plan.replay.final_state())) == ""
    assert diff(spark_rows(spark.read.parquet(last.history)), spark_rows(plan.refreshed_history())) == ""


def test_files_dropped_one_by_one(spark, whole, tmp_path):
    t, plan = whole
    drop, work = tmp_path / "drop", str(tmp_path / "work")
    drop.mkdir()
    files = sorted(t.read(WORKBOOK_FILES).collect(), key=lambda r: (r["received_at"], r["file_name"]))
    typed = spark.createDataFrame([(r["file_name"], r["typed_period"]) for r in files if r["typed_period"]],
                                  "file_name string, typed_period string")
    for part in (files[:4], files[4:]):
        for r in part:
            (drop / r["file_name"]).write_bytes(r["content"])
            arrived = r["received_at"].replace(tzinfo=dt.timezone.utc).timestamp()
            os.utime(drop / r["file_name"], (arrived, arrived))
        inbox.run_inbox(t, inbox.folder_stream(spark, str(drop), 3, typed), work)
    same(spark, work, whole)
    versions = committed_versions(work)
    assert len(versions) == 4
    counters = ["file_name", "accepted", "total", "new", "updated", "removed"]
    audits = [r for v in versions for r in spark_rows(spark.read.parquet(f"{v.path}/audit").select(counters))]
    assert diff(audits, spark_rows(plan.audit().select(counters))) == ""
    unreadable = {r["file_name"] for v in versions for r in spark.read.parquet(f"{v.path}/unreadable").collect()}
    assert len(unreadable) == len(files) - len(audits) > 0


def test_stop_before_the_end_of_a_batch(spark, whole, tmp_path):
    t, _ = whole
    work = str(tmp_path / "work")

    def stopped(tables, folder, files, number):
        version = inbox.apply_workbooks(tables, folder, files, number)
        raise RuntimeError(f"stopped after {version.path}")
    with pytest.raises(Exception, match="stopped after"):
        inbox.run_inbox(t, inbox.table_stream(spark, t), work, stopped)
    inbox.run_inbox(t, inbox.table_stream(spark, t), work)
    assert len(committed_versions(work)) == 1
    same(spark, work, whole)


def test_typed_period_goes_before_the_file_name(spark):
    path = folder("sf0.001")
    rows = jobs.load_exports(spark, path)
    named = rows.where("imported_at >= '2026-04-01'").select(
        F.col("source_file").alias("file_name"), F.col("imported_at").alias("received_at")).first()
    periods = spark.createDataFrame([(*named, "typed by hand")],
                                    "file_name string, received_at timestamp_ntz, typed_period string")
    own = (F.col("source_file") == named["file_name"]) & (F.col("imported_at") == named["received_at"])
    typed = jobs.load_exports(spark, path, periods)
    assert {r[0] for r in typed.where(own).select("period").collect()} == {"typed by hand"}
    assert diff(spark_rows(typed.where(~own)), spark_rows(rows.where(~own))) == ""
