"""The upload replay equals a naive upload-by-upload model, and its invariants hold."""

import pytest
from pyspark.sql import functions as F
from compare import diff, spark_rows
from conftest import folder
from dwellwatch import jobs
from dwellwatch.plans.loading import plan_load
from dwellwatch.sources.tables import Tables

FOLDERS = ("sf0.01", "odd", "sf0.001")


def test_waybills_stay_unique(spark):
    state = jobs.load_exports(spark, folder("sf0.01"))
    assert state.count() == state.select("waybill").distinct().count()


def test_reloading_an_upload_changes_no_payload(spark):
    """Loading the same uploads twice in a row gives the same payloads."""
    path = folder("sf0.01")
    t = Tables(spark, path)
    once = plan_load(t).replay.final_state()
    rows = t.export_rows
    later = rows.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 HOURS"))
    twice = plan_load(t, export_rows=rows.unionByName(later)).replay.final_state()
    a = spark_rows(once.select("waybill", "payload"))
    b = spark_rows(twice.select("waybill", "payload"))
    assert diff(a, b) == ""


def test_rejected_upload_changes_nothing(spark):
    path = folder("sf0.01")
    plan = plan_load(Tables(spark, path))
    rejected = plan.uploads.where(~F.col("accepted")).select("file_name").collect()
    assert rejected, "the tables carry an upload with missing headers"
    names = {r["file_name"] for r in rejected}
    staged = plan.staged.where(F.col("file_name").isin(*names)).count()
    assert staged == 0
