"""Report date, filters, command-line arguments and storage paths."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import folder
from dwellwatch import jobs
from dwellwatch.__main__ import job_arguments
from dwellwatch.operators.overview import distinct_couriers_by_point
from dwellwatch.sources.exports import period_from_filename
from dwellwatch.sources.storage import open_uri, resolve


def test_freshness_depends_on_the_report_date(spark):
    path = folder("sf0.001")
    found = {day: jobs.snapshot_freshness(spark, path, day).first()
             for day in (dt.date(2026, 3, 31), "2026-04-02", None)}
    assert [(r["status"], r["age_days"]) for r in found.values()] == [("today", 0), ("stale", 2), ("today", 0)]


def test_filters_change_the_result(spark):
    path = folder("sf0.01")
    preset = jobs.filtered_overview_kpis(spark, path).first()["total"]
    everything = jobs.filtered_overview_kpis(spark, path, facets={}).first()["total"]
    total_mode = jobs.filtered_overview_kpis(spark, path, facets={}, active=False).first()["total"]
    assert preset < everything < total_mode
    few = jobs.worklist_filtered(spark, path).count()
    more = jobs.worklist_filtered(spark, path, supervisors=[], bands=[], anomalies_only=False).count()
    assert few < more


def test_command_line_arguments():
    got = job_arguments(jobs.filtered_overview_kpis, ["as_of=2026-04-02", "active=false", 'facets={"point": ["A"]}'])
    assert got == {"as_of": "2026-04-02", "active": False, "facets": {"point": ["A"]}}
    assert job_arguments(jobs.top_points, []) == {"as_of": dt.date.today()}
    assert job_arguments(jobs.load_exports, []) == {}
    with pytest.raises(SystemExit):
        job_arguments(jobs.top_points, ["colour=red"])


def test_paths_without_scheme_belong_to_the_default_file_system(spark):
    assert resolve("/shared/x").startswith("file:/")
    assert resolve("s3a://bucket/x") == "s3a://bucket/x"
    assert open_uri("file:/shared/x")[1] == open_uri("file:///shared/x")[1] == "/shared/x"
    spark.conf.set("fs.defaultFS", "hdfs://127.0.0.1:8020")
    try:
        assert resolve("/shared/x") == "hdfs://127.0.0.1:8020/shared/x"
    finally:
        spark.conf.unset("fs.defaultFS")


def test_distinct_couriers_beyond_the_exact_range(spark):
    rows = spark.range(40_000).select(F.lit("ABC01").alias("point"), (F.col("id") % 9_000).cast("string").alias("courier"))
    got = distinct_couriers_by_point(rows).first()
    assert got["parcels"] == 40_000 and abs(got["couriers"] - 9_000) < 0.03 * 9_000


def test_periods_of_file_names(spark):
    periods = {"backlog_2026-04-02_manha.xlsx": "2026-04-02", "backlog_02_04_A_02_04.xlsx": "02_04_A_02_04",
               "x_1_2_a_3_4.csv": "1_2_a_3_4", "2026-01-01_2026-02-02.xlsx": "2026-01-01", "no date": "no date",
               "a.b.xlsx": "a.b"}
    rows = spark.createDataFrame([(n,) for n in periods], "name string").select(
        "name", period_from_filename("name").alias("period"))
    assert {r["name"]: r["period"] for r in rows.collect()} == periods
