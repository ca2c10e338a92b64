"""Several report requests and chase messages in one run."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import folder
from dwellwatch import jobs
from dwellwatch.operators.subscriptions import REQUEST_SCHEMA

DAY = dt.date(2026, 4, 4)


def test_requests_with_all_kinds_of_filters(spark):
    path = folder("sf0.001")
    top = {f: [r[0] for r in jobs.facet_filter(spark, path, facets={}).join(
        jobs._tables(spark, path).parcels.select("waybill", f), "waybill").where(F.col(f).isNotNull())
        .groupBy(f).count().orderBy(F.desc("count"), f).limit(3).collect()] for f in ("point", "merchant", "point_state")}
    rows = [(1, DAY, "total", None, None, None, None, None, None),
            (2, DAY, "active", top["point_state"][:1] * 2, [], None, None, top["merchant"], None),
            (3, DAY, "active", None, top["point"] + [None], None, None, None, None),
            (4, DAY, "total", ["nowhere"], None, None, None, None, None)]
    got = {r["request"]: tuple(r[3:]) for r in jobs.subscribed_reports(
        spark, path, spark.createDataFrame(rows, REQUEST_SCHEMA)).collect()}
    for number, _, mode, *lists in rows:
        facets = dict(zip(("point_state", "point", "supervisor", "status", "merchant", "client"), lists))
        alone = jobs.filtered_overview_kpis(spark, path, DAY, facets, mode == "active").first()
        assert got[number] == tuple(alone[:5])
    assert jobs.subscribed_reports(spark, path, spark.createDataFrame([], REQUEST_SCHEMA)).count() == 0


def test_message_files(spark, tmp_path):
    path = folder("sf0.001")
    names = [r[0] for r in jobs._tables(spark, path).supervisors.where("supervisor IS NOT NULL")
             .select("supervisor").distinct().orderBy("supervisor").collect()]
    settings = spark.createDataFrame(
        [("north/south", names, [], 0, False, "17h"), ("nobody", ["?"], [], 0, False, "")],
        "message string, supervisors array<string>, bands array<string>, overdue_at_least int, "
        "anomalies_only boolean, reply_by string")
    lines = [r["line"] for r in jobs.chase_messages(spark, path, settings, str(tmp_path / "out")).orderBy("line_no").collect()]
    written, = (tmp_path / "out").glob("*.txt")
    assert "north%2Fsouth" in written.name
    assert written.read_text("utf-8") == "\n".join(lines)
    assert "17h" in lines[-2]
