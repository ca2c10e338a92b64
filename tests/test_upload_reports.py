"""Reports that compare uploads with what came before equal plain walks over the uploads."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from conftest import folder
from dwellwatch import jobs
from dwellwatch.operators import worklist
from dwellwatch.plans.loading import plan_load, state_from_payload
from dwellwatch.sources.tables import Tables


def moment(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_chase_outcomes(spark):
    path = folder("sf0.001")
    t = Tables(spark, path)
    uploads = plan_load(t).uploads

    def state(last):
        """The parcels after the uploads up to number ``last``, from a load of their own."""
        arrived = t.export_rows.join(uploads.where(F.col("load_order") <= last), ["file_name", "received_at"], "left_semi")
        plan = plan_load(t, export_rows=arrived)
        return state_from_payload(plan.replay.final_state(), plan.payload_columns).checkpoint()
    want = Counter()
    days = uploads.where("accepted").groupBy("load_date").agg(F.min("load_order"), F.max("load_order")).collect()
    for day, first, last in days:
        before, after = state(first - 1), state(last)
        chased = worklist.chaseable(worklist.worklist(before, t.supervisors, t.incident_rules)).collect()
        left = {r["waybill"]: moment(r["last_scan_at"]) for r in after.where(
            F.col("snapshot_date") == after.agg(F.max("snapshot_date")).first()[0]).collect()}
        for r in chased:
            was, now = moment(r["last_scan_at"]), left.get(r["waybill"])
            fate = "gone" if r["waybill"] not in left else "moved" if was and now and now > was else "stuck"
            want[day, r["supervisor"], fate] += 1
    got = {(r["load_date"], r["supervisor"], fate): r[fate] for r in jobs.chase_outcomes(spark, path).collect()
           for fate in ("gone", "moved", "stuck") if r[fate]}
    assert got == dict(want) and len({k[2] for k in want}) == 3
    assert jobs.chase_outcomes(spark, path).where("chased <> gone + moved + stuck").isEmpty()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_export_drift(spark, name):
    path = folder(name)
    t = Tables(spark, path)
    columns = t.payload_columns()
    uploads = {}
    for r in plan_load(t).uploads.where("accepted").orderBy("load_order").collect():
        uploads[r["file_name"], r["received_at"]] = []
    for r in plan_load(t).parsed.select("file_name", "received_at", "payload").collect():
        uploads[r["file_name"], r["received_at"]].append(r["payload"])
    known = [list(r) for r in t.parcels.select(*columns).collect()]
    want = []
    for i, column in enumerate(columns):
        seen = {r[i] for r in known}
        before = sum(r[i] is not None for r in known) / len(known)
        for (file_name, received_at), rows in uploads.items():
            values = [r[i] for r in rows if r[i] is not None]
            new = sorted(set(values) - seen, key=lambda v: v.encode())
            share = len(values) / len(rows) if rows else None
            want.append((file_name, received_at.isoformat(), column, len(rows), share and round(share, 4),
                         before and round(before, 4), len(set(values)), len(new), new[0] if new else None))
            seen, before = seen | set(values), share
    assert diff(spark_rows(jobs.export_drift(spark, path)), want) == ""
