"""Alerts of a stream that stops and goes on equal a walk over the uploads in order."""

import os

import pyarrow.parquet as pq

from conftest import folder
from dwellwatch import jobs
from dwellwatch.sources.tables import Tables
from dwellwatch.streaming.alerts import run_alerts


def expected(spark, path):
    t = Tables(spark, path)
    at = t.payload_columns().index("reason")
    labels = {r["reason"]: r["alert_label"] for r in t.incident_rules.where("alert_label IS NOT NULL").collect()}
    last = {r["waybill"]: r["reason"] for r in t.parcels.select("waybill", "reason").collect()}
    out = set()
    for r in jobs.staged_batch(spark, path).orderBy("received_at", "file_name").collect():
        reason = r["payload"][at]
        if reason in labels and last.get(r["waybill"]) != reason:
            out.add((r["file_name"], r["received_at"], r["waybill"], reason, labels[reason]))
        last[r["waybill"]] = reason
    return out


def test_alerts_over_restarts(spark, tmp_path):
    path = folder("sf0.01")
    want = expected(spark, path)
    assert want
    inbox, work, seen = tmp_path / "inbox", str(tmp_path / "work"), []
    inbox.mkdir()
    rows = pq.read_table(os.path.join(path, "export_rows.parquet")).sort_by(
        [("received_at", "ascending"), ("file_name", "ascending"), ("row_num", "ascending")])
    third = rows.num_rows // 3
    for part in range(3):
        pq.write_table(rows.slice(part * third, third if part < 2 else None), inbox / f"{part}.parquet")
        alerts = run_alerts(spark, Tables(spark, path), str(inbox), work, closed=part == 2)
        seen.append(alerts.count())
    got = [(r["file_name"], r["received_at"], r["waybill"], r["reason"], r["alert_label"]) for r in alerts.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert seen == sorted(seen)
    again = run_alerts(spark, Tables(spark, path), str(inbox), work, closed=True)
    assert again.count() == len(want)
