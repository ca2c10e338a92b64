"""The board after every upload equals a full count of the state that a load up to that upload leaves."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import diff, spark_rows
from conftest import folder
from dwellwatch.operators import overview, views
from dwellwatch.plans.loading import plan_load, state_from_payload
from dwellwatch.sources.tables import Tables
from dwellwatch.streaming.board import run_live_board


def full_counts(spark, t):
    """One load and one full board per accepted upload."""
    uploads = plan_load(t).uploads
    out = []
    for u in uploads.where("accepted").collect():
        arrived = uploads.where(F.col("load_order") <= u["load_order"])
        plan = plan_load(t, export_rows=t.export_rows.join(arrived, ["file_name", "received_at"], "left_semi"))
        state = state_from_payload(plan.replay.final_state(), plan.payload_columns).checkpoint()
        view = views.active_view(views.current_view(state, t.supervisors, u["load_date"]), t.incident_rules)
        board = overview.point_board(views.regional_scope(view))
        out += [(u["file_name"], u["received_at"].isoformat(), *row) for row in spark_rows(board)]
    return out


def test_boards_over_a_restart(spark, tmp_path):
    path = folder("sf0.001")
    t = Tables(spark, path)
    want = full_counts(spark, t)
    assert len({w[:2] for w in want}) > 2
    inbox, work = tmp_path / "inbox", str(tmp_path / "work")
    inbox.mkdir()
    rows = pq.read_table(os.path.join(path, "export_rows.parquet")).sort_by(
        [("received_at", "ascending"), ("file_name", "ascending"), ("row_num", "ascending")])
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), inbox / "0.parquet")
    first = spark_rows(run_live_board(spark, t, str(inbox), work))
    assert first and not set(first) - set(want)
    pq.write_table(rows.slice(half), inbox / "1.parquet")
    assert diff(spark_rows(run_live_board(spark, t, str(inbox), work, closed=True)), want) == ""
    assert diff(spark_rows(run_live_board(spark, t, str(inbox), work, closed=True)), want) == ""
