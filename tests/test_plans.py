"""Physical plans: filters reach the scan, columns are pruned, dimensions are
broadcast and no Python function runs in a report plan."""

import contextlib
import io

import pytest

from conftest import folder
from dwellwatch import jobs
from dwellwatch.plans.loading import plan_load
from dwellwatch.sources.tables import Tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def parcel_scans(text: str) -> list[str]:
    blocks = text.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and "parcels.parquet" in b]


def test_overview_scan_is_pruned_and_filtered(spark):
    text = plan_text(jobs.overview_kpis(spark, folder("sf0.01")))
    scans = parcel_scans(text)
    assert scans
    for scan in scans:
        assert "EqualTo(snapshot_date," in scan
        assert "In(point_state" in scan
        schema = scan.split("ReadSchema:")[1]
        assert "dest_street" not in schema and "last_scan:" not in schema


def test_supervisor_and_rules_joins_are_broadcast(spark):
    text = plan_text(jobs.worklist(spark, folder("sf0.01")))
    assert "SortMergeJoin" not in text
    assert text.count("BroadcastHashJoin") >= 3


@pytest.mark.parametrize("name", ["overview_kpis", "point_board", "worklist", "point_band_pivot",
                                  "supervisor_scorecard", "distinct_couriers_by_point",
                                  "dwell_quantiles_by_point", "point_summary"])
def test_reports_run_without_python(spark, name):
    text = plan_text(getattr(jobs, name)(spark, folder("sf0.01")))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in text


def test_point_board_scans_once(spark):
    text = plan_text(jobs.point_board(spark, folder("sf0.01")))
    assert "Expand" in text
    assert len(parcel_scans(text)) == 1


def test_load_reads_the_state_once_for_the_next_and_few_columns_for_the_counters(spark):
    replay = plan_load(Tables(spark, folder("sf0.01")), materialize=False).replay
    assert len(parcel_scans(plan_text(replay.final_state()))) == 1
    for scan in parcel_scans(plan_text(replay.lifecycle)):
        assert "dest_street" not in scan.split("ReadSchema:")[1]
    kept = plan_load(Tables(spark, folder("sf0.01"))).replay
    assert len(parcel_scans(plan_text(kept.writes.drop("payload", "_prev_payload")))) == 2
