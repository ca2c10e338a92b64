"""The composite reports agree with the individual jobs they gather."""

import tempfile

from conftest import folder
from dwellwatch import jobs
from dwellwatch.operators import overview, views
from dwellwatch.plans.reports import ChaseRequest, chase_worklist_report, nightly_refresh
from dwellwatch.sources.tables import PARCELS, Tables
from dwellwatch.streaming.ingest import latest_version


def panel(df, section):
    return [r for r in df.collect() if r["section"] == section]


def test_overview_report_matches_jobs(spark):
    path = folder("sf0.01")
    report = jobs.overview_report(spark, path)
    kpis = {r["label"]: r["value"] for r in panel(report, "kpis")}
    want = jobs.filtered_overview_kpis(spark, path).first().asDict()
    assert kpis["total"] == want["total"] and kpis["undated"] == want["undated"]
    assert abs(kpis["pct_attention"] - want["pct_attention"]) < 1e-9
    fresh = panel(report, "freshness")[0]
    assert fresh["label"] == "today" and fresh["value"] == 0
    assert len(panel(report, "oldest")) <= 200
    trend = panel(report, "trend")
    assert len(trend) == 4 * Tables(spark, path).history.count()


def test_chase_report_writes_files_and_counts(spark):
    path = folder("sf0.01")
    out = tempfile.mkdtemp(prefix="dwellwatch-chase-")
    report = chase_worklist_report(Tables(spark, path), out, ChaseRequest())
    kpis = {r["label"]: r["value"] for r in panel(report, "kpis")}
    want = jobs.worklist_kpis(spark, path).first().asDict()
    assert {k: int(v) for k, v in kpis.items()} == want
    files = panel(report, "files")
    assert any(r["label"].startswith("message/whatsapp_com_entregador_") for r in files)
    queues = {r["label"]: r["n"] for r in panel(report, "queues")}
    assert sum(queues.values()) == want["total"]


def test_chase_report_with_filters(spark):
    path = folder("sf0.01")
    out = tempfile.mkdtemp(prefix="dwellwatch-chase-")
    request = ChaseRequest(bands=["Mais de 20 (Extravio)"], overdue_at_least=1)
    report = chase_worklist_report(Tables(spark, path), out, request)
    total = {r["label"]: r["value"] for r in panel(report, "kpis")}["total"]
    from dwellwatch.operators import worklist as wl
    t = Tables(spark, path)
    base = wl.chaseable(wl.worklist(t.parcels, t.supervisors, t.incident_rules, t.latest,
                                    latest=t.latest))
    assert total == wl.filtered(base, bands=request.bands, overdue_at_least=1).count()


def test_nightly_refresh_reports_on_the_loaded_state(spark):
    path = folder("sf0.01")
    run = tempfile.mkdtemp(prefix="dwellwatch-nightly-")
    report = nightly_refresh(Tables(spark, path), run)
    loads = panel(report, "load")
    assert len(loads) == Tables(spark, path).export_rows.select(
        "file_name", "received_at").distinct().count()
    after = Tables(spark, path, {PARCELS: latest_version(f"{run}/load").state})
    cur = views.current_view(after.parcels, after.supervisors, after.latest, latest=after.latest)
    scope = views.regional_scope(views.active_view(cur, after.incident_rules))
    board_total = [r["n"] for r in panel(report, "board") if r["sublabel"] == "total"]
    assert board_total == [overview.parcel_count(scope).first()["n"]]
    assert str(after.latest) == "2026-04-03"
