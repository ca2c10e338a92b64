"""Reports over an empty parcel table and a load with no uploads."""

from conftest import folder
from dwellwatch.operators import overview, views
from dwellwatch.operators import worklist as wl
from dwellwatch.operators.chase import courier_digest
from dwellwatch.plans.loading import plan_load
from dwellwatch.sources.tables import EXPORT_ROWS, PARCELS, Tables


def test_reports_over_an_empty_state(spark):
    base = Tables(spark, folder("sf0.01"))
    t = Tables(spark, base.folder, frames={PARCELS: base.parcels.limit(0)})
    assert t.latest is None
    fresh = overview.snapshot_freshness(t.parcels, t.latest).first()
    assert (fresh["latest"], fresh["age_days"], fresh["status"], fresh["rows_latest"]) == \
        (None, None, "empty", 0)
    cur = views.current_view(t.parcels, t.supervisors, t.latest, latest=t.latest)
    scope = views.regional_scope(views.active_view(cur, t.incident_rules))
    assert [tuple(r) for r in overview.point_board(scope).collect()] == [("total", None, 0, 1)]
    assert overview.parcel_count(scope).first()["n"] == 0
    assert overview.band_distribution(scope).count() == 0
    queued = wl.work_queues(wl.chaseable(wl.worklist(
        t.parcels, t.supervisors, t.incident_rules, t.latest, latest=t.latest)))
    assert {r["n"] for r in wl.queue_counts(queued).collect()} == {0}
    assert courier_digest(queued).count() == 3


def test_load_without_uploads_keeps_the_state(spark):
    base = Tables(spark, folder("sf0.01"))
    t = Tables(spark, base.folder, frames={EXPORT_ROWS: base.export_rows.limit(0)})
    plan = plan_load(t)
    assert plan.replay.final_state().count() == base.parcels.count()
    assert plan.audit().count() == 0
    assert plan.refreshed_history().count() == base.history.count()
