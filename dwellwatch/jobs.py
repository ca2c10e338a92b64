"""Ready-to-run jobs: each takes a Spark session and a table folder.

A job reads the tables it needs from the folder (see ``sources.tables``),
builds its plan from the operators and returns the result DataFrame.  Jobs
that write files or tables do so under a fresh folder below the session's
shared checkpoint directory (``spark.checkpoint.dir``) and return the rows
they wrote.

Reports age parcels to ``as_of``, a date or an ISO text, by default
``REPORT_DATE``; ``None`` stands for the newest load date of the parcel table.
Filters are arguments too, with the presets below as defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dwellwatch import rules
from dwellwatch.operators import history as hist
from dwellwatch.operators import flow, forecast, incidents, losses, overview, subscriptions, views
from dwellwatch.operators import worklist as wlops
from dwellwatch.sources.tables import Tables

ReportDate = dt.date | str | None
# Day of the reports unless a caller names another one.
REPORT_DATE = dt.date(2026, 3, 31)

# Overview filter used by the filtered-overview jobs: two regional states and
# the two statuses of parcels that should be moving today.
OVERVIEW_FACETS = {"point_state": ["PA", "AM"],
                   "status": ["Em rota de entrega", "Recebido no ponto de entrega"]}
# Chase filter presets of the worklist jobs.
SUPERVISOR_PRESET_SMALL = 2
SUPERVISOR_PRESET_LARGE = 8
ATTENTION_BANDS = list(rules.ATTENTION_BANDS)
AGEING_BANDS = list(rules.DWELL_BANDS[1:])
MIN_OVERDUE_DAYS = 5


def _tables(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> Tables:
    return Tables(spark, folder, report_date=as_of)


def _current(t: Tables) -> DataFrame:
    return views.current_view(t.parcels, t.supervisors, t.as_of, latest=t.latest)


def _scope(t: Tables, active: bool = True) -> DataFrame:
    cur = _current(t)
    view = views.active_view(cur, t.incident_rules) if active else cur
    return views.regional_scope(view)


# --- views --------------------------------------------------------------

def latest_snapshot(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Parcels seen by the most recent load, as payload arrays with lineage."""
    t = _tables(spark, folder, as_of)
    return views.to_payload(views.latest_snapshot(t.parcels, t.latest), t.payload_columns())


def current_view(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """'Total' mode: latest parcels with supervisor, ages and dwell band."""
    t = _tables(spark, folder, as_of)
    return views.to_payload(_current(t), t.payload_columns(), views.VIEW_EXTRA_COLUMNS)


def active_view(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Default mode: the current view without resolved incidents."""
    t = _tables(spark, folder, as_of)
    view = views.active_view(_current(t), t.incident_rules)
    return views.to_payload(view, t.payload_columns(), views.VIEW_EXTRA_COLUMNS)


def regional_scope(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Active parcels at delivery points of the monitored states."""
    t = _tables(spark, folder, as_of)
    return views.to_payload(_scope(t), t.payload_columns(), views.VIEW_EXTRA_COLUMNS)


def facet_filter(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE,
                 facets: dict | None = None, active: bool = True) -> DataFrame:
    """Regional parcels under an overview filter; ``active`` hides resolved incidents."""
    t = _tables(spark, folder, as_of)
    view = views.facet_filter(_scope(t, active), **(OVERVIEW_FACETS if facets is None else facets))
    return views.to_payload(view, t.payload_columns(), views.VIEW_EXTRA_COLUMNS)


def parcel_ages(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Ages, bands and attention flag of every parcel row."""
    t = _tables(spark, folder, as_of)
    return views.parcel_ages(t.parcels, t.as_of)


def urgency_labels(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Urgency label of every parcel from its days past the deadline."""
    from dwellwatch.functions.dates import days_since
    from dwellwatch.functions.labels import urgency_label
    t = _tables(spark, folder, as_of)
    parcels = t.parcels
    d = days_since("due_at", t.as_of)
    return parcels.select("waybill", d.alias("days_overdue")).withColumn(
        "urgency", urgency_label("days_overdue"))


def reason_labels(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Display label and parcel count of every distinct reason text."""
    t = _tables(spark, folder, as_of)
    return incidents.reason_labels(t.parcels, t.incident_rules)


def facet_values(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Choices offered by each overview filter and the worklist supervisor filter."""
    t = _tables(spark, folder, as_of)
    return overview.facet_values(_current(t), t.supervisors)


def snapshot_freshness(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Latest snapshot date, its age and whether the table is fresh."""
    t = _tables(spark, folder, as_of)
    return overview.snapshot_freshness(t.parcels, t.as_of)


def vanished_parcels(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Parcels that stopped appearing before the latest load, with their ages."""
    t = _tables(spark, folder, as_of)
    return overview.vanished_parcels(t.parcels, t.supervisors, t.latest)


def snapshot_profile(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Parcels last seen per snapshot date."""
    return overview.snapshot_profile(_tables(spark, folder, as_of).parcels)


def ageing_outlook(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE,
                   days: int = 14) -> DataFrame:
    """Critical and lost parcels per supervisor on each coming day if nothing moves."""
    t = _tables(spark, folder, as_of)
    return flow.ageing_outlook(_scope(t), t.as_of, days)


def point_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Daily stock, arrivals and departures of every delivery point."""
    return flow.point_timeline(_tables(spark, folder).parcels)


def dwell_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of parcels still waiting after each number of days, per state."""
    return flow.dwell_survival(_tables(spark, folder).parcels)


def hub_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Hours that parcels spent in each sorting hub."""
    return flow.hub_delays(_tables(spark, folder).parcels)


def journey_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Which recorded step of a parcel's journey follows which, how often and after how many hours."""
    t = _tables(spark, folder)
    return flow.journey_steps(t.parcels, t.payload_columns())


def misrouted_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels at a point that doesn't serve their destination, with the point to send them on to."""
    t = _tables(spark, folder)
    return flow.misrouted_parcels(t.parcels, t.latest)


def loss_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Clients, merchants, places and couriers, alone or in pairs, with their share of lost parcels."""
    t = _tables(spark, folder)
    return losses.loss_hotspots(t.parcels, t.incident_rules)


def stock_forecast(spark: SparkSession, folder: str, known_day: ReportDate = None, days: int = 14) -> DataFrame:
    """Parcels that each entry point is expected to hold on the ``days`` after ``known_day``.

    Without a known day the forecast starts ``days`` before the latest load, so
    that it can be compared with what came.
    """
    t = _tables(spark, folder)
    if known_day is None:
        known_day = (t.latest or REPORT_DATE) - dt.timedelta(days=days)
    return forecast.stock_forecast(t.parcels, known_day, days)


# --- overview and board ---------------------------------------------------

def parcel_count(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.parcel_count(_scope(_tables(spark, folder, as_of)))


def overview_kpis(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.overview_kpis(_scope(_tables(spark, folder, as_of)))


def filtered_overview_kpis(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE,
                           facets: dict | None = None, active: bool = True) -> DataFrame:
    scope = views.facet_filter(_scope(_tables(spark, folder, as_of), active),
                               **(OVERVIEW_FACETS if facets is None else facets))
    return overview.filtered_overview_kpis(scope)


def supervisor_band_matrix(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.supervisor_band_matrix(_scope(_tables(spark, folder, as_of)))


def band_distribution(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.band_distribution(_scope(_tables(spark, folder, as_of)))


def band_distribution_total_mode(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.band_distribution(_scope(_tables(spark, folder, as_of), active=False))


def idle_distribution(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.idle_distribution(_scope(_tables(spark, folder, as_of)))


def count_by_state(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.count_by_state(_scope(_tables(spark, folder, as_of)))


def count_by_status(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.count_by_status(_scope(_tables(spark, folder, as_of)))


def count_by_supervisor(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.count_by_supervisor(_scope(_tables(spark, folder, as_of)))


def top_points(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.top_points(_scope(_tables(spark, folder, as_of)))


def top_merchants(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.top_merchants(_scope(_tables(spark, folder, as_of)))


def top_couriers(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.top_couriers(_scope(_tables(spark, folder, as_of)))


def top_critical_reasons(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.top_critical_reasons(_scope(_tables(spark, folder, as_of)))


def oldest_parcels(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.oldest_parcels(_scope(_tables(spark, folder, as_of)))


def point_board(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.point_board(_scope(_tables(spark, folder, as_of)))


def unassigned_points(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.unassigned_points(_current(_tables(spark, folder, as_of)))


def supervisor_scorecard(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    t = _tables(spark, folder, as_of)
    return overview.supervisor_scorecard(incidents.with_reason_flags(_scope(t), t.incident_rules))


def dwell_quantiles_by_point(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.dwell_quantiles_by_point(_scope(_tables(spark, folder, as_of)))


def distinct_couriers_by_point(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return overview.distinct_couriers_by_point(_scope(_tables(spark, folder, as_of)))


def subscribed_reports(spark: SparkSession, folder: str, requests: DataFrame,
                       as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Headline figures of many requests, each with its own date, mode and filters."""
    t = _tables(spark, folder, as_of)
    return subscriptions.subscribed_reports(_scope(t, active=False), t.incident_rules, requests, t.as_of)


# --- history ------------------------------------------------------------------

def daily_rollup(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return hist.daily_rollup(_scope(_tables(spark, folder, as_of), active=False))


def band_trend(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return hist.band_trend(_tables(spark, folder, as_of).history)


def history_gaps(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return hist.history_gaps(_tables(spark, folder, as_of).history)


# --- worklist -------------------------------------------------------------------

def _worklist(t: Tables) -> DataFrame:
    return wlops.worklist(t.parcels, t.supervisors, t.incident_rules, t.as_of, latest=t.latest)


def _chaseable(t: Tables) -> DataFrame:
    return wlops.chaseable(_worklist(t))


def worklist(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return wlops.report_columns(_worklist(_tables(spark, folder, as_of)))


def worklist_chaseable(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return wlops.report_columns(_chaseable(_tables(spark, folder, as_of)))


def worklist_by_supervisor(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    t = _tables(spark, folder, as_of)
    names = wlops.first_supervisors(t.supervisors, SUPERVISOR_PRESET_SMALL)
    return wlops.report_columns(wlops.by_supervisors(_chaseable(t), names))


def worklist_by_band(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    t = _tables(spark, folder, as_of)
    return wlops.report_columns(wlops.by_bands(_chaseable(t), ATTENTION_BANDS))


def worklist_min_overdue(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    t = _tables(spark, folder, as_of)
    return wlops.report_columns(wlops.min_overdue(_chaseable(t), MIN_OVERDUE_DAYS))


def worklist_anomalies(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return wlops.report_columns(wlops.anomalies(_chaseable(_tables(spark, folder, as_of))))


def worklist_filtered(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE,
                      supervisors: list | None = None, bands: list | None = None,
                      overdue_at_least: int = 1, anomalies_only: bool = True) -> DataFrame:
    """The chaseable worklist under the chase filters; an empty list does not filter."""
    t = _tables(spark, folder, as_of)
    if supervisors is None:
        supervisors = wlops.first_supervisors(t.supervisors, SUPERVISOR_PRESET_LARGE)
    return wlops.report_columns(wlops.filtered(
        _chaseable(t), supervisors=supervisors, bands=AGEING_BANDS if bands is None else bands,
        overdue_at_least=overdue_at_least, anomalies_only=anomalies_only))


def _queued(t: Tables) -> DataFrame:
    return wlops.work_queues(_chaseable(t))


def work_queues(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return wlops.report_columns(_queued(_tables(spark, folder, as_of)), "queue")


def queue_counts(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return wlops.queue_counts(_queued(_tables(spark, folder, as_of)))


def worklist_kpis(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return wlops.worklist_kpis(_chaseable(_tables(spark, folder, as_of)))


def courier_workload(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Chaseable parcels per courier across points."""
    return wlops.courier_workload(_chaseable(_tables(spark, folder, as_of)))


def point_band_pivot(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return wlops.point_band_pivot(_chaseable(_tables(spark, folder, as_of)))


def point_summary(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return wlops.point_summary(_queued(_tables(spark, folder, as_of)))


def point_alert_summary(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return wlops.point_alert_summary(_queued(_tables(spark, folder, as_of)))


def courier_summary(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    return wlops.courier_summary(_queued(_tables(spark, folder, as_of)))


def point_detail(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    from dwellwatch.operators.chase import point_detail as detail
    return detail(_queued(_tables(spark, folder, as_of)))


def courier_digest(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE,
                   reply_by: str | None = None) -> DataFrame:
    from dwellwatch.operators.chase import courier_digest as digest
    return digest(_queued(_tables(spark, folder, as_of)), reply_by)


# --- loading exports ----------------------------------------------------------

def _load_plan(spark: SparkSession, folder: str, materialize: bool = False, periods: DataFrame | None = None):
    """The load plan of a folder; single-output jobs skip the shared checkpoints."""
    from dwellwatch.plans.loading import plan_load
    return plan_load(_tables(spark, folder), materialize=materialize, periods=periods)


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of arriving uploads in load order with their sizes."""
    from dwellwatch.sources import exports
    return exports.uploads(_tables(spark, folder).export_rows)


def period_from_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Period named in every distinct upload file name."""
    from dwellwatch.sources import exports
    names = _tables(spark, folder).export_rows.select("file_name").distinct()
    return names.withColumn("period", exports.period_from_filename("file_name"))


def resolve_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Cell position bound to every contract column in every upload."""
    from dwellwatch.sources import exports
    return exports.resolve_headers(_load_plan(spark, folder).bindings)


def validate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unknown headers per upload, and which uploads are rejected."""
    return _load_plan(spark, folder).problems


def parse_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of accepted uploads as payload arrays with missing tokens as NULL."""
    return _load_plan(spark, folder).parsed.drop("cells")


def staged_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, lineage-stamped rows of every accepted upload."""
    from dwellwatch.sources import exports
    return exports.staged_batch(_load_plan(spark, folder).parsed)


def quarantine_bad_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a waybill, written to their own table and returned from it."""
    from dwellwatch.session import new_run_dir
    path = new_run_dir(spark, "quarantine")
    _load_plan(spark, folder).quarantine.write.parquet(path)
    return spark.read.parquet(path)


def load_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten rows of the first ten columns of every accepted upload."""
    from dwellwatch.sources import exports
    plan = _load_plan(spark, folder)
    return exports.load_preview(plan.parsed, plan.inventory, plan.payload_columns)


def repeated_waybills(spark: SparkSession, folder: str) -> DataFrame:
    """Waybills repeated inside one upload and whether the copies agree."""
    from dwellwatch.sources import exports
    return exports.repeated_waybills(_load_plan(spark, folder).parsed)


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose file-name date is older than their load date."""
    from dwellwatch.sources import exports
    plan = _load_plan(spark, folder)
    return exports.late_uploads(plan.inventory, plan.bindings)


def import_workbooks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rows of all accepted workbooks.

    The rows, the files that cannot be read and the header problems are
    written as tables ``rows``, ``unreadable`` and ``header_problems``.
    """
    from dwellwatch.session import new_run_dir
    from dwellwatch.sources import workbooks
    from dwellwatch.sources.tables import WORKBOOK_FILES
    t = _tables(spark, folder)
    path = out_dir or new_run_dir(spark, "workbooks")
    results = workbooks.import_workbooks(t.read(WORKBOOK_FILES), t.column_contract)
    for name, table in zip(("rows", "unreadable", "header_problems"), results):
        table.write.parquet(f"{path}/{name}")
    return spark.read.parquet(f"{path}/rows")


def upsert_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """State after upserting every staged row in load order, before purges."""
    return _load_plan(spark, folder).replay.upserted()


def purge_superseded(spark: SparkSession, folder: str) -> DataFrame:
    """Rows deleted by same-day purges and the upload that deleted each."""
    return _load_plan(spark, folder).replay.purged()


def parcel_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each upload did to each parcel, field by field, for systems that follow the backlog."""
    plan = _load_plan(spark, folder)
    return plan.replay.changes(plan.payload_columns)


def load_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per-upload load counters against the evolving state."""
    return _load_plan(spark, folder, materialize=True).audit()


def history_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """History after all uploads, written as a new table and returned from it."""
    from dwellwatch.session import new_run_dir
    path = new_run_dir(spark, "history")
    _load_plan(spark, folder, materialize=True).refreshed_history().write.parquet(path)
    return spark.read.parquet(path)


def load_exports(spark: SparkSession, folder: str, periods: DataFrame | None = None) -> DataFrame:
    """Apply every upload in arrival order; write the next state and side outputs
    to a new folder and return the state written there.

    ``periods(file_name, received_at, typed_period)`` names the reference period
    of uploads whose file name doesn't tell it.
    """
    from dwellwatch.plans.loading import write_load
    from dwellwatch.session import new_run_dir
    t = _tables(spark, folder)
    plan = _load_plan(spark, folder, materialize=True, periods=periods)
    paths = write_load(plan, new_run_dir(spark, "load"))
    state = spark.read.parquet(paths["state"])
    return views.to_payload(state, t.payload_columns())


def chase_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of chased parcels by the end of each load date: gone, moved or stuck, per supervisor."""
    from dwellwatch.operators import outcomes
    from dwellwatch.plans.loading import plan_load
    t = _tables(spark, folder)
    plan = plan_load(t, fields=outcomes.FIELDS)
    return outcomes.chase_outcomes(plan.replay, t.supervisors, t.incident_rules)


def export_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload and column: how full it is, against the upload before, and values never seen."""
    from dwellwatch.operators.drift import export_drift as drift
    plan = _load_plan(spark, folder, materialize=True)
    return drift(plan.parsed, plan.uploads, plan.initial, plan.payload_columns)


def upsert_history(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Today's regional rollup recorded into history, written back as a new table."""
    from dwellwatch.session import new_run_dir
    t = _tables(spark, folder, as_of)
    out = hist.upsert_history(t.history, hist.daily_rollup(_scope(t, active=False)))
    path = new_run_dir(spark, "history")
    out.write.parquet(path)
    return spark.read.parquet(path)


# --- exports ------------------------------------------------------------------

def _export_dir(spark: SparkSession) -> str:
    from dwellwatch.session import new_run_dir
    return new_run_dir(spark, "exports")


def export_point_csv(spark: SparkSession, folder: str, out_dir: str | None = None,
        as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Write one CSV per chase queue and point; return the data lines written."""
    from dwellwatch.plans.exporting import point_csv_files
    t = _tables(spark, folder, as_of)
    rows, _ = point_csv_files(_queued(t), t.as_of,
                              out_dir or _export_dir(spark))
    return rows


def export_queue_csv(spark: SparkSession, folder: str, out_dir: str | None = None,
        as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Write one full CSV per chase queue; return the data lines written."""
    from dwellwatch.plans.exporting import queue_csv_files
    t = _tables(spark, folder, as_of)
    rows, _ = queue_csv_files(_queued(t), t.as_of,
                              out_dir or _export_dir(spark))
    return rows


def export_digest(spark: SparkSession, folder: str, out_dir: str | None = None,
        as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Write the courier chase message as one text file; return its lines."""
    from dwellwatch.plans.exporting import digest_file
    t = _tables(spark, folder, as_of)
    rows, _ = digest_file(_queued(t), t.as_of, out_dir or _export_dir(spark))
    return rows


def chase_messages(spark: SparkSession, folder: str, settings: DataFrame, out_dir: str | None = None,
                   as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """Write one chase message per row of ``settings`` as a text file; return their lines."""
    from dwellwatch.plans.exporting import message_files
    t = _tables(spark, folder, as_of)
    lines, _ = message_files(_queued(t), settings, t.as_of, out_dir or _export_dir(spark))
    return lines


# --- streaming ------------------------------------------------------------------

def ingest_stream(spark: SparkSession, folder: str, work_dir: str | None = None,
                  closed: bool = True) -> DataFrame:
    """Drain the folder's export rows as a stream of uploads and return the final state.

    The same ``work_dir`` resumes an earlier run.  ``closed`` says that every
    upload has arrived as a whole (see ``streaming.ingest``).
    """
    from dwellwatch.session import new_run_dir
    from dwellwatch.sources.tables import EXPORT_ROWS
    from dwellwatch.streaming.ingest import run_ingest
    t = _tables(spark, folder)
    version = run_ingest(spark, t, t.path(EXPORT_ROWS), work_dir or new_run_dir(spark, "ingest"),
                         closed=closed)
    state = spark.read.parquet(version.state) if version else t.parcels
    return views.to_payload(state, t.payload_columns())


def workbook_inbox(spark: SparkSession, folder: str, work_dir: str | None = None,
                   inbox: str | None = None) -> DataFrame:
    """Load arriving workbooks and return the parcel state, one row per waybill.

    The workbooks come from the table of workbook files, or from the ``.xlsx``
    files in the folder ``inbox``.  The same ``work_dir`` resumes an earlier
    run; it also keeps history, counters, unreadable files and header problems
    (see ``streaming.inbox``).
    """
    from dwellwatch.session import new_run_dir
    from dwellwatch.streaming.inbox import folder_stream, run_inbox, table_stream
    t = _tables(spark, folder)
    files = folder_stream(spark, inbox) if inbox else table_stream(spark, t)
    version = run_inbox(t, files, work_dir or new_run_dir(spark, "inbox"))
    state = spark.read.parquet(version.state) if version else t.parcels
    return views.to_payload(state, t.payload_columns())


def alert_stream(spark: SparkSession, folder: str, work_dir: str | None = None, closed: bool = True) -> DataFrame:
    """Parcels that an upload shows with a new alert reason; the same ``work_dir`` resumes."""
    from dwellwatch.session import new_run_dir
    from dwellwatch.sources.tables import EXPORT_ROWS
    from dwellwatch.streaming.alerts import run_alerts
    t = _tables(spark, folder)
    return run_alerts(spark, t, t.path(EXPORT_ROWS), work_dir or new_run_dir(spark, "alerts"), closed=closed)


def live_board(spark: SparkSession, folder: str, work_dir: str | None = None, closed: bool = True) -> DataFrame:
    """The regional point board after every accepted upload; the same ``work_dir`` resumes."""
    from dwellwatch.session import new_run_dir
    from dwellwatch.sources.tables import EXPORT_ROWS
    from dwellwatch.streaming.board import run_live_board
    t = _tables(spark, folder)
    return run_live_board(spark, t, t.path(EXPORT_ROWS), work_dir or new_run_dir(spark, "boards"), closed=closed)


# --- composite reports ------------------------------------------------------------

def overview_report(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE,
                    facets: dict | None = None, active: bool = True) -> DataFrame:
    """The overview under a filter, all panels in one long result."""
    from dwellwatch.plans.reports import OverviewRequest
    from dwellwatch.plans.reports import overview_report as report
    return report(_tables(spark, folder, as_of), OverviewRequest(
        active, OVERVIEW_FACETS if facets is None else facets))


def chase_worklist_report(spark: SparkSession, folder: str, as_of: ReportDate = REPORT_DATE) -> DataFrame:
    """The full chase job over the chaseable worklist, files written to a new folder."""
    from dwellwatch.plans.reports import chase_worklist_report as report
    from dwellwatch.session import new_run_dir
    return report(_tables(spark, folder, as_of), new_run_dir(spark, "chase"))


def nightly_refresh(spark: SparkSession, folder: str, work_dir: str | None = None,
                    closed: bool = True) -> DataFrame:
    """Load the new uploads, then rebuild board, exports and digest at the load date.

    The same ``work_dir`` continues from the last run.  ``closed`` says that
    every upload has arrived as a whole; otherwise the newest waits.
    """
    from dwellwatch.plans.reports import nightly_refresh as refresh
    from dwellwatch.session import new_run_dir
    return refresh(_tables(spark, folder, None), work_dir or new_run_dir(spark, "nightly"), closed)


def incremental_refresh(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Load day by day, each upload once; one row of counts per run."""
    from dwellwatch.plans.refresh import incremental_refresh as refresh
    from dwellwatch.session import new_run_dir
    return refresh(_tables(spark, folder), work_dir or new_run_dir(spark, "refresh"))
