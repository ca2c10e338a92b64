"""Composite jobs: the overview report, the chase worklist report and the nightly refresh.

Each returns one long-format DataFrame ``(section, label, sublabel, n,
value, rank)`` holding all its panels, so one action computes the whole
report.  The scope that every panel aggregates is checkpointed once to the
shared checkpoint folder (it is narrow: a dozen columns of the parcels in
scope), so the parcel table is scanned and joined once, not once per panel.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.dates import ColumnOrDate
from dwellwatch.operators import history as hist
from dwellwatch.operators import overview, views
from dwellwatch.operators import worklist as wlops
from dwellwatch.sources.tables import Tables

REPORT_COLUMNS = ("section", "label", "sublabel", "n", "value", "rank")

_SCOPE_COLUMNS = ("waybill", "point", "point_state", "supervisor", "status", "merchant", "client",
                  "courier", "reason", "days_at_point", "days_idle", "band")


def _panel(df: DataFrame, section: str, label: Column | str | None = None,
           sublabel: Column | str | None = None, n: Column | str | None = None,
           value: Column | str | None = None, rank: Column | str | None = None) -> DataFrame:
    def col(c, t):
        if c is None:
            return F.lit(None).cast(t)
        return (F.col(c) if isinstance(c, str) else c).cast(t)
    return df.select(F.lit(section).alias("section"), col(label, "string").alias("label"),
                     col(sublabel, "string").alias("sublabel"), col(n, "long").alias("n"),
                     col(value, "double").alias("value"), col(rank, "int").alias("rank"))


def _union(panels: list[DataFrame]) -> DataFrame:
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def _kpi_panel(kpis: DataFrame, section: str) -> DataFrame:
    metrics = [c for c in kpis.columns]
    entries = F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).cast("double").alias("v"))
                        for m in metrics])
    return _panel(kpis.select(F.inline(entries)), section, label="m", value="v")


@dataclass
class OverviewRequest:
    """Scope of an overview: mode and the optional facet lists."""

    active: bool = True
    facets: dict | None = None


def overview_report(tables: Tables, request: OverviewRequest = OverviewRequest(),
                    as_of: ColumnOrDate | None = None) -> DataFrame:
    """Freshness, KPIs, trend, band matrix, distributions, rankings and oldest parcels."""
    parcels = tables.parcels
    latest = tables.latest
    as_of = tables.as_of if as_of is None else as_of
    cur = views.current_view(parcels, tables.supervisors, as_of, latest=latest)
    view = views.active_view(cur, tables.incident_rules) if request.active else cur
    scope = views.facet_filter(views.regional_scope(view), **(request.facets or {}))
    scope = scope.select(*_SCOPE_COLUMNS).checkpoint(eager=True)

    fresh = overview.snapshot_freshness(parcels, as_of)
    matrix = overview.supervisor_band_matrix(scope)
    panels = [
        _panel(fresh, "freshness", label="status", sublabel=F.col("latest").cast("string"),
               n="rows_latest", value="age_days"),
        _kpi_panel(overview.filtered_overview_kpis(scope), "kpis"),
        _panel(hist.band_trend(tables.history), "trend", label="band",
               sublabel=F.col("snapshot_date").cast("string"), n="n", value="total"),
        _panel(matrix, "supervisor_band", label="supervisor", sublabel="band", n="n",
               value="sup_total", rank="sup_rank"),
        _panel(overview.band_distribution(scope), "band", label="band", n="n", value="pct",
               rank="band_order"),
        _panel(overview.idle_distribution(scope), "idle", label="idle_band", n="n",
               rank="band_order"),
        _panel(overview.count_by_state(scope), "state", label="point_state", n="n", rank="rank"),
        _panel(overview.count_by_status(scope), "status", label="status", n="n", rank="rank"),
        _panel(overview.top_points(scope), "top_points", label="point", n="n", rank="rank"),
        _panel(overview.top_merchants(scope), "top_merchants", label="merchant", n="n",
               rank="rank"),
        _panel(overview.top_critical_reasons(scope), "top_critical_reasons", label="reason",
               n="n", rank="rank"),
        _panel(overview.oldest_parcels(scope), "oldest", label="waybill", sublabel="point",
               n="days_at_point", value="days_idle", rank="rank"),
    ]
    return _union(panels)


@dataclass
class ChaseRequest:
    """Chase filters; empty lists and 0 mean no filter."""

    supervisors: list | None = None
    bands: list | None = None
    overdue_at_least: int = 0
    anomalies_only: bool = False
    reply_by: str | None = None


def chase_worklist_report(tables: Tables, out_dir: str, request: ChaseRequest = ChaseRequest(),
                          as_of: ColumnOrDate | None = None) -> DataFrame:
    """Filtered worklist, queues, pivot, point summaries, CSV files and the digest.

    Writes the per-point CSVs, the per-queue CSVs and the message to the
    ``points``, ``queues`` and ``message`` folders below ``out_dir``; returns
    the report panels plus one ``files`` row per file.
    """
    from dwellwatch.plans.exporting import digest_file, point_csv_files, queue_csv_files
    parcels = tables.parcels
    latest = tables.latest
    as_of = tables.as_of if as_of is None else as_of
    wl = wlops.chaseable(wlops.worklist(parcels, tables.supervisors, tables.incident_rules, as_of,
                                        latest=latest))
    wl = wlops.filtered(wl, request.supervisors or (), request.bands or (),
                        request.overdue_at_least, request.anomalies_only)
    queued = wlops.work_queues(wl).checkpoint(eager=True)
    from dwellwatch.operators.chase import numbered_chase_rows
    numbered = numbered_chase_rows(queued)
    _, point_files = point_csv_files(queued, as_of, f"{out_dir}/points", numbered)
    _, queue_files = queue_csv_files(queued, as_of, f"{out_dir}/queues", numbered)
    _, digest = digest_file(queued, as_of, f"{out_dir}/message", request.reply_by)
    spark = queued.sparkSession
    files = spark.createDataFrame(
        [(f"points/{f}", n) for f, n in point_files] + [(f"queues/{f}", n) for f, n in queue_files]
        + [(f"message/{f}", n) for f, n in digest], "file string, lines long")
    panels = [
        _kpi_panel(wlops.worklist_kpis(queued), "kpis"),
        _panel(wlops.queue_counts(queued), "queues", label="queue", n="n"),
        _panel(wlops.point_band_pivot(queued), "pivot", label="point", sublabel="supervisor",
               n="total", value="with_courier", rank="rank"),
        _panel(wlops.point_summary(queued), "point_summary", label="point", sublabel="queue",
               n="total", value="critical", rank="max_days_at_point"),
        _panel(wlops.point_alert_summary(queued), "alerts", label="point",
               sublabel=F.concat_ws(": ", "queue", "summary"), n="n_alert"),
        _panel(wlops.courier_summary(queued), "couriers", label="point", sublabel="courier",
               n="n", value="point_n", rank="max_days_at_point"),
        _panel(files, "files", label="file", n="lines"),
    ]
    return _union(panels)


def nightly_refresh(tables: Tables, work_dir: str, closed: bool = True) -> DataFrame:
    """Ingest the folder's new uploads, refresh history, then rebuild the board,
    the worklist exports and the digest as of the load date.

    ``work_dir`` lasts from run to run: uploads that an earlier run applied
    are skipped (see ``plans.refresh``).  Unless ``closed``, the newest upload
    may still be arriving and waits for a later run.  Returns the audit of this
    run's uploads, the number of rows that came too late for theirs (panel
    ``unmatched``), the board and the chase report panels; the files of each run
    go to a folder of their own below ``work_dir/chase``.
    """
    from dwellwatch.plans.refresh import apply_new_uploads, latest_version
    from dwellwatch.sources.tables import HISTORY, PARCELS
    spark = tables.spark
    applied = apply_new_uploads(tables, f"{work_dir}/load", tables.export_rows, closed)
    last = latest_version(f"{work_dir}/load")
    written = {PARCELS: last.state, HISTORY: last.history} if last else {}
    after = Tables(spark, tables.folder, {**tables.locations, **written})
    cur = views.current_view(after.parcels, after.supervisors, after.latest, latest=after.latest)
    scope = views.regional_scope(views.active_view(cur, after.incident_rules))
    loaded = [_panel(spark.read.parquet(f"{applied.path}/audit"), "load", label="file_name",
                     sublabel=F.col("received_at").cast("string"), n="total", value="new",
                     rank="removed"),
              _panel(spark.read.parquet(f"{applied.path}/unmatched").groupBy("file_name", "received_at").count(),
                     "unmatched", label="file_name", sublabel=F.col("received_at").cast("string"),
                     n="count")] if applied else []
    panels = loaded + [
        _panel(overview.point_board(scope), "board", label="label", sublabel="panel", n="n",
               rank="rank"),
        chase_worklist_report(after, f"{work_dir}/chase/{uuid.uuid4().hex}"),
    ]
    return _union(panels)
