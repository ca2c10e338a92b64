"""Loading only what is new: every upload is applied once, over any number of runs.

A work folder keeps the state, the history and the audit of each run that
applied something (the versions of ``streaming.ingest``).  The audits are the
log: an upload that is in one of them, accepted or not, is skipped.  Rows of it
that arrive later are kept in the ``unmatched`` table of the run that finds them.
"""

from __future__ import annotations

from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwatch.sources.exports import UPLOAD_KEY
from dwellwatch.sources.storage import open_uri, resolve
from dwellwatch.sources.tables import Tables
from dwellwatch.streaming.ingest import Version, apply_batch, committed_versions, latest_version, under_way

RUN_COLUMNS = ("run int, offered long, skipped long, applied long, rejected long, new long, updated long, "
               "removed long, parcels long, history_days long")


def upload_log(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Audit rows of all uploads applied or rejected so far, or None before the first run."""
    audits = [spark.read.parquet(f"{v.path}/audit") for v in committed_versions(work_dir)]
    return reduce(DataFrame.unionByName, audits) if audits else None


def _late_rows(spark: SparkSession, work_dir: str, logged: DataFrame) -> DataFrame:
    """Rows of ``logged`` uploads that no run has taken yet.

    Versions without a ``taken`` table do not tell which rows they had, so
    their uploads count as whole.
    """
    paths = [f"{v.path}/taken" for v in committed_versions(work_dir)]
    paths = [p for p in paths if _exists(p)]
    if not paths:
        return logged.limit(0)
    taken, row = spark.read.parquet(*paths), [*UPLOAD_KEY, "row_num"]
    # Few uploads have late rows.  They are found on the keys alone, and only their cells are read.
    late = logged.select(*row).join(taken, row, "left_anti").select(*UPLOAD_KEY).distinct().checkpoint(eager=True)
    if late.isEmpty():
        return logged.limit(0)
    known = late.join(taken.select(*UPLOAD_KEY), list(UPLOAD_KEY), "left_semi")
    return logged.join(known, list(UPLOAD_KEY), "left_semi").join(taken, row, "left_anti")


def _exists(path: str) -> bool:
    filesystem, base = open_uri(resolve(path))
    return filesystem.get_file_info(base).type != fs.FileType.NotFound


def apply_new_uploads(tables: Tables, work_dir: str, offered: DataFrame, closed: bool = True,
                      periods: DataFrame | None = None) -> Version | None:
    """Apply the uploads among the ``offered`` export rows that are not logged yet.

    ``closed`` says that all of them have arrived as a whole; otherwise the
    newest is left out and must be offered again.  ``periods`` has typed
    reference periods of uploads (see ``plans.loading.LoadPlan``).  Returns the version
    written, or None if there was nothing new.  A run that stopped before its
    version was complete leaves no trace and is repeated.
    """
    offered = offered.where(~under_way(offered, closed))
    log = upload_log(tables.spark, work_dir)
    if log is not None:
        keys = log.select(*UPLOAD_KEY)
        late = _late_rows(tables.spark, work_dir, offered.join(keys, list(UPLOAD_KEY), "left_semi"))
        offered = offered.join(keys, list(UPLOAD_KEY), "left_anti").unionByName(late)
    if offered.isEmpty():
        return None
    last = latest_version(work_dir)
    return apply_batch(tables, work_dir, offered, last.batch_id + 1 if last else 0, closed=True, periods=periods)


def incremental_refresh(tables: Tables, work_dir: str) -> DataFrame:
    """One run per day on which uploads arrived, and a last one that is offered everything again.

    Returns one row per run: uploads offered, skipped, applied and rejected,
    parcels that were new, updated and removed, and the sizes of state and
    history afterwards.
    """
    spark, rows = tables.spark, tables.export_rows
    uploads = dict(rows.select(*UPLOAD_KEY).distinct().groupBy(F.to_date("received_at").alias("day")).count()
                   .orderBy("day").collect())
    days, out = list(uploads), []
    for run, day in enumerate([*days, *days[-1:]], start=1):
        offered = rows.where(F.to_date("received_at") <= F.lit(day))
        version = apply_new_uploads(tables, work_dir, offered)
        done = dict.fromkeys(("applied", "rejected", "new", "updated", "removed"), 0)
        if version:
            done = spark.read.parquet(f"{version.path}/audit").agg(
                F.count_if("accepted").alias("applied"), F.count_if(~F.col("accepted")).alias("rejected"),
                *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("new", "updated", "removed")]).first().asDict()
        # Uploads without a day are in no run.
        n = sum(count for arrived, count in uploads.items() if arrived and day and arrived <= day)
        last = latest_version(work_dir)
        state = spark.read.parquet(last.state) if last else tables.parcels
        history = spark.read.parquet(last.history) if last else tables.history
        out.append((run, n, n - done["applied"] - done["rejected"], done["applied"], done["rejected"], done["new"],
                    done["updated"], done["removed"], state.count(), history.count()))
    return spark.createDataFrame(out, RUN_COLUMNS)
