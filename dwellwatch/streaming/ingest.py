"""Structured Streaming ingest of export uploads.

``export_rows`` is read as a file stream; every micro-batch applies the
uploads it holds (in arrival order, then file name) to the state left by
the previous batch, with the same load plan as the batch job.  Each batch
writes a complete new *version* (state, history, audit, rejections,
quarantine, purge log) to its own folder keyed by batch id and attempt, and
marks it committed last.  A restarted query re-runs an uncommitted batch
from the previous committed version, so uploads are applied exactly once
and a stop at any point followed by a restart gives the same final result.

The rows of an upload may be spread over files and batches.  Uploads are
sent one after the other, so an upload is whole once a later one has begun, or
once the caller says that nothing is under way (``closed``).  Until then its
rows wait in the ``pending`` table of the version and move on to the next one.
Rows that come after their upload was applied have no header row any more;
they are kept in the ``unmatched`` table.  ``taken`` lists the keys of all rows
that a version did not leave waiting.  Uploads are applied after the ones
already applied, whatever the date in their name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwatch.operators.sizing import broadcast_if_small
from dwellwatch.plans.loading import LoadPlan, plan_load, write_load
from dwellwatch.sources.exports import MAX_BROADCAST_UPLOADS, UPLOAD_KEY
from dwellwatch.sources.storage import open_uri, resolve
from dwellwatch.sources.tables import Tables

_COMMITTED = "_COMMITTED"


@dataclass
class Version:
    batch_id: int
    path: str
    closed: bool = False

    @property
    def state(self) -> str:
        return f"{self.path}/state"

    @property
    def history(self) -> str:
        return f"{self.path}/history"


def committed_versions(work_dir: str) -> list[Version]:
    """Committed versions below ``work_dir``, oldest batch first."""
    filesystem, base = open_uri(resolve(f"{work_dir}/versions"))
    infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    out = []
    for info in infos:
        if info.type != fs.FileType.Directory:
            continue
        marker = filesystem.get_file_info(f"{info.path}/{_COMMITTED}")
        if marker.type == fs.FileType.File:
            batch, closed = info.base_name.split("-")[:2]
            out.append(Version(int(batch), f"{work_dir}/versions/{info.base_name}", closed == "1"))
    return sorted(out, key=lambda v: (v.batch_id, v.closed, v.path))


def latest_version(work_dir: str, before: tuple[int, bool] | None = None) -> Version | None:
    """The last committed version; ``before`` is a batch id and whether its closing step is meant."""
    versions = [v for v in committed_versions(work_dir)
                if before is None or (v.batch_id, v.closed) < before]
    return versions[-1] if versions else None


def committed(work_dir: str, batch_id: int, closed: bool) -> Version | None:
    """The version of a batch that was completed before, as when a stop came right after."""
    found = [v for v in committed_versions(work_dir) if (v.batch_id, v.closed) == (batch_id, closed)]
    return found[-1] if found else None


def new_version(work_dir: str, batch_id: int, closed: bool) -> Version:
    """A version still to be written; ``mark_committed`` makes it count."""
    return Version(batch_id, f"{work_dir}/versions/{batch_id:012d}-{closed:d}-{uuid.uuid4().hex}", closed)


def mark_committed(path: str) -> None:
    filesystem, base = open_uri(resolve(path))
    with filesystem.open_output_stream(f"{base}/{_COMMITTED}") as f:
        f.write(b"")


def under_way(rows: DataFrame, closed: bool) -> Column:
    """Whether a row belongs to the newest upload, which more rows may follow unless ``closed``."""
    newest = None if closed else rows.agg(F.max(F.struct("received_at", "file_name")).alias("key")).first()["key"]
    if newest is None:
        return F.lit(False)
    return (F.col("received_at") == F.lit(newest["received_at"])) & (F.col("file_name") == newest["file_name"])


def apply_batch(tables: Tables, work_dir: str, batch: DataFrame, batch_id: int,
                closed: bool = False, periods: DataFrame | None = None, fields: Sequence[str] = (),
                report: Callable[[LoadPlan, str], None] | None = None) -> Version:
    """Apply the whole uploads of a batch on top of the previous committed version.

    ``closed`` applies all rows at hand, waiting ones included.  ``periods``
    has typed reference periods of uploads and ``fields`` the payload columns
    that ``report`` needs (see ``plans.loading.LoadPlan``).  ``report`` writes
    more tables to the folder of the version, which count together with it.
    """
    spark = batch.sparkSession
    prev = latest_version(work_dir, before=(batch_id, closed))
    state = spark.read.parquet(prev.state) if prev else None
    history = spark.read.parquet(prev.history) if prev else None
    if prev:
        batch = batch.unionByName(spark.read.schema(batch.schema).parquet(f"{prev.path}/pending"))
    rows = batch.persist()
    try:
        waiting = under_way(rows, closed)
        whole = rows.where(~waiting)
        # Broadcast, so that the cells of all rows are not shuffled only to look for their header row.
        headers = broadcast_if_small(whole.where("row_num = 0").select(*UPLOAD_KEY), MAX_BROADCAST_UPLOADS, "uploads")
        plan = plan_load(tables, initial_state=state, history=history,
                         export_rows=whole.join(headers, list(UPLOAD_KEY), "left_semi"), periods=periods, fields=fields)
        version = new_version(work_dir, batch_id, closed)
        write_load(plan, version.path)
        if report:
            report(plan, version.path)
        rows.where(waiting).write.parquet(f"{version.path}/pending")
        whole.join(headers, list(UPLOAD_KEY), "left_anti").write.parquet(f"{version.path}/unmatched")
        whole.select(*UPLOAD_KEY, "row_num").write.parquet(f"{version.path}/taken")
        mark_committed(version.path)
    finally:
        rows.unpersist()
    return version


def stream_location(source: str) -> tuple[str, str | None]:
    """A file stream reads a directory: a single-file table is read through its
    parent folder, filtered to that file's name."""
    filesystem, base = open_uri(resolve(source))
    if filesystem.get_file_info(base).type == fs.FileType.File:
        parent, _, name = source.rstrip("/").rpartition("/")
        return parent, name
    return source, None


def run_ingest(spark: SparkSession, tables: Tables, source: str, work_dir: str,
               max_files_per_trigger: int | None = None, closed: bool = False,
               apply: Callable[..., Version] = apply_batch) -> Version | None:
    """Drain the export stream at ``source`` and return the latest committed version.

    ``apply`` turns each batch into a version, by default by loading it.
    ``closed`` says that all uploads have arrived as a whole, so the newest is
    applied too; otherwise it waits for a later run.

    ``work_dir`` holds the stream checkpoint and the versions; running again
    with the same ``work_dir`` resumes where the previous run stopped.
    """
    schema = tables.export_rows.schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    directory, name_filter = stream_location(source)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    stream = reader.parquet(directory)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: apply(tables, work_dir, df, bid))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    last = latest_version(work_dir)
    if closed and last and not spark.read.schema(schema).parquet(f"{last.path}/pending").isEmpty():
        return apply(tables, work_dir, spark.createDataFrame([], schema), last.batch_id, closed=True)
    return last
