"""Workbooks loaded as they arrive in a folder, each file once.

Every micro-batch decodes the workbooks that it holds and applies them, in
order of arrival, to the state left by the batch before.  As in
``streaming.ingest`` a batch writes a complete new version and marks it
committed last, so a stop at any point followed by a restart neither repeats
nor skips a file.

Besides the outputs of a load (``plans.loading.OUTPUTS``) a version has the
tables ``unreadable``, with the files that could not be decoded and why, and
``files``, the ids of all files taken so far.  A version therefore knows all it
needs of the versions before, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwatch.plans.loading import plan_load, write_load
from dwellwatch.sources.exports import UPLOAD_KEY
from dwellwatch.sources.tables import WORKBOOK_FILES, Tables
from dwellwatch.sources.workbooks import decode_workbooks
from dwellwatch.streaming.ingest import (Version, committed, latest_version, mark_committed, new_version,
                                         stream_location)

FILE = (*UPLOAD_KEY, "file_id")
BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"
FILES = "file_id long, file_name string, received_at timestamp_ntz, typed_period string, content binary"


def folder_stream(spark: SparkSession, folder: str, max_files: int | None = None,
                  periods: DataFrame | None = None) -> DataFrame:
    """The ``.xlsx`` files of a folder as a stream of workbooks, oldest first.

    A file's arrival is the time of its last change, and a changed file is a
    new one.  ``periods(file_name, typed_period)`` holds reference periods that
    people typed, at most one for each name.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE).option("pathGlobFilter", "*.xlsx")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    files = reader.load(folder).select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"), "content")
    if periods is None:
        return files.withColumn("typed_period", F.lit(None).cast("string"))
    return files.join(periods.select("file_name", "typed_period"), "file_name", "left")


def table_stream(spark: SparkSession, tables: Tables, max_files: int | None = None) -> DataFrame:
    """The table of workbook files as a stream."""
    directory, name = stream_location(tables.path(WORKBOOK_FILES))
    reader = spark.readStream.schema(FILES)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(directory)


def apply_workbooks(tables: Tables, work_dir: str, files: DataFrame, batch_id: int) -> Version:
    """Load the workbooks of a batch that no earlier version has taken."""
    done = committed(work_dir, batch_id, closed=False)
    if done:
        return done
    spark, prev = files.sparkSession, latest_version(work_dir, before=(batch_id, False))
    files = files.dropDuplicates(["file_id"])
    taken = spark.read.parquet(f"{prev.path}/files") if prev else None
    if taken is not None:
        files = files.join(taken, "file_id", "left_anti")
    files = files.persist()
    try:
        rows, unreadable = decode_workbooks(files)
        plan = plan_load(tables, initial_state=spark.read.parquet(prev.state) if prev else None,
                         history=spark.read.parquet(prev.history) if prev else None,
                         export_rows=rows, periods=files.select(*FILE, "typed_period"), key=FILE)
        version = new_version(work_dir, batch_id, closed=False)
        write_load(plan, version.path)
        unreadable.write.parquet(f"{version.path}/unreadable")
        ids = files.select("file_id")
        (ids if taken is None else taken.unionByName(ids)).write.parquet(f"{version.path}/files")
        mark_committed(version.path)
    finally:
        files.unpersist()
    return version


def run_inbox(tables: Tables, files: DataFrame, work_dir: str,
              apply: Callable[..., Version] = apply_workbooks) -> Version | None:
    """Load all workbooks that have arrived in the stream ``files`` and return the latest version.

    ``work_dir`` holds the progress and the versions: run again with the same
    one to go on where the last run stopped.
    """
    query = (files.writeStream.foreachBatch(lambda batch, number: apply(tables, work_dir, batch, number))
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_version(work_dir)
