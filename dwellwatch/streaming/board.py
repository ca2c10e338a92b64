"""The regional point board as it stands after every upload of the export stream.

The uploads are loaded as in ``streaming.ingest``; each version also holds the
boards of its uploads.  They count together with the version, so a stop at any
point neither repeats nor loses a board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellwatch.operators.live_board import FIELDS, boards_after_uploads
from dwellwatch.plans.loading import LoadPlan
from dwellwatch.sources.tables import Tables
from dwellwatch.streaming.ingest import Version, apply_batch, committed, committed_versions, run_ingest

BOARD_SCHEMA = "file_name string, received_at timestamp_ntz, panel string, label string, n bigint, rank int"


def apply_with_boards(tables: Tables, work_dir: str, batch: DataFrame, batch_id: int, closed: bool = False) -> Version:
    """Load the whole uploads of a batch and write the board after each of them, once per batch."""
    def write_boards(plan: LoadPlan, path: str) -> None:
        boards_after_uploads(plan.replay, tables.supervisors, tables.incident_rules).write.parquet(f"{path}/boards")
    return committed(work_dir, batch_id, closed) or apply_batch(
        tables, work_dir, batch, batch_id, closed, fields=FIELDS, report=write_boards)


def run_live_board(spark: SparkSession, tables: Tables, source: str, work_dir: str,
                   max_files_per_trigger: int | None = None, closed: bool = False) -> DataFrame:
    """Drain the export stream and return the boards of all uploads applied so far in ``work_dir``."""
    run_ingest(spark, tables, source, work_dir, max_files_per_trigger, closed, apply=apply_with_boards)
    paths = [f"{v.path}/boards" for v in committed_versions(work_dir)]
    return spark.read.schema(BOARD_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], BOARD_SCHEMA)
