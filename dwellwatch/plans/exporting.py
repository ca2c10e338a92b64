"""Writing the chase exports: per-point CSVs, per-queue CSVs and the message file.

Each export is rendered to ``(file, pos, line)`` rows on the JVM (CSV fields
are quoted with ``csv_line``) and streamed to files by ``write_line_files``.
The functions return the data rows they wrote (lazy, over checkpointed
positions) and the ``(file, lines)`` written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwatch import rules
from dwellwatch.functions.dates import ColumnOrDate
from dwellwatch.operators import chase
from dwellwatch.operators.worklist import WORKLIST_COLUMNS
from dwellwatch.sources.sinks import csv_header, csv_line, write_line_files

POINT_FILE_COLUMNS = ("file", "pos", "courier", "waybill", "urgency", "days_at_point",
                      "days_overdue", "reason_label", "due_at", "dest_city", "dest_state",
                      "status")
_NUMERIC = {"pos", "days_at_point", "days_overdue", "has_courier"}


def _fields(cols) -> list[tuple[str, bool]]:
    return [(c, c not in _NUMERIC) for c in cols]


def _header_rows(files: DataFrame, header: Column) -> DataFrame:
    return files.select("file", F.lit(0).alias("pos"), header.alias("line"))


def point_csv_files(queued: DataFrame, as_of: ColumnOrDate, out_dir: str,
                    numbered: DataFrame | None = None):
    """One CSV per chase queue and point, parcels in ``point_detail`` order.

    The courier column is present only in the courier queue's files;
    ``numbered`` reuses rows of ``chase.numbered_chase_rows``.
    """
    rows = chase.point_csv_rows(chase.point_detail(queued, numbered), as_of)
    value_cols = [c for c, _ in rules.POINT_CSV_HEADERS]
    with_courier = csv_line(_fields(value_cols))
    without = csv_line(_fields(value_cols[1:]))
    is_courier = F.col("queue") == rules.COURIER_QUEUE
    data = rows.select("file", "pos", F.when(is_courier, with_courier).otherwise(without)
                       .alias("line"))
    names = [h for _, h in rules.POINT_CSV_HEADERS]
    files = rows.select("file", "queue").distinct()
    header = F.when(is_courier, F.lit(csv_header(names))).otherwise(F.lit(csv_header(names[1:])))
    written = write_line_files(data.unionByName(_header_rows(files, header)), out_dir,
                               trailing_newline=True)
    return rows.select(*POINT_FILE_COLUMNS), written


def queue_csv_files(queued: DataFrame, as_of: ColumnOrDate, out_dir: str,
                    numbered: DataFrame | None = None):
    """One CSV per non-empty chase queue with all worklist columns; the courier
    queue's file is written even when the queue is empty (header only)."""
    rows = chase.queue_csv_rows(queued, as_of, numbered)
    data = rows.select("file", "pos", csv_line(_fields(WORKLIST_COLUMNS)).alias("line"))
    # A global aggregate always has one row, so the courier file always exists
    # (taken over the already numbered rows, not over the worklist again).
    courier_file = rows.agg(F.count(F.lit(1)).alias("_n")).select(
        chase.courier_queue_file(as_of).alias("file"))
    files = rows.select("file").distinct().unionByName(courier_file).distinct()
    header = F.lit(csv_header(rules.QUEUE_CSV_HEADERS))
    written = write_line_files(data.unionByName(_header_rows(files, header)), out_dir,
                               trailing_newline=True)
    return rows, written


def digest_file(queued: DataFrame, as_of: ColumnOrDate, out_dir: str, reply_by: str | None = None):
    """The courier chase message as one UTF-8 text file, lines joined by newlines."""
    lines = chase.courier_digest(queued, reply_by)
    out = lines.select(chase.digest_file(as_of).alias("file"), F.col("line_no").alias("pos"),
                       "line")
    written = write_line_files(out, out_dir, trailing_newline=False)
    return lines, written


def message_files(queued: DataFrame, settings: DataFrame, as_of: ColumnOrDate, out_dir: str):
    """One UTF-8 text file per chase message of ``settings`` (see ``chase.chase_messages``)."""
    lines = chase.chase_messages(queued, settings)
    out = lines.select(chase.message_file(as_of).alias("file"), F.col("line_no").alias("pos"), "line")
    return lines, write_line_files(out, out_dir, trailing_newline=False)
