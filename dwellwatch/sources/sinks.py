"""Sinks: named per-group text files (CSV exports, the chase message) and tables.

``write_line_files`` writes one file per value of ``file`` from rows of
``(file, pos, line)``.  Rows are range partitioned by file and position, so a
large file is sorted and written by many tasks, each streaming its slices batch
by batch.  A second job copies the finished slices of each file into one, under
a temporary name that is then renamed, so a retried or speculative task cannot
leave a torn file.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dwellwatch.sources.storage import open_uri, resolve

_SLICE_SCHEMA = "file string, first long, slice string, lines long"
_COPY_BYTES = 8 << 20


def csv_field(col: Column | str, is_text: bool = True) -> Column:
    """One CSV field: text is always quoted (quotes doubled), NULL is an empty field."""
    c = F.col(col) if isinstance(col, str) else col
    if is_text:
        return F.when(c.isNull(), F.lit("")).otherwise(
            F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.coalesce(c.cast("string"), F.lit(""))


def csv_line(fields: Sequence[tuple[str, bool]]) -> Column:
    """A CSV record from ``(column, is_text)`` pairs, comma separated."""
    return F.concat_ws(",", *[csv_field(c, t) for c, t in fields])


def csv_header(headers: Sequence[str]) -> str:
    """A CSV header record with every name quoted."""
    return ",".join('"' + h.replace('"', '""') + '"' for h in headers)


def _slice_writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_uri(folder)
        slices: list[tuple[str, int, str, int]] = []
        stream = None
        for pdf in batches:
            for name, part in pdf.groupby("file", sort=False):
                if not slices or name != slices[-1][0]:
                    if stream is not None:
                        stream.close()
                    # A repeated attempt of a task writes slices of its own.
                    path = uuid.uuid4().hex
                    stream = filesystem.open_output_stream(f"{base}/{path}")
                    slices.append((name, int(part["pos"].iloc[0]), path, 0))
                _, first, path, count = slices[-1]
                text = "\n".join(part["line"])
                stream.write((("\n" if count else "") + text).encode("utf-8"))
                slices[-1] = (name, first, path, count + len(part))
        if stream is not None:
            stream.close()
        yield pd.DataFrame(slices, columns=["file", "first", "slice", "lines"])
    return write


def write_slices(lines: DataFrame, folder: str, num_partitions: int | None = None) -> list[Row]:
    """Write ``(file, pos, line)`` rows as sorted slices of files below ``folder``.

    Returns ``(file, first, slice, lines)`` per slice, ``first`` being its
    first position: at most one small row per file and one per task.
    """
    rows = lines.select("file", "pos", "line")
    ranged = (rows.repartitionByRange(num_partitions, "file", "pos") if num_partitions
              else rows.repartitionByRange("file", "pos"))
    return ranged.sortWithinPartitions("file", "pos").mapInPandas(_slice_writer(folder), _SLICE_SCHEMA).collect()


def _joiner(folder: str, out_dir: str, trailing_newline: bool):
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, slices = open_uri(folder)
        target, base = open_uri(out_dir)
        for pdf in batches:
            for name, parts in zip(pdf["file"], pdf["slices"]):
                # Slices stay until every file is in place, so a repeated attempt finds them all.
                unfinished = f"{slices}/{uuid.uuid4().hex}"
                with target.open_output_stream(unfinished) as out:
                    for i, part in enumerate(parts):
                        if i:
                            out.write(b"\n")
                        with source.open_input_stream(f"{slices}/{part}") as content:
                            while block := content.read(_COPY_BYTES):
                                out.write(block)
                    if trailing_newline:
                        out.write(b"\n")
                target.move(unfinished, f"{base}/{name}")
            yield pdf[["file"]]
    return join


def write_line_files(lines: DataFrame, out_dir: str, trailing_newline: bool = False,
                     num_partitions: int | None = None) -> list[tuple[str, int]]:
    """Write ``(file, pos, line)`` rows as one UTF-8 file per ``file``, lines in ``pos`` order.

    ``out_dir`` must be new or empty.  Lines are joined with a newline;
    ``trailing_newline`` ends each file with one.  Runs two jobs and returns
    ``(file, lines)`` per written file, whatever the number of lines.
    """
    out_dir = resolve(out_dir)
    filesystem, base = open_uri(out_dir)
    existing = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    if existing:
        # Files are renamed into place; a folder that already holds files would
        # have them replaced, so only a new or empty folder is accepted.
        raise FileExistsError(f"export folder is not empty: {out_dir}")
    name = f".slices-{uuid.uuid4().hex}"
    filesystem.create_dir(f"{base}/{name}", recursive=True)
    folder = f"{out_dir.rstrip('/')}/{name}"
    files: dict[str, list[Row]] = defaultdict(list)
    for part in sorted(write_slices(lines, folder, num_partitions), key=lambda r: (r["file"], r["first"])):
        files[part["file"]].append(part)
    spark = lines.sparkSession
    joined = spark.createDataFrame([(f, [p["slice"] for p in parts]) for f, parts in files.items()],
                                   "file string, slices array<string>")
    joined.repartition("file").mapInPandas(_joiner(folder, out_dir, trailing_newline), "file string").collect()
    filesystem.delete_dir(f"{base}/{name}")
    return [(f, sum(p["lines"] for p in parts)) for f, parts in files.items()]


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a Parquet table at a new ``path`` (fails if it exists)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
