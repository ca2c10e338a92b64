"""Export files read back to the rows the export jobs return."""

import csv
import io
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import folder
from dwellwatch import jobs, rules
from dwellwatch.sources.sinks import write_line_files, write_slices

POINT_HEADERS = [h for _, h in rules.POINT_CSV_HEADERS]


def read_csv(path):
    with open(path, encoding="utf-8", newline="") as f:
        return list(csv.reader(io.StringIO(f.read()), quoting=csv.QUOTE_NOTNULL))


def text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.fixture(scope="module")
def out_dir():
    return tempfile.mkdtemp(prefix="dwellwatch-exports-")


def test_point_csv_files_read_back(spark, out_dir):
    target = os.path.join(out_dir, "points")
    rows = jobs.export_point_csv(spark, folder("sf0.01"), target).collect()
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["file"]].append(r)
    assert set(os.listdir(target)) == set(by_file)
    for name, expected in by_file.items():
        lines = read_csv(os.path.join(target, name))
        courier = name.startswith(rules.COURIER_QUEUE + "_")
        assert lines[0] == (POINT_HEADERS if courier else POINT_HEADERS[1:])
        expected.sort(key=lambda r: r["pos"])
        assert [r["pos"] for r in expected] == list(range(1, len(expected) + 1))
        cols = [c for c, _ in rules.POINT_CSV_HEADERS][(0 if courier else 1):]
        assert lines[1:] == [[text(r[c]) for c in cols] for r in expected]


def test_queue_csv_files_read_back(spark, out_dir):
    from dwellwatch.operators.worklist import WORKLIST_COLUMNS
    target = os.path.join(out_dir, "queues")
    rows = jobs.export_queue_csv(spark, folder("sf0.01"), target).collect()
    by_file = defaultdict(list)
    for r in rows:
        by_file[r["file"]].append(r)
    files = set(os.listdir(target))
    assert "cobranca_com_entregador_20260331.csv" in files
    assert files == set(by_file) | {"cobranca_com_entregador_20260331.csv"}
    for name in files:
        lines = read_csv(os.path.join(target, name))
        assert lines[0] == list(rules.QUEUE_CSV_HEADERS)
        assert len(rules.QUEUE_CSV_HEADERS) == len(WORKLIST_COLUMNS)
        expected = sorted(by_file.get(name, []), key=lambda r: r["pos"])
        assert lines[1:] == [[text(r[c]) for c in WORKLIST_COLUMNS] for r in expected]
        keys = [(r["point"], -(r["days_at_point"] if r["days_at_point"] is not None else -10**9),
                 r["waybill"]) for r in expected]
        assert keys == sorted(keys)


def test_writer_refuses_a_folder_with_files(spark, out_dir):
    target = os.path.join(out_dir, "used")
    os.makedirs(target)
    with open(os.path.join(target, "keep.txt"), "w") as f:
        f.write("a file that was there before")
    with pytest.raises(FileExistsError):
        jobs.export_digest(spark, folder("sf0.01"), target)
    assert os.listdir(target) == ["keep.txt"]


def test_a_large_file_is_written_by_many_tasks(spark, out_dir):
    lines = spark.range(20_000).select(
        F.when(F.col("id") % 50 == 0, F.concat(F.lit("small"), F.col("id") % 7)).otherwise("large").alias("file"),
        (20_000 - F.col("id")).alias("pos"), F.concat(F.lit("é "), F.col("id")).alias("line"))
    expected = defaultdict(list)
    for r in sorted(lines.collect(), key=lambda r: r["pos"]):
        expected[r["file"]].append(r["line"])
    slices = os.path.join(out_dir, "slices")
    os.makedirs(slices)
    large = [s for s in write_slices(lines, slices, 6) if s["file"] == "large"]
    assert len(large) > 3 and max(s["lines"] for s in large) < 8_000
    for newline in (False, True):
        target = os.path.join(out_dir, f"joined-{newline}")
        written = write_line_files(lines, target, newline, num_partitions=6)
        assert dict(written) == {name: len(rows) for name, rows in expected.items()}
        assert set(os.listdir(target)) == set(expected)
        for name, rows in expected.items():
            with open(os.path.join(target, name), encoding="utf-8", newline="") as f:
                assert f.read() == "\n".join(rows) + "\n" * newline


def test_no_lines_make_no_files(spark, out_dir):
    target = os.path.join(out_dir, "none")
    none = spark.createDataFrame([], "file string, pos int, line string")
    assert write_line_files(none, target) == [] and os.listdir(target) == []


def test_digest_file_reads_back(spark, out_dir):
    target = os.path.join(out_dir, "digest")
    rows = sorted(jobs.export_digest(spark, folder("sf0.01"), target).collect())
    names = os.listdir(target)
    assert names == ["whatsapp_com_entregador_20260331.txt"]
    with open(os.path.join(target, names[0]), encoding="utf-8") as f:
        content = f.read()
    assert content == "\n".join(r["line"] for r in rows)
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    assert rows[-1]["line"] == rules.DIGEST_CLOSING
