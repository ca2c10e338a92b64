"""Invariants that hold whatever the data: queues partition the worklist, every
courier parcel appears once in the message, exports read back on dirty tables."""

import os
import re
import tempfile

import pytest

from conftest import folder
from dwellwatch import jobs, rules

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("name", FOLDERS)
def test_queues_partition_the_chaseable_worklist(spark, name):
    path = folder(name)
    counts = {r["queue"]: r["n"] for r in jobs.queue_counts(spark, path).collect()}
    assert set(counts) == set(rules.ALL_QUEUES)
    assert sum(counts.values()) == jobs.worklist_chaseable(spark, path).count()
    kpis = jobs.worklist_kpis(spark, path).first()
    assert counts[rules.COURIER_QUEUE] == kpis["with_courier"]


@pytest.mark.parametrize("name", FOLDERS)
def test_every_courier_parcel_appears_once_in_the_message(spark, name):
    path = folder(name)
    lines = [r["line"] for r in jobs.courier_digest(spark, path).collect()]
    listed = []
    for line in lines:
        m = re.match(r"^    (?:🚨|•) (\S+) · ", line)
        if m:
            listed.append(m.group(1))
    queued = jobs.work_queues(spark, path)
    expected = [r["waybill"] for r in queued.where(queued.queue == rules.COURIER_QUEUE).collect()]
    assert sorted(listed) == sorted(expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_point_detail_positions_are_dense(spark, name):
    rows = jobs.point_detail(spark, folder(name)).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["queue"], r["point"]), []).append(r["pos"])
    for pos in groups.values():
        assert sorted(pos) == list(range(1, len(pos) + 1))


def test_digest_file_on_dirty_tables(spark):
    target = tempfile.mkdtemp(prefix="dwellwatch-odd-digest-")
    rows = sorted(jobs.export_digest(spark, folder("odd"), target).collect())
    (name,) = os.listdir(target)
    with open(os.path.join(target, name), encoding="utf-8") as f:
        assert f.read() == "\n".join(r["line"] for r in rows)
