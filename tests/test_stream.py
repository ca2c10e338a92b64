"""Streaming ingest survives stop and restart and equals the batch load."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import diff, spark_rows
from conftest import folder
from dwellwatch import jobs
from dwellwatch.operators.views import to_payload
from dwellwatch.sources.tables import Tables
from dwellwatch.streaming.ingest import apply_batch, committed_versions, run_ingest


def split_uploads(src: str, inbox: str) -> list[str]:
    """Write each upload of ``src`` as its own Parquet file, oldest first."""
    arrow = pq.read_table(src)
    schema = arrow.schema
    table = arrow.to_pandas()
    keys = (table[["file_name", "received_at"]].drop_duplicates()
            .sort_values(["received_at", "file_name"]).itertuples(index=False))
    paths = []
    stamp = time.time() - 1000
    for i, (name, received) in enumerate(keys):
        part = table[(table.file_name == name) & (table.received_at == received)]
        path = os.path.join(inbox, f"upload-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=schema, preserve_index=False), path)
        os.utime(path, (stamp + 10 * i, stamp + 10 * i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def staged_inbox():
    src = os.path.join(folder("sf0.01"), "export_rows.parquet")
    everything = tempfile.mkdtemp(prefix="dwellwatch-uploads-")
    return split_uploads(src, everything)


def test_restart_gives_the_uninterrupted_result(spark, staged_inbox):
    path = folder("sf0.01")
    t = Tables(spark, path)
    inbox = tempfile.mkdtemp(prefix="dwellwatch-inbox-")
    work = tempfile.mkdtemp(prefix="dwellwatch-ingest-")
    first, rest = staged_inbox[:2], staged_inbox[2:]
    for p in first:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    v1 = run_ingest(spark, t, inbox, work, max_files_per_trigger=1)
    assert v1.batch_id == 1
    for p in rest:
        os.link(p, os.path.join(inbox, os.path.basename(p)))
    final = run_ingest(spark, t, inbox, work, max_files_per_trigger=1, closed=True)
    assert final.batch_id == len(staged_inbox) - 1

    got = spark_rows(to_payload(spark.read.parquet(final.state), t.payload_columns()))
    want = spark_rows(jobs.load_exports(spark, path))
    assert diff(got, want) == ""

    hist = spark_rows(spark.read.parquet(final.history))
    assert diff(hist, spark_rows(jobs.history_refresh(spark, path))) == ""

    audits = None
    for v in committed_versions(work):
        a = spark.read.parquet(f"{v.path}/audit")
        audits = a if audits is None else audits.unionByName(a)
    assert diff(spark_rows(audits), spark_rows(jobs.load_audit_log(spark, path))) == ""


def test_rerun_of_a_batch_is_idempotent(spark, staged_inbox):
    """A batch re-executed after a crash (same id, same rows) yields the same version."""
    t = Tables(spark, folder("sf0.01"))
    work = tempfile.mkdtemp(prefix="dwellwatch-rerun-")
    batch0 = spark.read.parquet(staged_inbox[0])
    batch1 = spark.read.parquet(staged_inbox[1])
    apply_batch(t, work, batch0, 0)
    a = apply_batch(t, work, batch1, 1)
    b = apply_batch(t, work, batch1, 1)
    sa = spark_rows(spark.read.parquet(a.state).select("waybill", "source_file", "snapshot_date"))
    sb = spark_rows(spark.read.parquet(b.state).select("waybill", "source_file", "snapshot_date"))
    assert diff(sa, sb) == ""
    assert a.path != b.path
    assert [v.batch_id for v in committed_versions(work)] == [0, 1, 1]
