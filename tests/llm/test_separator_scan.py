"""Documents found in flat token files, with blocks that cut through them."""

import numpy as np
import pytest

from dwellwatch.llm import separator_scan
from dwellwatch.llm.separator_scan import count_tokens


def plain(ids, end):
    out, start = [], 0
    for i, token in enumerate(ids):
        if token == end:
            out.append((start, i - start, True))
            start = i + 1
    return out + ([(start, len(ids) - start, False)] if start < len(ids) else [])


@pytest.mark.parametrize("block, width", [(3, 4), (50, 2), (1 << 20, 4)])
def test_matches_plain_scan(spark, tmp_path, block, width):
    rng = np.random.default_rng(2)
    files = {"a": rng.integers(0, 9, 700), "b": np.array([2]), "c": np.array([5, 2, 2, 7]), "d": np.zeros(0),
             "e": np.full(120, 512), "f": np.array([1] * 80 + [2])}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(ids.astype(f"<u{width}").tobytes())
    got = {}
    for r in count_tokens(spark, str(tmp_path), 2, block, width).orderBy("path", "document").collect():
        found = got.setdefault(r["path"][-1], [])
        assert r["document"] == len(found)
        found.append((r["start"], r["n_tokens"], r["ended"]))
    assert got == {name: plain(ids.tolist(), 2) for name, ids in files.items() if len(ids)}


def test_counts_lead_back_to_documents(spark, tmp_path):
    """Made-up ids; the scan is cut differently between writing and counting."""
    rows = [(i, [7] * (i % 5)) for i in range(300)] + [(3, [1, 1]), (None, None)]
    path = str(tmp_path / "ids")
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<int>").repartition(7)
    places = separator_scan.write_token_files(encoded, path, end_id=9, width=2)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        got = separator_scan.count_document_tokens(places, path, end_id=9, width=2).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in got) == sorted((str(i), len(x or [])) for i, x in rows)
