"""Compressed token files against the tokenizer library on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dwellwatch.llm.token_shards import BLOCKS, compress, read_shards, read_slices, write_shards

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string, shard int"


def made_up_rows():
    """Invented documents in no order, with repeated and missing ids and one longer than a block."""
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 50, 900])))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, "same " * 700), (93, "x1# " * 1_300_000), (7, "again"), (None, "no id")]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("shards") / "tokens")
    rows = [(i, t, "clash", None) for i, t in made_up_rows()]
    write_shards(spark.createDataFrame(rows, SCHEMA).repartition(5), WORDS, path)
    return path


def test_documents_come_back_in_order(spark, written):
    library = Tokenizer.from_file(WORDS)
    want = sorted((i is not None, i or 0, library.encode(t or "", add_special_tokens=False).ids + [2])
                  for i, t in made_up_rows())
    got = sorted(read_shards(spark, written).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] or 0 for r in got] == [i for _, i, _ in want]
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["ids"]) for r in got) == want
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1]]
    for r in got:
        assert r["n_tokens"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    blocks = spark.read.parquet(written)
    assert blocks.selectExpr("sum(length(symbols)) < sum(tokens)").first()[0]


def test_slices(spark, written):
    whole = {r["doc_id"]: r["ids"] for r in read_shards(spark, written).collect()}
    asked = [(92, 3, 40), (92, 690, 100), (93, 1_234_567, 9), (90, 0, 5), (5, 0, 0), (5, 10_000_000, 3), (1234, 0, 1)]
    got = read_slices(spark, written, spark.createDataFrame(asked, "doc_id long, start long, length long")).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (i, a, n, whole[i][a:a + n]) for i, a, n in asked if i in whole)


def test_no_symbol_crosses_documents():
    ids = np.tile(np.array([0, 0, 0, 5, 0, 0], np.int32), 3000)
    ends = np.arange(1, 6001) * 3
    symbols, rules, in_doc = compress(ids, ends, 10)
    assert len(in_doc) == len(ends) and in_doc.sum() == len(symbols) < len(ids)
    assert len(rules)


def test_empty_table(spark, tmp_path):
    write_shards(spark.createDataFrame([], SCHEMA), WORDS, str(tmp_path / "none"))
    assert spark.read.schema(BLOCKS).parquet(str(tmp_path / "none")).count() == 0
    assert read_shards(spark, str(tmp_path / "none")).collect() == []
