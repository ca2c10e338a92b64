"""Chunked encoding and packing against the tokenizer libraries on whole texts."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from dwellwatch.llm.packing import pack
from dwellwatch.llm.pieces import decode_ids, encode_texts
from dwellwatch.llm.word_tokens import BLOCK_BYTES, WordTokenizer
from dwellwatch.llm.words import text_blocks

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string, task string"

# Texts made up for this test, with the strings of special tokens and odd characters.
TEXTS = [
    None, "", " ", "   ", "a", " leading and  double   spaces ", "tabs\tand\nlines\r\n\n x", "a▁b ▁▁ c",
    "It's IT'LL don't '''s a's1't 12.5x, a,b;c", "é É é É, ñ'd ÀÉÿß× ﬁ ½ x² Σ ΑΣ. İstanbul",
    "<|endoftext|> a<|endoftext|>B <s> </s> <unk><0x0A>", "\x00 \x01 a\x1cb\x85c\xa0d　e", "😀👍🏽 漢字 текст",
    "word " * 9000, "unbroken" * 3000, "same text", "same text",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_pieces_match_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = {r["doc_id"]: r for r in decode_ids(encode_texts(docs, PIECES), PIECES).collect()}
    for i, text in enumerate(TEXTS):
        ids = model.encode(text or "")
        assert got[i]["ids"] == ids
        assert got[i]["text"] == model.decode(ids)


@pytest.mark.parametrize("window", [4096, 7])
def test_pieces_cover_every_sequence_and_document(docs, window):
    library = Tokenizer.from_file(WORDS)
    rows = pack(docs, WORDS, window=window).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r["length"] == len(r["ids"]) > 0
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        pieces = sorted(by_doc[i], key=lambda r: r["start"])
        assert [t for r in pieces for t in r["ids"]] == ids
        assert {r["doc_tokens"] for r in pieces} == {len(ids)}
        assert [r["start"] for r in pieces] == list(np.cumsum([0] + [r["length"] for r in pieces])[:-1])
    for sequence, pieces in by_sequence.items():
        pieces.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in pieces] == list(np.cumsum([0] + [r["length"] for r in pieces])[:-1])
        filled = sum(r["length"] for r in pieces)
        assert filled == window or sequence == max(by_sequence) and filled < window


def test_checksums_and_empty_table(spark, docs):
    for r in pack(docs, WORDS).collect():
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
    assert "ids" not in pack(docs, WORDS, keep_ids=False).columns
    empty = spark.createDataFrame([], SCHEMA)
    assert pack(empty, WORDS).count() == 0
    assert encode_texts(empty, PIECES).count() == 0


def test_memory_of_tokenizing_is_bounded():
    words = np.array([a + b + c for a in "aeiou" * 2 for b in ("rst", "lm", "nd") for c in ("en", "ing", "o", "ulat")])
    chosen = np.random.default_rng(1).integers(0, len(words), (700, 1000))
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(words[text]) for text in chosen]})
    tokenizer = WordTokenizer(WORDS)
    tracemalloc.start()
    try:
        for rows, data, offsets in text_blocks(batch, limit=BLOCK_BYTES):
            tokenizer.encode_block(rows.column(0), data, offsets)
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()
