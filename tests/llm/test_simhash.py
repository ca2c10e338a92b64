"""SimHash fingerprints and groups against a plain Python version."""

import random
import re

import numpy as np
import pytest
import xxhash

from dwellwatch.llm.components import smallest_reachable
from dwellwatch.llm.simhash import simhash_groups

SCHEMA = "doc_id long, text string, fingerprint string, key int"


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    label = {i: i for i in prints}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: root(i) for i in prints}


def made_up_texts():
    """Invented texts: random words, near copies, exact copies and odd cases."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeÄéßxyz😀", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [None, "", " \n\t ", "One", "one two", "A  b\tC", "a b c", "long" * 3000 + " x y z",
             " a\x1cb c d", "same " * 700]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(1, 400))
        texts.append(" ".join(words))
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join(changed) if rng.random() < 0.3 else " ".join(changed))
    return texts


@pytest.mark.parametrize("max_bits", [3, 6])
def test_matches_plain_version(spark, max_bits):
    texts = made_up_texts()
    rows = [(i * 3, t, "clash", 1) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in simhash_groups(
        spark.createDataFrame(rows, SCHEMA), max_bits=max_bits).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _, _ in rows}
    assert {i: int(np.int64(r["fingerprint"]).view(np.uint64)) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == plain_groups(prints, max_bits)
    assert len(set(plain_groups(prints, max_bits).values())) < len(set(prints.values()))


def test_empty_table_and_repeated_ids(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(5, "a b c d", "", 0)] * 3 + [(2, "a b c d", "", 0)]
    got = simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got) == [(2, 2), (5, 2), (5, 2), (5, 2)]


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1300)]
    links = spark.createDataFrame(path + star + [(9, 9)], "a long, b long")
    got = {r["node"]: r["component"] for r in smallest_reachable(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(1000, 1300)}}
