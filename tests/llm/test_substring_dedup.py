"""Removal of repeated passages against a plain search for every string."""

import random
from collections import Counter

import pytest

from dwellwatch.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, first string, context int"
LENGTH = 400


def plain(texts, length=LENGTH):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(d, gone) if not g),
                    sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return out


def made_up_texts():
    """Invented texts that share passages of many lengths, around the limit too."""
    rng = random.Random(3)

    def noise(n):
        return "".join(rng.choices("abcdefg hijkéß\n", k=n))
    shared = [noise(n) for n in (350, 380, 399, 400, 401, 700, 2500)]
    texts = [None, "", "short", "ab" * 600, "a" * 900, "x" * 399, "x" * 400, "ü" * 200, "y" * 401]
    for _ in range(60):
        parts = [noise(rng.randint(0, 700))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.choice([0, 0, 1, 17, 150])
            parts += [passage[cut:], noise(rng.choice([0, 1, 2, 300]))]
        texts.append("".join(parts))
    base = noise(5000)
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(len(copy))] = rng.choice("QRS")
        texts.append("".join(copy))
    return texts + texts[-3:] + [texts[20]]


@pytest.mark.parametrize("length", [LENGTH, 250, 40])
def test_matches_plain_search(spark, length):
    texts = made_up_texts()
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in remove_repeats(docs, length).collect()}
    for i, (kept, spans) in enumerate(plain(texts, length)):
        assert bytes(got[i]["kept"]) == kept, i
        assert len(got[i]["removed"]) == spans
        assert got[i]["n_bytes"] == len((texts[i] or "").encode())


def test_repeated_ids_and_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    a, b = "a b c d e f " * 60, "".join(random.Random(1).choices("klmnop", k=900))
    rows = [(1, b, "", 0), (1, "other " + b[:300], "", 0), (None, a, "", 0), (None, None, "", 0)]
    got = sorted(len(r["kept"]) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == sorted([900, 306, 0, 0])


def test_text_longer_than_a_block(spark):
    """Invented text of 2.5 MB that holds one passage at its start and beyond two block borders."""
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdef ", k=900))
    noise = "".join(rng.choices("ghijkl ", k=1_200_000))
    text = passage + noise + passage + noise[::-1] + passage[:500]
    got = remove_repeats(spark.createDataFrame([(1, text, "", 0)], SCHEMA)).first()
    assert [(r["start"], r["stop"]) for r in got["removed"]] == [
        (0, 900), (1_200_900, 1_201_800), (2_401_800, 2_402_300)]
