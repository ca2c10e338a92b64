"""Periodic runs against a search through every period."""

import random
import re

import pytest

from dwellwatch.llm.periodic_runs import periodic_runs

SCHEMA = "doc_id long, text string, runs string, n_words string"


def plain(text, min_length=6, min_periods=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(min_length, min_periods * period):
                found.setdefault((start, i + period), period)
            i += i == start
    runs = sorted((s, e - s, p) for (s, e), p in found.items())
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Invented texts of few words, partly periodic, with odd separators."""
    rng = random.Random(11)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "é " * 50, "a\x1fb " * 6, "x y " * 3000]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choices(["a", "b", "ç", "dd"][:rng.randint(1, 4)], k=rng.randint(1, 12))
            words += part * rng.choice([1, 1, 3, 4, 5, 40])
            words += rng.choices("abcdefgh", k=rng.choice([0, 1, 30]))
        texts.append("".join(w + rng.choice([" ", "\n", " \t "]) for w in words))
    return texts + texts[-2:]


@pytest.mark.parametrize("limits", [(6, 4), (1, 5)])
def test_matches_every_period(spark, limits):
    texts = made_up_texts()
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    got = periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3), *limits).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    for r in got:
        assert (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) == plain(texts[r["doc_id"]], *limits)


def test_repeated_ids_and_empty_table(spark):
    rows = [(1, "a " * 9, "", ""), (1, "a " * 9, "", ""), (None, None, None, None)]
    got = sorted((str(r["doc_id"]), len(r["runs"]), r["collapsed"])
                 for r in periodic_runs(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [("1", 1, "a"), ("1", 1, "a"), ("None", 0, "")]
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame([], SCHEMA), min_periods=2)
