"""Spelling variants against a comparison of every pair of words."""

import random
import re
from collections import Counter

from dwellwatch.llm import spelling
from dwellwatch.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n int, key string"


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain(texts):
    words = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts
                    for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    around = {w: [v for v in words if near(v, w)] for w in words}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * words[w]:
            form[w] = best
    out = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(around[w]), words.get(form.get(w))))
    return out


def made_up_texts():
    """Invented words around a few stems, so that groups of one half grow large."""
    rng = random.Random(5)
    stems = ["wandering", "Éclairage", "abcabcabc", "aaaaaaa", "straßenbahn", "x" * 300]
    texts = [None, "", "short words only", "İstanbul ＡＢＣ naïveté-naïveté"]
    for stem in stems:
        texts.append(f"{stem} " * 400)
        for _ in range(150):
            word = list(stem)
            for _ in range(rng.choice([1, 1, 2])):
                at = rng.randrange(len(word))
                word[at:at + rng.randint(0, 1)] = rng.choice(["", "e", "ö", "z"])
            texts.append(f"{''.join(word)}. " * rng.choice([1, 2, 3, 30]))
    return texts


def test_matches_every_pair(spark, monkeypatch):
    # Small blocks, so that groups are compared in many tiles.
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)
    texts = made_up_texts()
    rows = [(i, t, "clash", 1, None) for i, t in enumerate(texts)]
    got = spelling_variants(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain(texts)
    assert any(r["form"] and r["root"] != r["form"] for r in got)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
