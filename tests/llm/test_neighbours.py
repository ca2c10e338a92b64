"""Neighbours found through projections against a search of all vectors."""

import numpy as np

from dwellwatch.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, cell string, block string"


def plain(vectors, queries, k):
    ids = np.array(sorted(vectors))
    data = np.array([vectors[i] for i in ids])
    out = {}
    for q in queries:
        distance = np.sqrt(((data - vectors[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), distance[i]) for i in order]
    return out


def test_recall_and_distances(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 24))
    data = (centres[rng.integers(8, size=3000)] + rng.normal(size=(3000, 24)) * 0.7).astype(np.float32)
    data[100:400] = data[100]
    vectors = {i: data[i].astype(float) for i in range(3000)}
    odd = [(3000, None), (3005, []), (3010, [0.0] * 24), (3015, [float("nan")] * 24),
           (3020, [1.0, None] * 12), (3025, [float("inf")] * 24), (3030, [1.0, 2.0])]
    rows = [(i, v.tolist(), "clash", "x") for i, v in vectors.items()] + [(i, v, "", "") for i, v in odd]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 5 = 0"), cell_rows=500).orderBy("rank").collect():
        assert r["rank"] == len(got.setdefault(r["query_id"], [])) + 1
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    expected = plain(vectors, range(0, 3000, 5), 10)
    assert set(got) == set(expected)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits / (10 * len(expected)) >= 0.9
    for q in range(100, 400, 5):
        assert got[q] == expected[q]
    for q, found in got.items():
        for i, score in found:
            assert abs(score - np.sqrt(((vectors[i] - vectors[q]) ** 2).sum())) < 1e-12


def test_few_vectors_and_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty, empty).count() == 0
    rows = [(i, [float(i), 1.0], "", "") for i in (0, 3, 4)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(3, 3.0), (4, 4.0)]
