"""Every stage treats rows one by one, also when ids are null or repeated."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dwellwatch.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed):
    """Invented words, 150 to a text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmno", k=rng.randint(3, 9))) for _ in range(150))


A, B, C, D = map(made_up_text, range(4))
JUNK = "# $ " * 5


@pytest.fixture
def table(spark):
    def make(*rows):
        return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)
    return make


def found(docs):
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_quality_rules_judge_each_row(spark, table):
    good = [(1, A), (1, A), (2, B), (None, C), (None, D)]
    docs = table(*good, (2, JUNK), (None, JUNK))
    assert found(corpus_pipeline.apply_quality_rules(spark, docs, "")) == sorted(good, key=str)


def test_quality_model_judges_each_row(spark, table, monkeypatch):
    class LongIsGood:
        def score(self, features):
            return (features[:, quality.FEATURES.index("words")] > 4).astype(float)

    monkeypatch.setattr(corpus_pipeline, "quality_model", lambda spark, folder: LongIsGood())
    good = [(1, A), (1, A), (2, B), (None, C)]
    docs = table(*good, (2, JUNK), (None, JUNK))
    assert found(corpus_pipeline.apply_quality_model(spark, docs, "")) == sorted(good, key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark, table):
    docs = table((3, A), (3, A), (3, A), (7, A), (None, A), (3, B), (None, C), (None, C), (None, D))
    assert found(corpus_pipeline.drop_near_duplicates(spark, docs, "")) == sorted(
        [(3, A), (3, B), (None, C), (None, D)], key=str)


def test_extra_columns_keep_their_values(spark, table, monkeypatch):
    class AllGood:
        def score(self, features):
            return features[:, 0] * 0 + 1

    monkeypatch.setattr(corpus_pipeline, "quality_model", lambda spark, folder: AllGood())
    names = ["key", "row", "kept", "removed", "n_bytes", "runs", "passages", "text_key", "copy", "_row", "_lang"]
    docs = table((1, A), (2, B), (3, C))
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.col("doc_id") + i)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert sorted(left.collect()) == sorted(docs.collect()), name


def test_passages_of_fifty_words_go(spark, table):
    """Invented words of one to five letters; the passage has 60 of them."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(400)]
    passage = " ".join(words[:60])
    docs = table((1, " ".join(words[100:200]) + " " + passage), (2, passage + " " + " ".join(words[200:300])),
                 (3, " ".join(words[:30])))
    left = dict(found(corpus_pipeline.drop_repeated_passages(spark, docs, "")))
    assert passage[5:-5] not in left[1] + left[2]
    assert left[3] == " ".join(words[:30])


def test_empty_table_through_all_stages(spark, table, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "quality_model", lambda spark, folder: None)
    docs = table((1, A)).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []


def test_passages_go_from_each_row(spark, table):
    docs = table((1, A), (1, B + C), (None, D), (None, "x" + C), (5, "short"), (5, "short"))
    assert found(corpus_pipeline.drop_repeated_passages(spark, docs, "")) == sorted(
        [(1, A), (1, B), (None, D), (None, "x"), (5, "short"), (5, "short")], key=str)


def test_repeated_rows_keep_their_text_through_both_removals(spark, table):
    docs = table((1, A), (1, A), (None, B), (None, B))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found(corpus_pipeline.drop_repeated_passages(spark, left, "")) == [(1, A), (None, B)]
