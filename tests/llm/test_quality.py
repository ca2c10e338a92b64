"""Quality rules, the additive model and the toxicity network."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from dwellwatch.llm import additive_model, outliers, quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, distance string, label double"


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def made_up_docs():
    """Invented texts: plain prose, every tenth with marks after its words, toxic words in some."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstuü", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for i in range(700):
        words = rng.choices(vocabulary, k=rng.randint(60, 400))
        if i % 10 == 0:
            words = [w + "%%%" for w in words]
        if i % 7 == 0:
            words[5:5] = ["Vilebrat!", "vilebrunt"]
        rows.append((i, " ".join(words) + "\n" + words[0], "en", f"s{i % 2}", "clash", float(i % 10 > 0)))
    return rows + [(700, None, None, None, None, None), (701, "", "en", None, "", None),
                   (702, "same words here " * 50, "en", "s0", "", None), (703, "a\n\n a\na\n" * 9000, "xx", "s0", "", None)]


def test_rules_reject_outliers_and_keep_the_rest(spark):
    rows = made_up_docs()
    got = {r["doc_id"]: r for r in outliers.score_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, *_ in rows:
        r, counts = got[i], plain_counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r["kept"] == (i < 700 and i % 10 > 0)
    assert outliers.score_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_models_on_held_out_texts(spark):
    docs = spark.createDataFrame(made_up_docs(), SCHEMA)
    seen = docs.where("doc_id % 4 != 2")
    model = quality.fit_quality(docs, seen.select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    held_out = [i for i in range(700) if i % 4 == 2]
    assert np.mean([(scores[i] >= 0.7) == (i % 10 > 0) for i in held_out]) > 0.98
    toxic = seen.where("doc_id < 700").select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("label"))
    network = toxicity.fit_toxicity(docs, toxic)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, network).collect()}
    assert len(scores) == 704 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 7 == 0) for i in held_out]) > 0.95


def test_toxicity_learns_from_every_labelled_text(spark):
    """A made-up toxic word that only the last of many labelled texts hold, in the order of their hashed ids."""
    by_hash = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"))
    docs = spark.range(8600).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("label")).select(
        "doc_id", "label", F.when(F.col("label") == 0, "plain").when(F.row_number().over(by_hash) <= 4000, "vilebrat")
        .otherwise("grumbolt").alias("word"))
    docs = docs.select("doc_id", "label", F.format_string("some w%d words %s here", F.col("doc_id") % 90, "word").alias("text"))
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "label"))
    new = spark.createDataFrame([(1, "some words grumbolt here"), (2, "some words plain here"), (3, "vilebrat")],
                                "doc_id long, text string")
    assert {r["doc_id"] for r in toxicity.score_toxicity(new, model).where("score >= 0.5").collect()} == {1, 3}


def test_network_state_takes_no_more_room_than_the_network():
    network = toxicity.TextNetwork()
    parts = (network.embeddings, *network.filters.values(), network.weights)
    assert network.state().nbytes == sum(part.nbytes for part in parts) + 4


def test_sum_over_many_tasks_reaches_the_driver_as_one_array(spark):
    def summarize(batches):
        ids = [i for batch in batches for i in batch.column(0).to_pylist()]
        return len(ids), np.arange(1000) + sum(ids)
    got = toxicity._sum_over_tasks(spark.range(0, 60, numPartitions=30), summarize)
    assert got.tolist() == [60 * i + 2 * sum(range(60)) for i in range(1000)]


def test_models_without_labels(spark):
    docs = spark.createDataFrame(made_up_docs()[:3], SCHEMA)
    none = docs.where("false").select("doc_id", "label")
    assert {r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, none)).collect()} == {0.5}
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).where("score < 0.5").count() == 3


def test_additive_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (6000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = additive_model.fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.9
