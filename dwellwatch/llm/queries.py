"""The corpus operators applied to the tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellwatch.llm import (neighbours, outliers, packing, pieces, quality, simhash, substring_dedup, token_shards,
                            toxicity)
from dwellwatch.session import new_run_dir
from dwellwatch.sources.tables import table_path

WORD_TOKENIZER, PIECE_MODEL = "word_bpe_49k.json", "piece_bpe_32k.model"


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _id_class(classes: int) -> Column:
    """A class from 0 for each document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % classes


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors of every hundredth embedding."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    left = substring_dedup.remove_repeats(_read(spark, folder, "documents"))
    return left.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    return simhash.simhash_groups(_read(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return outliers.score_quality(_read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "distance")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in training sequences of 4096 tokens."""
    return packing.pack(_read(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), keep_ids=False)


def _predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_model(spark: SparkSession, folder: str):
    """The quality model of a folder, fitted without the held-out quarter of its labels."""
    labels = _read(spark, folder, "labels").where(_id_class(4) != 2)
    return quality.fit_quality(_read(spark, folder, "documents"),
                               labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 1 is best."""
    scores = quality.score_quality(_read(spark, folder, "documents"), quality_model(spark, folder))
    return _predictions(scores, _id_class(4) == 2, 0.7)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, from a model fitted without a held-out fifth of the labels."""
    docs = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").where(_id_class(5) != 0)
    model = toxicity.fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return _predictions(toxicity.score_toxicity(docs, model), _id_class(5) == 0, 0.5)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file(PIECE_MODEL)
    texts = pieces.decode_ids(pieces.encode_texts(_read(spark, folder, "documents"), model), model)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def compressed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document in compressed token files, read back from them."""
    path = new_run_dir(spark, "token-shards")
    token_shards.write_shards(_read(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER), path)
    return token_shards.read_shards(spark, path, keep_ids=False)
