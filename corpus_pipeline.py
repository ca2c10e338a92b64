"""A training corpus from raw documents: rules, classifier, near copies, repeated passages, packing.

Every stage takes ``(spark, docs, folder)`` and returns a table that is written
before the next stage reads it.  All but the last keep the columns of the
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellwatch.llm import outliers, packing, quality, simhash, substring_dedup
from dwellwatch.llm.files import write_and_read
from dwellwatch.llm.queries import WORD_TOKENIZER, quality_model, tokenizer_file
from dwellwatch.sources.tables import table_path

#: A passage is long from about 50 words on; a word and its space take five bytes or more.
PASSAGE_BYTES = 250


def _packed(docs: DataFrame) -> DataFrame:
    """Every row as one column ``row``, with a ``key`` that only rows of equal id, text, language and source share.

    Ids can be null or repeated, so they do not tell rows apart.
    """
    return docs.select(F.xxhash64("doc_id", "text", "lang", "source").alias("key"), F.struct("*").alias("row"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are no outliers among those of their language and source.

    Rows are judged one by one, so equal rows stay or go together; a null text
    is empty and goes; an empty table stays empty.
    """
    rows = _packed(docs)
    scores = outliers.score_quality(rows.select(F.col("key").alias("doc_id"), "row.text", "row.lang", "row.source"))
    kept = scores.where("kept").select(F.col("doc_id").alias("key"))
    return rows.join(kept, "key", "left_semi").select("row.*")


def apply_quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, fitted on the folder's labels, gives a score of 0.7 or more.

    Equal texts stay or go together; a null text is scored as an empty one; an
    empty table stays empty.
    """
    return quality.keep_good(docs, quality_model(spark, folder), 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    One row of each group stays, also when that document is there several
    times or when no row of the group has an id.
    """
    rows = _packed(docs)
    groups = simhash.simhash_groups(rows.select("key", "row.text"), id_column="key")
    ids = rows.select("key", "row.doc_id").dropDuplicates(["key"])
    first = groups.join(ids, "key").groupBy("component_id").agg(
        F.coalesce(F.min_by("key", "doc_id"), F.min("key")).alias("key")).select("key")
    copies = Window.partitionBy("key").orderBy("key")
    return (rows.join(first, "key", "left_semi").withColumn("copy", F.row_number().over(copies))
            .where("copy = 1").select("row.*"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of about 50 words or more that occur elsewhere; a character cut in two goes too.

    Every row stays one row; rows with the same text are copies of each other.
    A null text becomes an empty one; an empty table stays empty.
    """
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("doc_id", "text", F.struct(*others).alias("row"))
    text = F.col("kept").cast("string")
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit("")))
    kept = substring_dedup.remove_repeats(rows, PASSAGE_BYTES, carry=["row"]).select("row", whole.alias("text"))
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[columns.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents in sequences of 4096; a null text is the end id alone, repeated rows stay."""
    return packing.pack(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality model", apply_quality_model),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a table folder; without documents the result is empty."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
