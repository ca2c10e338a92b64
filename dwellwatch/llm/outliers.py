"""Quality rules by robust multivariate outliers, in Spark expressions only.

The counts of every text become a vector of four transformed shares.  For each
language and source, the minimum-covariance-determinant method finds the
centre and covariance of the most concentrated part of the vectors: starting
from medians, it keeps the closest texts, re-estimates from them, and repeats.
Texts whose Mahalanobis distance from that centre is beyond a chi-square
limit are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwatch.llm.text_statistics import with_text_statistics

#: Spread that every feature has at least.  Most texts hold no symbol and no
#: repetition at all, and a plain covariance would reject the first of either.
FEATURES = {"word_length": 0.10, "symbols": 0.12, "capitals": 0.40, "repetition": 0.16}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_upper", "n_dup_lines", "n_repeat_words")
#: The 0.999 quantile of the chi-square distribution with four degrees of freedom.
CHI_SQUARE_LIMIT = 18.47
GROUP = ("_lang", "_source")


def _features() -> dict[str, Column]:
    """Transformed shares; the added constants keep short texts near the middle."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "word_length": F.log((chars + 250) / (words + 50)),
        "symbols": F.sqrt(F.col("n_symbols") / (words + 50)),
        "capitals": F.log((F.col("n_upper") + 5) / (chars + 250)),
        "repetition": F.sqrt(F.col("n_repeat_words") / (words + 50)),
    }


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance ``d2`` from the estimates of a row's group.

    ``estimates`` has the centre ``m_i`` and the lower triangle ``l_i_j`` of
    the Cholesky factor of the covariance.
    """
    names = list(FEATURES)
    rows = rows.join(estimates, list(GROUP), "left")
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    d2 = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(names))), F.lit(0.0))
    return rows.withColumn("d2", d2).drop(
        *[c for c in estimates.columns if c not in GROUP], *[f"z_{i}" for i in range(len(names))])


def _median_start(rows: DataFrame) -> DataFrame:
    """Medians and median deviations per group, as the first estimates."""
    middle = rows.groupBy(*GROUP).agg(*[
        F.percentile_approx(name, 0.5, 1000).alias(f"m_{i}") for i, name in enumerate(FEATURES)])
    spread = rows.join(middle, list(GROUP)).groupBy(*GROUP).agg(
        *[F.first(f"m_{i}").alias(f"m_{i}") for i in range(len(FEATURES))],
        *[F.percentile_approx(F.abs(F.col(name) - F.col(f"m_{i}")), 0.5, 1000).alias(f"s_{i}")
          for i, name in enumerate(FEATURES)])
    # 1.4826 turns a median deviation into a standard deviation.
    return spread.select(
        *GROUP, *[f"m_{i}" for i in range(len(FEATURES))],
        *[F.greatest(F.col(f"s_{i}") * 1.4826, F.lit(floor)).alias(f"l_{i}_{i}")
          for i, floor in enumerate(FEATURES.values())],
        *[F.lit(0.0).alias(f"l_{i}_{j}") for i in range(len(FEATURES)) for j in range(i)])


def _estimate(rows: DataFrame, support: float) -> DataFrame:
    """Centre and covariance factor of the ``support`` share of each group with the least ``d2``."""
    names, floors = list(FEATURES), list(FEATURES.values())
    limits = rows.groupBy(*GROUP).agg(F.percentile_approx("d2", support, 1000).alias("limit"))
    near = rows.join(limits, list(GROUP)).where("d2 <= limit")
    sums = near.groupBy(*GROUP).agg(
        *[F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}")
          for i in range(len(names)) for j in range(i + 1)])
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            factor = (F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j
                      else rest / F.col(f"l_{j}_{j}"))
            sums = sums.withColumn(f"l_{i}_{j}", factor)
    return sums.drop(*[c for c in sums.columns if c.startswith("c_")])


def _pool_small_groups(rows: DataFrame, least: int) -> DataFrame:
    """Put the sources with fewer than ``least`` texts of a language into one group.

    The empty source cannot be a pooled one: source names get a prefix.
    """
    rows = rows.withColumns({"_lang": F.coalesce(F.col("_lang"), F.lit("")),
                             "_source": F.concat(F.lit("="), F.coalesce(F.col("_source"), F.lit("")))})
    large = rows.groupBy(*GROUP).count().where(F.col("count") >= least).select(
        *GROUP, F.lit(True).alias("_large"))
    return (rows.join(large, list(GROUP), "left")
            .withColumn("_source", F.when(F.col("_large"), F.col("_source")).otherwise("")).drop("_large"))


def score_quality(docs: DataFrame, support: float = 0.75, steps: int = 3, least_texts: int = 200,
                  chi_square_limit: float = CHI_SQUARE_LIMIT) -> DataFrame:
    """``docs`` ids with their counts, ``base_failed``, ``distance`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``.  A text fails
    the base rules with fewer than 50 words or with more than half of its
    words in repeated three-word windows; such texts take no part in the
    estimates.  Of the others, those within ``chi_square_limit`` are kept.
    A null text is empty and a null language or source is a value of its own.
    Sources with fewer than ``least_texts`` texts of a language are judged
    together.  Repeated rows each count; an empty table gives an empty result.
    """
    counted = with_text_statistics(
        docs.select("doc_id", F.col("lang").cast("string").alias("_lang"),
                    F.col("source").cast("string").alias("_source"), F.col("text").alias("_text")),
        F.col("_text")).drop("_text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).checkpoint(eager=True)
    rows = _pool_small_groups(counted.where(~F.col("base_failed")).withColumns(_features()),
                              least_texts).checkpoint(eager=True)
    estimates = _median_start(rows)
    for _ in range(steps):
        near = _with_distance(rows, estimates.checkpoint(eager=True))
        estimates = _estimate(near, support)
    judged = _with_distance(rows, estimates.checkpoint(eager=True))
    failing = counted.where("base_failed").withColumn("d2", F.lit(None).cast("double"))
    columns = ["doc_id", *COUNTS, "base_failed", F.sqrt("d2").alias("distance")]
    return judged.select(*columns, (F.col("d2") <= chi_square_limit).alias("kept")).unionByName(
        failing.select(*columns, F.lit(False).alias("kept")))


def keep_good(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with all their columns.

    Ids must be unique; rows with a null id are judged but not kept.
    """
    kept = score_quality(docs, **settings).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi")
