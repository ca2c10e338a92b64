"""Headline figures for many report requests at once.

Each request has its own report date, mode and filters.  Parcels are counted
once per combination of the columns that requests filter on, and requests
look their combinations up, so that the work does not grow with requests
times parcels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.functions.dates import ColumnOrDate, as_date_column
from dwellwatch.functions.labels import dwell_band, needs_attention, percent
from dwellwatch.operators.incidents import with_reason_flags
from dwellwatch.operators.views import FACETS

REQUEST_SCHEMA = "request int, report_date date, mode string, " + ", ".join(f"{f} array<string>" for f in FACETS)
TOTALS = ("total", "idle_days", "idle_parcels", "point_days", "point_parcels", "n_attention")


def _answers(cells: DataFrame, requests: DataFrame, facets: list[str], as_of: ColumnOrDate) -> DataFrame:
    """Sums of the requests that filter on exactly ``facets``."""
    keys = [*facets, "_region"]
    counts = cells.groupBy(*keys, "is_resolved", "days_at_point").agg(
        F.count(F.lit(1)).alias("n"), F.count("days_idle").alias("n_idle"), F.sum("days_idle").alias("idle"))
    asked = requests.withColumn("_region", F.lit(True))
    for f in facets:
        asked = asked.withColumn(f, F.explode(F.array_distinct(f)))
    asked = asked.select("request", "report_date", "mode", *keys)
    later = F.datediff("report_date", as_date_column(as_of))
    dwell = F.col("days_at_point") + later
    found = asked.join(counts, keys).where((F.col("mode") == "total") | ~F.col("is_resolved"))
    return found.groupBy("request").agg(
        F.sum("n").alias("total"),
        F.sum(F.coalesce("idle", F.lit(0)) + F.col("n_idle") * later).alias("idle_days"),
        F.sum("n_idle").alias("idle_parcels"),
        F.sum(dwell * F.col("n")).alias("point_days"),
        F.sum(F.when(dwell.isNotNull(), F.col("n"))).alias("point_parcels"),
        F.sum(F.when(needs_attention(dwell_band(dwell)), F.col("n"))).alias("n_attention"))


def subscribed_reports(scope: DataFrame, incident_rules: DataFrame, requests: DataFrame,
                       as_of: ColumnOrDate) -> DataFrame:
    """Parcels, mean ages and attention cases of every request, also of those without parcels.

    ``scope`` is the regional current view with ages at ``as_of``; ages at
    another report date differ by the days between.  ``requests`` has the
    columns of ``REQUEST_SCHEMA``: ``mode`` is 'active' (without resolved
    incidents) or 'total', and an empty or NULL list does not filter.
    """
    used = F.array_compact(F.array(*[F.when(F.size(f) > 0, F.lit(f)) for f in FACETS]))
    requests = requests.withColumn("_used", used)
    # At most one entry per combination of the six filter columns.
    kinds = [r["_used"] for r in requests.select("_used").distinct().collect()]
    cells = with_reason_flags(scope, incident_rules).withColumn("_region", F.lit(True))
    known = requests.select("request", "report_date", "mode")
    if kinds:
        parts = [_answers(cells, requests.where(F.col("_used") == F.array(*map(F.lit, k)).cast("array<string>")),
                          k, as_of) for k in kinds]
        known = known.join(reduce(DataFrame.unionByName, parts), "request", "left")
    else:
        known = known.withColumns({c: F.lit(None).cast("long") for c in TOTALS})
    known = known.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("total", "n_attention")})
    return known.select(
        "request", "report_date", "mode", "total",
        F.try_divide("idle_days", "idle_parcels").alias("avg_days_idle"),
        F.try_divide("point_days", "point_parcels").alias("avg_days_at_point"),
        "n_attention", percent("n_attention", "total").alias("pct_attention"))
