"""Warnings when the columns of an upload stop looking like before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch.sources.exports import UPLOAD_KEY


def export_drift(parsed: DataFrame, uploads: DataFrame, initial: DataFrame,
                 payload_columns: Sequence[str]) -> DataFrame:
    """Per accepted upload and column: rows, filled share now and before, distinct and new values.

    The state ``initial`` stands for everything before the first upload.  Rows
    are counted per column and value first, so a common value costs one row
    for each upload that holds it.
    """
    orders = uploads.where("accepted").select(*UPLOAD_KEY, "load_order")
    rows = initial.select(F.lit(0).alias("load_order"), "payload").unionByName(
        parsed.join(orders, list(UPLOAD_KEY)).select("load_order", "payload"))
    sizes = rows.groupBy("load_order").agg(F.count(F.lit(1)).alias("n_rows"))
    values = (rows.select("load_order", F.posexplode("payload").alias("place", "value")).where("value is not null")
              .groupBy("load_order", "place", "value").agg(F.count(F.lit(1)).alias("n")))
    first = F.min("load_order").over(Window.partitionBy("place", "value"))
    columns = values.withColumn("new", first == F.col("load_order")).groupBy("load_order", "place").agg(
        F.sum("n").alias("n_filled"), F.count(F.lit(1)).alias("n_values"),
        F.count_if("new").alias("n_new"), F.min(F.when(F.col("new"), F.col("value"))).alias("example"))
    # Uploads and columns without any value have a row too.
    state = uploads.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(0).alias("load_order"))
    every = orders.unionByName(state).select("*", F.posexplode(F.array(*map(F.lit, payload_columns))).alias(
        "place", "column_name"))
    zero = F.lit(0).cast("long")
    found = every.join(sizes, "load_order", "left").join(columns, ["load_order", "place"], "left").withColumns(
        {c: F.coalesce(c, zero) for c in ("n_rows", "n_values", "n_new")}).withColumn(
        "filled", F.try_divide(F.coalesce("n_filled", zero), "n_rows"))
    before = F.lag("filled").over(Window.partitionBy("place").orderBy("load_order"))
    return found.withColumn("filled_before", before).where("load_order > 0").select(
        *UPLOAD_KEY, "column_name", "n_rows", "filled", "filled_before", "n_values", "n_new", "example")
