"""Work folders and model files that every executor can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellwatch.session import new_run_dir
from dwellwatch.sources.storage import open_uri


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a file to all executors; ``SparkFiles.get`` finds it there by the name returned."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def write_and_read(rows: DataFrame, kind: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder of the cluster's shared storage and read them back."""
    path = new_run_dir(rows.sparkSession, kind)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def open_file(path: str):
    """A random-access binary file from any task, by the path that Spark lists it under."""
    filesystem, name = open_uri(path)
    return filesystem.open_input_file(name)
