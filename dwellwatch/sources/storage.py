"""Files of the cluster's storage, opened by the paths that Spark uses."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve(path: str) -> str:
    """``path`` as a URI that means the same on every machine.

    A path without a scheme belongs to the cluster's default file system, as
    in Spark's own readers and writers.  Call this on the driver.
    """
    if re.match(r"^[A-Za-z][\w+.-]*:", path):
        return path
    spark = SparkSession.active()
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(conf).makeQualified(hadoop_path).toString()


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI, and the path there.

    pyarrow reads and writes local, HDFS, S3 and Google Cloud storage;
    ``s3a`` and ``s3n`` are Hadoop's names for S3, and Hadoop writes local
    URIs with one slash.
    """
    uri = re.sub(r"^s3[an]:", "s3:", uri)
    uri = re.sub(r"^file:/(?!//)/?", "file:///", uri)
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem, path.rstrip("/")
