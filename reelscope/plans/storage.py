"""Atomic table publishing on any Hadoop-compatible file system.

A table root holds immutable versions ``v=<millis>-<id>``. A version is
complete once Spark's job commit has written its ``_SUCCESS`` marker;
readers always open the newest complete version, so a job that stops
midway leaves the previous report in place and replacing a table is one
atomic step from the reader's point of view.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` from the root of its file system, without scheme and host."""
    fs, p = _fs(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    versions = [d for d in list_dirs(spark, root) if d.startswith("v=")]
    return [v for v in versions if exists(spark, f"{root}/{v}/_SUCCESS")]


def new_version() -> str:
    """A version name that sorts after all earlier ones."""
    return f"v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None,
            version: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    path = f"{root.rstrip('/')}/{version or new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write ``df`` as one batch of the table at ``root``; of a batch written again, the new version counts."""
    return publish(df, f"{root.rstrip('/')}/batch={batch_id}")


def complete_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """The newest complete version of each batch of the table at ``root``."""
    fs, _ = _fs(spark, root)
    marks = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch=*/v=*/_SUCCESS"))
    paths = sorted(mark.getPath().getParent().toString() for mark in marks or [])
    return {int(path.rsplit("/batch=", 1)[1].split("/")[0]): path for path in paths}


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """The rows of all complete batches, with the number of theirs in ``batch``."""
    paths = list(complete_batches(spark, root).values())
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0))
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).withColumn("batch", F.col("batch").cast("int")).drop("v")


def latest_path(spark: SparkSession, root: str) -> str:
    versions = complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    return f"{root.rstrip('/')}/{versions[-1]}"


def read_latest(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame:
    """The newest complete version of the table at ``root``.

    A partitioned table without rows has no file that tells its columns; give
    its ``schema``.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(latest_path(spark, root))
