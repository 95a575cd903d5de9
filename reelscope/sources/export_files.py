"""Readers for plain text files: a folder of CSV exports, and stop lists.

Spark splits large text files over many tasks, none of which knows how many
lines precede its own. Lines are therefore numbered within their split, and a
small table with one row per split adds the lines before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.plans import storage
from reelscope.session import cut_lineage


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """line_id, file_name, line_no, value of every line of the text files in the folder ``path``.

    ``file_name`` is the file's path within the folder, subfolders included.
    ``line_no`` counts from 1 within a file and ``line_id`` is unique within
    this read. A trailing carriage return stays in the value.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        "value", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("line_id"))
    # Both uses below must see the same splits.
    lines = cut_lineage(lines)
    before = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_path", "split_start").agg(
        F.min("line_id").alias("first_id"), F.count(F.lit(1)).alias("n_lines"),
    ).select("file_path", "split_start", "first_id",
             F.coalesce(F.sum("n_lines").over(before), F.lit(0)).alias("lines_before"))
    # Spark gives the path as a URL, where a plus sign is itself and not a space.
    full_name = F.url_decode(F.replace(F.regexp_replace("file_path", "^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    return lines.join(splits, ["file_path", "split_start"]).select(
        "line_id",
        F.substring(full_name, len(storage.full_path(spark, path).rstrip("/")) + 2, 1 << 30).alias("file_name"),
        (F.col("line_id") - F.col("first_id") + F.col("lines_before") + 1).alias("line_no"),
        "value",
    )


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """word: every line of a stop-list file as written, blank and repeated ones included."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "word")
