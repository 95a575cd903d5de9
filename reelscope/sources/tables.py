"""Declared schemas and readers for the review tables.

Tables are read with an explicit schema, never inferred, so a renamed or
retyped column fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("review", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

REVIEW_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("review", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

REVIEW_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

UNSCORED_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("review", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SEARCH_TERMS = T.StructType([
    T.StructField("term_id", T.LongType()),
    T.StructField("term", T.StringType()),
])

SCHEMAS = {
    "reviews": REVIEWS,
    "review_edits": REVIEW_EDITS,
    "review_lines": REVIEW_LINES,
    "unscored_reviews": UNSCORED_REVIEWS,
    "stop_words": STOP_WORDS,
    "search_terms": SEARCH_TERMS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
