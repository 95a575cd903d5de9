"""Table jobs: export-line ingest, quarantine, deduplication, edit merges,
validation and the null audit.

Each job takes the session and the tables folder; the ``*_SQL`` constant
after it restates the job for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import edits, quality
from reelscope.plans import ingest, maintenance, storage
from reelscope.session import new_work_path
from reelscope.sources import export_lines
from reelscope.sources.tables import read_table


def _reviews(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "reviews")


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "review_lines")


# Lines with one trailing carriage return removed.
_LINES = """
SELECT line_id, file_name, line_no, value AS stored_value,
       regexp_replace(value, '\\r$', '') AS value
FROM review_lines"""

# Non-header lines split at the last comma, breaks cleaned.
_PARSED = f"""
SELECT line_id, file_name, line_no, stored_value, value,
       CASE WHEN contains(value, ',')
            THEN replace(regexp_replace(value, ',[^,]*$', ''), '<br /><br />', ' ')
            ELSE replace(value, '<br /><br />', ' ') END AS review,
       CASE WHEN contains(value, ',') THEN regexp_extract(value, ',([^,]*)$', 1) END AS sentiment,
       contains(value, ',') AS has_comma
FROM ({_LINES}) WHERE value <> 'review,sentiment'"""

# review_id from the file's rank among all file names and the line number.
_FILE_IDS = f"""
SELECT (dense_rank() OVER (ORDER BY file_name))::BIGINT * 4294967296 + line_no AS review_id,
       file_name, line_no, review, sentiment
FROM ({_PARSED})"""


def read_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw export line split at its last comma, headers kept."""
    return export_lines.read_reviews(_lines(spark, tables))


READ_REVIEWS_SQL = f"""
SELECT line_id,
       CASE WHEN contains(value, ',') THEN regexp_replace(value, ',[^,]*$', '') ELSE value END AS review,
       CASE WHEN contains(value, ',') THEN regexp_extract(value, ',([^,]*)$', 1) END AS sentiment
FROM ({_LINES})"""


def apply_header(spark: SparkSession, tables: str) -> DataFrame:
    """Raw export lines without any header line."""
    return export_lines.apply_header(_lines(spark, tables))


APPLY_HEADER_SQL = f"""
SELECT line_id, file_name, line_no, value FROM ({_LINES}) WHERE value <> 'review,sentiment'"""


def ingest_review_files(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the export lines into a written reviews table with stable ids."""
    out = new_work_path(spark, "reviews_from_files")
    ingest.write_reviews_table(_lines(spark, tables), out)
    return spark.read.parquet(out).select(*ingest.REVIEW_FILE_COLUMNS)


INGEST_REVIEW_FILES_SQL = _FILE_IDS


def ingest_new_review_files(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Load every export file not yet in the table at ``target``, each whole and once.

    Run it again with the same target as files arrive: each run adds only what
    is missing. Without a target, a new table is begun.
    """
    loader = ingest.IncrementalFileIngest(spark, target or new_work_path(spark, "reviews_by_file"))
    loader.run(_lines(spark, tables))
    return loader.table()


INGEST_NEW_REVIEW_FILES_SQL = _FILE_IDS


def merge_overlapping_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Write the reviews of exports that overlap, each distinct text and label once."""
    out = new_work_path(spark, "merged_exports")
    export_lines.merge_repeated_lines(_lines(spark, tables)).write.parquet(out)
    return spark.read.parquet(out)


MERGE_OVERLAPPING_EXPORTS_SQL = f"""
SELECT arg_min(line_id, (file_name, line_no, line_id)) AS line_id, min(file_name) AS file_name,
       arg_min(line_no, (file_name, line_no, line_id)) AS line_no, review, sentiment, count(*) AS n_lines
FROM ({_PARSED}) GROUP BY review, sentiment"""


def quarantine_bad_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Export lines rejected for a missing comma or a bad label."""
    lines = _lines(spark, tables)
    accepted = new_work_path(spark, "accepted_lines")
    held = new_work_path(spark, "quarantined_lines")
    ingest.write_quarantine(lines, accepted, held)
    return spark.read.parquet(held).select("line_id", "file_name", "line_no", "value", "reason")


QUARANTINE_BAD_LINES_SQL = f"""
SELECT line_id, file_name, line_no, stored_value AS value,
       CASE WHEN NOT has_comma THEN 'no_comma' ELSE 'bad_label' END AS reason
FROM ({_PARSED})
WHERE NOT has_comma OR sentiment NOT IN ('positive', 'negative')"""


def dedupe_reviews_job(spark: SparkSession, tables: str) -> DataFrame:
    """The review log with one row per review_id, written as a table."""
    out = new_work_path(spark, "reviews_deduplicated")
    maintenance.write_deduplicated(_reviews(spark, tables), out)
    return spark.read.parquet(out)


DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"


def apply_review_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the reviews as they stand after the edit feed."""
    reviews = _reviews(spark, tables)
    feed = read_table(spark, tables, "review_edits")
    root = new_work_path(spark, "reviews_current")
    maintenance.publish_current_reviews(reviews, feed, root, new_work_path(spark, "unknown_edits"))
    return storage.read_latest(spark, root).select(*edits.REVIEW_COLUMNS, "last_edited_at")


APPLY_REVIEW_EDITS_SQL = """
SELECT r.review_id, r.movie_id, r.user_id, r.posted_at, r.ingested_at,
       CASE WHEN e.action = 'update' THEN e.review ELSE r.review END AS review,
       CASE WHEN e.action = 'update' THEN e.sentiment ELSE r.sentiment END AS sentiment,
       e.edited_at AS last_edited_at
FROM (SELECT DISTINCT * FROM reviews) r
LEFT JOIN (SELECT * FROM review_edits
           QUALIFY row_number() OVER (PARTITION BY review_id
                                      ORDER BY edited_at DESC, edit_id DESC) = 1) e
  USING (review_id)
WHERE e.action IS NULL OR e.action <> 'delete'"""


def validate_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews with missing or blank text or a bad label, with reasons."""
    reviews = _reviews(spark, tables)
    valid = new_work_path(spark, "reviews_valid")
    held = new_work_path(spark, "reviews_quarantined")
    maintenance.write_validation(reviews, valid, held)
    return spark.read.parquet(held).select("review_id", "reason")


VALIDATE_REVIEWS_SQL = r"""
WITH r AS (SELECT DISTINCT review_id, review, sentiment FROM reviews)
SELECT review_id, 'null_text' AS reason FROM r WHERE review IS NULL
UNION ALL
SELECT review_id, 'blank_text' FROM r
WHERE regexp_matches(review, '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*$')
UNION ALL
SELECT review_id, 'bad_label' FROM r
WHERE sentiment IS NULL OR sentiment NOT IN ('positive', 'negative')"""


def null_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Null cells per column of the review log, plus their sum."""
    return quality.null_audit(_reviews(spark, tables))


NULL_AUDIT_SQL = """
WITH c AS (
  SELECT count_if(review_id IS NULL) AS review_id, count_if(movie_id IS NULL) AS movie_id,
         count_if(user_id IS NULL) AS user_id, count_if(posted_at IS NULL) AS posted_at,
         count_if(ingested_at IS NULL) AS ingested_at, count_if(review IS NULL) AS review,
         count_if(sentiment IS NULL) AS sentiment
  FROM reviews)
SELECT column_name, null_cells::BIGINT AS null_cells FROM (
  SELECT 'review_id' AS column_name, review_id AS null_cells FROM c
  UNION ALL SELECT 'movie_id', movie_id FROM c
  UNION ALL SELECT 'user_id', user_id FROM c
  UNION ALL SELECT 'posted_at', posted_at FROM c
  UNION ALL SELECT 'ingested_at', ingested_at FROM c
  UNION ALL SELECT 'review', review FROM c
  UNION ALL SELECT 'sentiment', sentiment FROM c
  UNION ALL SELECT '*', review_id + movie_id + user_id + posted_at + ingested_at + review + sentiment FROM c)"""


def unknown_review_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Edits naming a review_id absent from the review table (the merge's report)."""
    return edits.unknown_review_edits(_reviews(spark, tables), read_table(spark, tables, "review_edits"))


UNKNOWN_REVIEW_EDITS_SQL = """
SELECT review_id, edit_id, action, edited_at, review, sentiment
FROM review_edits WHERE review_id NOT IN (SELECT review_id FROM reviews)"""
