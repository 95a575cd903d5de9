"""Streaming jobs over the tables folder, run until the available files are done.

Each job streams a table file (a glob over the one file, so the file
source accepts it), runs its Structured Streaming query with an
``availableNow`` trigger, then reads back what the sink holds. Called again
with the same ``out`` and ``checkpoint`` folders, a job goes on with what has
arrived since, also after a stop; without them it starts in new folders.
``files_per_batch`` bounds a micro-batch, and so the work that a failure
repeats. The reference SQL is the batch query the stream must converge to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.catalog import table_jobs, word_jobs
from reelscope.catalog.sql_fragments import NON_WORD_OR_EDGE_AFTER, NON_WORD_OR_EDGE_BEFORE, WORD
from reelscope.plans import sentiment_jobs, storage
from reelscope.session import new_work_path
from reelscope.sources.tables import read_table, table_path
from reelscope.streaming import jobs as stream


FILES_PER_BATCH = 1_000


def _source(tables: str, name: str) -> str:
    # A trailing glob makes the file stream source list the single file.
    return table_path(tables, name) + "*"


def _folders(spark: SparkSession, name: str, out: str | None, checkpoint: str | None) -> tuple[str, str]:
    """The output and checkpoint folders: both as given, or both new."""
    if (out is None) != (checkpoint is None):
        raise ValueError("out and checkpoint belong together: give both or neither")
    return (out, checkpoint) if out else (new_work_path(spark, name), new_work_path(spark, "checkpoint"))


def stream_ingest_reviews(spark: SparkSession, tables: str, out: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the log into a table holding each review once."""
    out, checkpoint = _folders(spark, "reviews_stream", out, checkpoint)
    query = stream.ingest_reviews(stream.review_stream(spark, _source(tables, "reviews"), files_per_batch),
                                  out, checkpoint)
    query.awaitTermination()
    return spark.read.schema(stream.REVIEWS).parquet(out)


STREAM_INGEST_REVIEWS_SQL = table_jobs.DEDUPE_REVIEWS_SQL


def stream_current_reviews(spark: SparkSession, tables: str, out: str | None = None,
                           checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream log and edit feed together, and publish every review in its current state."""
    out, checkpoint = _folders(spark, "current_reviews_stream", out, checkpoint)
    query = stream.current_reviews(
        stream.review_stream(spark, _source(tables, "reviews"), files_per_batch),
        stream.edit_stream(spark, _source(tables, "review_edits"), files_per_batch), f"{out}/states", checkpoint)
    query.awaitTermination()
    storage.publish(stream.read_current_reviews(spark, f"{out}/states"), f"{out}/reviews")
    return storage.read_latest(spark, f"{out}/reviews")


STREAM_CURRENT_REVIEWS_SQL = table_jobs.APPLY_REVIEW_EDITS_SQL


def stream_sentiment_counts(spark: SparkSession, tables: str, out: str | None = None,
                            checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Running total, positive and negative counts over the streamed log."""
    out, checkpoint = _folders(spark, "sentiment_counts_stream", out, checkpoint)
    query = stream.sentiment_counts(stream.review_stream(spark, _source(tables, "reviews"), files_per_batch),
                                    out, checkpoint)
    query.awaitTermination()
    return stream.read_sentiment_counts(spark, out)


STREAM_SENTIMENT_COUNTS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM (SELECT DISTINCT review_id, sentiment FROM reviews)"""


def stream_windowed_sentiment_counts(spark: SparkSession, tables: str, out: str | None = None,
                                     checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Hourly counts by posting time over the streamed log, late rows included."""
    out, checkpoint = _folders(spark, "windowed_counts_stream", out, checkpoint)
    query = stream.windowed_sentiment_counts(
        stream.review_stream(spark, _source(tables, "reviews"), files_per_batch), out,
        checkpoint)
    query.awaitTermination()
    return stream.read_windowed_counts(spark, out)


STREAM_WINDOWED_SENTIMENT_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(posted_at) / 3600) * 3600) AS window_start,
       count(*) AS total,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM (SELECT DISTINCT review_id, posted_at, sentiment FROM reviews)
GROUP BY 1"""


def stream_top_words(spark: SparkSession, tables: str, out: str | None = None,
                     checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The three-scope top-ten report, kept current as the log streams in."""
    out, checkpoint = _folders(spark, "top_words_stream", out, checkpoint)
    query = stream.top_words(stream.review_stream(spark, _source(tables, "reviews"), files_per_batch),
                             read_table(spark, tables, "stop_words"), out,
                             checkpoint)
    query.awaitTermination()
    return stream.read_top_words(spark, out)


STREAM_TOP_WORDS_SQL = word_jobs.WORD_REPORT_SQL


def stream_saved_search_matches(spark: SparkSession, tables: str, out: str | None = None,
                                checkpoint: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Saved-search matches of the streamed reviews, each once."""
    out, checkpoint = _folders(spark, "search_matches_stream", out, checkpoint)
    query = stream.saved_search_matches(
        stream.review_stream(spark, _source(tables, "reviews"), files_per_batch),
        read_table(spark, tables, "search_terms"), out, checkpoint)
    query.awaitTermination()
    return storage.read_batches(spark, out, "term_id long, review_id long, posted_at timestamp").drop("batch")


STREAM_SAVED_SEARCH_MATCHES_SQL = f"""
WITH v AS (SELECT DISTINCT review_id, posted_at,
                  coalesce(replace(review, '<br /><br />', ' '), '') AS review FROM reviews),
t AS (
  SELECT term_id,
         '(?i)'
         || CASE WHEN regexp_matches(left(term, 1), '^{WORD}$') THEN '{NON_WORD_OR_EDGE_BEFORE}'
                 ELSE '{WORD}' END
         || regexp_replace(term, '([\\\\.^$|?*+()\\[\\]{{}}])', '\\\\\\1', 'g')
         || CASE WHEN regexp_matches(right(term, 1), '^{WORD}$') THEN '{NON_WORD_OR_EDGE_AFTER}'
                 ELSE '{WORD}' END AS pattern
  FROM search_terms WHERE term IS NOT NULL AND term <> '')
SELECT t.term_id, v.review_id, v.posted_at
FROM t JOIN v ON regexp_matches(v.review, t.pattern)"""


def stream_score_reviews(spark: SparkSession, tables: str, model_path: str | None = None,
                         out: str | None = None, checkpoint: str | None = None,
                         files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Score the unscored texts as a stream with a saved model (trained first if none is given)."""
    if model_path is None:
        model_path, _ = sentiment_jobs.train_sentiment_model(read_table(spark, tables, "reviews"), new_work_path(spark, "models"))
    out, checkpoint = _folders(spark, "scores_stream", out, checkpoint)
    query = stream.score_reviews(stream.text_stream(spark, _source(tables, "unscored_reviews"), files_per_batch),
                                 sentiment_jobs.load_model(spark, model_path), out,
                                 checkpoint)
    query.awaitTermination()
    return storage.read_batches(
        spark, out, "review_id long, submitted_at timestamp, prediction double, probability double").drop("batch")
