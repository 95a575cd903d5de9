"""Structured Streaming jobs over the arriving review log.

Every job reads a stream of files (a folder, or a glob for one file) with a
declared schema, drops redelivered copies with Spark's stateful
``dropDuplicates`` on review_id, and keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off without losing or
repeating rows.

Sinks are exactly-once in one of two ways:

* append outputs go to the file sink, whose commit log ignores replays;
* other results go through ``foreachBatch`` into a folder for each
  micro-batch. One that is replayed after a stop is written again beside its
  first version, and ``storage.read_batches`` reads only the newest complete
  one. Where rows are updated, readers take the latest batch of each key.

Copies of a review can arrive arbitrarily far apart, so the deduplication
state keeps every review_id seen; on large logs run the session with the
RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
local disk of the executors and in checkpoints, not in JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelscope.functions.text import view_text
from reelscope.operators.browse import is_label
from reelscope.operators.edits import REVIEW_COLUMNS, merge_changes, review_changes, visible_reviews
from reelscope.operators.search import term_matches
from reelscope.operators.sentiment import model_weights, score_with
from reelscope.operators.words import TOP_K, rank_within_scope, scoped_tokens, without_stop_words
from reelscope.plans import storage
from reelscope.sources.tables import REVIEW_EDITS, REVIEWS, UNSCORED_REVIEWS


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The review log as a stream of Parquet files, in file order."""
    reader = spark.readStream.schema(REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def edit_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The edit feed as a stream of Parquet files."""
    reader = spark.readStream.schema(REVIEW_EDITS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def text_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unscored review texts as a stream of Parquet files."""
    reader = spark.readStream.schema(UNSCORED_REVIEWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def distinct_reviews(stream: DataFrame) -> DataFrame:
    """Each review_id once across the whole stream (stateful)."""
    return stream.dropDuplicates(["review_id"])


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run_on_batches(stream: DataFrame, result: Callable[[DataFrame], DataFrame], out_path: str, checkpoint: str,
                    available_now: bool) -> StreamingQuery:
    """Write ``result`` of the rows of each micro-batch as a batch of the table at ``out_path``.

    A result may read the rows more than once, but a stream with state must not
    run twice for one batch, so they are kept meanwhile.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            storage.publish_batch(result(batch), out_path, batch_id)
        finally:
            batch.unpersist()

    return _run(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), available_now)


def latest_per_key(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """Per key, the row written by the latest micro-batch; ``schema`` names the columns, also of no rows."""
    rows = storage.read_batches(spark, root, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


# ---------------------------------------------------------------- ingest

def ingest_reviews(stream: DataFrame, out_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append each review once, all seven columns as delivered."""
    writer = (distinct_reviews(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_path))
    return _run(writer, available_now)


# ---------------------------------------------------------------- current state

def current_reviews(reviews: DataFrame, edits: DataFrame, out_root: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the current state of every review while log and edit feed both stream in.

    One state per review_id holds its log row and its deciding edit, whichever
    comes first, so early edits wait for their review and late ones are judged
    by their own time. Each micro-batch writes the states it changed. They are
    maxima, so a replayed batch, or reading several states of one review, does
    no harm. Read the result with :func:`read_current_reviews`.
    """
    states = merge_changes(review_changes(reviews, edits))
    writer = (states.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: storage.publish_batch(df, out_root, bid)))
    return _run(writer, available_now)


def read_current_reviews(spark: SparkSession, out_root: str) -> DataFrame:
    """The reviews that have arrived and aren't deleted, in their latest state, with last_edited_at."""
    empty = spark.createDataFrame([], REVIEWS), spark.createDataFrame([], REVIEW_EDITS)
    rows = storage.read_batches(spark, out_root, review_changes(*empty).schema).drop("batch")
    return visible_reviews(merge_changes(rows)).select(*REVIEW_COLUMNS, "last_edited_at")


# ---------------------------------------------------------------- counts

def sentiment_counts(stream: DataFrame, out_root: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Running total, positive and negative counts of distinct reviews."""
    counts = distinct_reviews(stream).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_label("sentiment", "positive")).alias("positive"),
        F.count_if(is_label("sentiment", "negative")).alias("negative"),
    )
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: storage.publish_batch(df, out_root, bid)))
    return _run(writer, available_now)


def read_sentiment_counts(spark: SparkSession, out_root: str) -> DataFrame:
    batches = storage.complete_batches(spark, out_root)
    return spark.read.parquet(batches[max(batches)]).select("total", "positive", "negative")


def windowed_sentiment_counts(stream: DataFrame, out_root: str, checkpoint: str,
                              window: str = "1 hour", allowed_lateness: str | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Counts per posted_at window, updated whenever a late row arrives.

    The window state grows with the number of windows, not rows. With
    ``allowed_lateness`` a watermark on posted_at lets Spark finalize and
    drop windows older than that (rows later than it are then ignored);
    without it every window stays open, so no late row is ever lost.
    """
    rows = distinct_reviews(stream)
    if allowed_lateness:
        rows = rows.withWatermark("posted_at", allowed_lateness)
    counts = rows.groupBy(F.window("posted_at", window)).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_label("sentiment", "positive")).alias("positive"),
        F.count_if(is_label("sentiment", "negative")).alias("negative"),
    ).select(F.col("window.start").alias("window_start"), "total", "positive", "negative")
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: storage.publish_batch(df, out_root, bid)))
    return _run(writer, available_now)


def read_windowed_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_per_key(spark, out_root, ["window_start"],
                          "window_start timestamp, total long, positive long, negative long")


# ---------------------------------------------------------------- words

def _publish_top_words(updates: DataFrame, stop_words: DataFrame, batch_id: int, report_root: str,
                       k: int) -> None:
    """Merge one batch of updated counts into the published top-k report.

    Counts only grow, so the new top k of a scope lies within the previous
    report plus the words this batch changed: the report is refreshed from
    those few rows, never from the whole count state.
    """
    spark = updates.sparkSession
    candidates = without_stop_words(updates, stop_words).select("scope", "word", "n")
    earlier = {b: path for b, path in storage.complete_batches(spark, report_root).items() if b < batch_id}
    if earlier:
        previous = spark.read.parquet(earlier[max(earlier)])
        candidates = candidates.unionByName(previous.select("scope", "word", "n"))
    best = candidates.groupBy("scope", "word").agg(F.max("n").alias("n"))
    storage.publish_batch(rank_within_scope(best, k), report_root, batch_id)


def top_words(stream: DataFrame, stop_words: DataFrame, report_root: str, checkpoint: str,
              k: int = TOP_K, available_now: bool = True) -> StreamingQuery:
    """Keep the three-scope top-k report current as reviews arrive."""
    view = distinct_reviews(stream).select(
        "review_id", view_text("review").alias("review"), "sentiment")
    scoped = scoped_tokens(view).select(
        "word",
        F.explode(F.array(
            F.lit("all"),
            F.when(F.col("is_positive"), F.lit("positive")),
            F.when(F.col("is_negative"), F.lit("negative")),
        )).alias("scope"),
    ).where(F.col("scope").isNotNull())
    counts = scoped.groupBy("scope", "word").agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: _publish_top_words(df, stop_words, bid, report_root, k)))
    return _run(writer, available_now)


def read_top_words(spark: SparkSession, report_root: str) -> DataFrame:
    """The report published by the latest completed micro-batch."""
    reports = storage.complete_batches(spark, report_root)
    return spark.read.parquet(reports[max(reports)]).select("scope", "rank", "word", "n")


# ---------------------------------------------------------------- search

def saved_search_matches(stream: DataFrame, terms: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append (term_id, review_id, posted_at) for each arriving match, once.

    Null or empty saved searches match nothing here.
    """
    view = distinct_reviews(stream).select(
        "review_id", "posted_at", view_text("review").alias("review"))
    return _run_on_batches(view, lambda batch: term_matches(batch, terms).select("term_id", "review_id", "posted_at"),
                           out_path, checkpoint, available_now)


# ---------------------------------------------------------------- scoring

def score_reviews(stream: DataFrame, model: DataFrame, out_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Score each arriving review_id once with a saved model; each batch writes its own partition."""
    texts = distinct_reviews(stream).select("review_id", "submitted_at", "review")
    weights = model_weights(model)  # once, not in every micro-batch
    return _run_on_batches(
        texts, lambda batch: score_with(weights, batch).select("review_id", "submitted_at", "prediction", "probability"),
        out_path, checkpoint, available_now)
