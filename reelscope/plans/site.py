"""All that the review site shows, built from raw export lines in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.browse import PER_PAGE, pages_for, sentiment_counts
from reelscope.operators.words import TOP_K
from reelscope.plans import sentiment_jobs, storage, word_report
from reelscope.sources.export_lines import ingest_review_files

SCOPES = {"all": "total", "positive": "positive", "negative": "negative"}


def build_site(lines: DataFrame, stop_words: DataFrame, root: str, per_page: int = PER_PAGE, k: int = TOP_K) -> DataFrame:
    """Write ``reviews``, ``word_report`` and ``model`` under ``root``; return what the front page shows.

    One row per scope, also for one without reviews: scope, n_reviews, pages and
    top_words, most frequent first. Each table is a new version beside earlier
    ones (see :mod:`reelscope.plans.storage`), and the later steps read the
    reviews as written, so lines are parsed once. A repeated line is a review of its own.
    """
    spark = lines.sparkSession
    reviews = spark.read.parquet(storage.publish(ingest_review_files(lines), f"{root}/reviews"))
    word_report.publish_word_report(reviews, stop_words, f"{root}/word_report", k)
    sentiment_jobs.train_sentiment_model(reviews, f"{root}/model")

    report = storage.read_latest(spark, f"{root}/word_report", "rank long, word string, n long, scope string")
    ranked = report.groupBy("scope").agg(F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("top_words"))
    counts = sentiment_counts(reviews).select(F.explode(F.array(*[
        F.struct(F.lit(scope).alias("scope"), F.col(count).alias("n_reviews")) for scope, count in SCOPES.items()])).alias("c"))
    return counts.select("c.*").join(ranked, "scope", "left").select(
        "scope", "n_reviews", pages_for(F.col("n_reviews"), per_page).alias("pages"),
        F.coalesce("top_words", F.array().cast("array<string>")).alias("top_words"))
