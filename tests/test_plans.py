"""Write jobs: rerun safety of the word-count ledger, edit publishing and scoring."""

from __future__ import annotations

from reelscope.operators import edits, words
from reelscope.plans import maintenance, sentiment_jobs, storage, word_report
from reelscope.session import new_work_path
from reelscope.sources.tables import read_table
from tests.conftest import tables_dir


def test_word_count_ledger_rerun_changes_nothing(spark):
    folder = tables_dir("sf0.001")
    reviews, stops = read_table(spark, folder, "reviews"), read_table(spark, folder, "stop_words")
    ledger = word_report.WordCountLedger(spark, new_work_path(spark, "ledger"))
    batches = word_report.ingest_batches(reviews, 3)
    for batch_id, batch in batches:
        ledger.merge(batch_id, batch, stops)
    once = sorted(tuple(r) for r in ledger.totals().collect())
    # a stop after batch 1 and a rerun of batches 1 and 2
    for batch_id, batch in batches[1:]:
        ledger.merge(batch_id, batch, stops)
    assert sorted(tuple(r) for r in ledger.totals().collect()) == once
    assert ledger.processed_batches() == [0, 1, 2]
    direct = words.scope_counts(words.review_view(reviews), stops)
    assert sorted(tuple(r) for r in direct.collect()) == once


def test_word_counts_follow_a_growing_log(spark):
    """Made-up log: half of it, then all of it with late rows and copies, then the same again."""
    folder = tables_dir("sf0.001")
    reviews, stops = read_table(spark, folder, "reviews"), read_table(spark, folder, "stop_words")
    ledger = word_report.WordCountLedger(spark, new_work_path(spark, "ledger"))
    ledger.refresh(reviews.limit(0), stops, 2)
    assert ledger.totals().count() == 0
    # Every second id, so that the rest is logged before and after what is counted.
    ledger.refresh(reviews.where("review_id % 2 = 0"), stops, 2)
    ledger.refresh(reviews, stops, 2)
    want = sorted(tuple(r) for r in words.scope_counts(words.review_view(reviews), stops).collect())
    assert sorted(tuple(r) for r in ledger.totals().collect()) == want
    batches = ledger.processed_batches()
    ledger.refresh(reviews, stops, 2)
    assert ledger.processed_batches() == batches
    assert sorted(tuple(r) for r in ledger.totals().collect()) == want


def test_publishing_edits_twice_gives_identical_versions(spark):
    folder = tables_dir("sf0.001")
    reviews, feed = read_table(spark, folder, "reviews"), read_table(spark, folder, "review_edits")
    root = new_work_path(spark, "current")
    first = maintenance.publish_current_reviews(reviews, feed, root)
    second = maintenance.publish_current_reviews(reviews, feed, root)
    a = sorted(tuple(r) for r in spark.read.parquet(first).collect())
    b = sorted(tuple(r) for r in spark.read.parquet(second).collect())
    assert a == b and storage.latest_path(spark, root) == second
    assert len(a) == edits.apply_review_edits(reviews, feed).count()


def test_scores_rerun_keeps_one_row_per_review(spark):
    folder = tables_dir("sf0.001")
    root = new_work_path(spark, "models")
    path, _ = sentiment_jobs.train_sentiment_model(read_table(spark, folder, "reviews"), root)
    texts = read_table(spark, folder, "unscored_reviews")
    out = new_work_path(spark, "scores")
    first = sentiment_jobs.score_and_write(path, texts, out)
    second = sentiment_jobs.score_and_write(path, texts, out)
    assert first != second and storage.exists(spark, first)
    rows = storage.read_latest(spark, out).collect()
    assert len(rows) == len({r.review_id for r in rows}) == texts.select("review_id").distinct().count()
