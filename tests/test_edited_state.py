"""Current reviews and word counts that follow both the log and the edit feed, in any order."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import tempfile

import pytest

from reelscope.catalog import table_jobs, word_jobs
from reelscope.operators.edits import apply_review_edits, merge_changes, review_changes, visible_reviews
from reelscope.plans.word_report import EditedWordCountLedger, ingest_batches
from reelscope.session import new_work_path
from reelscope.sources.tables import REVIEW_EDITS, REVIEWS, read_table
from reelscope.streaming import jobs as stream
from tests.conftest import assert_same_rows, normalize_rows, tables_dir
from tests.test_streaming import forget_last_commit


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def made_up_reviews(spark):
    """Invented for the tests: a repeated row, odd labels and null texts."""
    rows = [(k, 1, None, at(1), at(1), text, label) for k, text, label in [
        (1, "good film", "positive"), (1, "good film", "positive"), (2, "bad film", "negative"), (3, None, None),
        (4, "long story", "neutral"), (5, "old words", "positive"), (6, "same", "negative")]]
    return spark.createDataFrame(rows, REVIEWS)


def made_up_edits(spark):
    """Invented for the tests: ties in time, updates after deletes, nulls, a review that never arrives."""
    rows = [(10, 1, "update", at(2), "better film", "positive"), (11, 1, "update", at(3), "best film", "negative"),
            (12, 2, "delete", at(2), None, None), (13, 2, "update", at(2), "back again", "positive"),
            (14, 3, "update", at(4), "now with words", "positive"), (15, 4, "delete", at(5), None, None),
            (16, 4, "update", at(4), "gone anyway", "positive"), (17, 5, "update", at(2), None, None),
            (18, 99, "update", at(2), "nobody", "positive"), (19, 6, "update", at(2), "same", "negative")]
    return spark.createDataFrame(rows, REVIEW_EDITS)


def test_merged_changes_equal_the_edited_table(spark):
    reviews, edits = made_up_reviews(spark), made_up_edits(spark)
    merged = visible_reviews(merge_changes(review_changes(reviews, edits)))
    want = apply_review_edits(reviews, edits)
    assert normalize_rows(merged.select(want.columns).collect()) == normalize_rows(want.collect())


@pytest.mark.parametrize("arrival", [["reviews", "edits"], ["edits", "reviews"], ["edits", "reviews", "reviews", "edits"]])
def test_stream_of_log_and_edits_in_any_order(spark, arrival):
    """Parts of both tables arrive in turn; the stream stops in between and repeats its last batch."""
    folder, work = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {"reviews": read_table(spark, folder, "reviews"), "edits": read_table(spark, folder, "review_edits")}
    for name, table in tables.items():
        table.limit(0).coalesce(1).write.parquet(f"{work}/{name}")
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    for turn, name in enumerate(arrival):
        parts, part = arrival.count(name), arrival[:turn].count(name)
        tables[name].where(f"review_id % {parts} = {part}").write.mode("append").parquet(f"{work}/{name}")
        stream.current_reviews(stream.review_stream(spark, f"{work}/reviews", 1), stream.edit_stream(spark, f"{work}/edits", 1),
                               out, checkpoint).awaitTermination()
        if turn == 0:
            forget_last_commit(checkpoint)
    assert_same_rows(stream.read_current_reviews(spark, out), table_jobs.APPLY_REVIEW_EDITS_SQL, folder)


def counts(ledger):
    return sorted(tuple(r) for r in ledger.totals().collect())


def fresh_counts(spark, reviews, edits, stops):
    """The same from one batch: the reviews as edited, without an edit feed."""
    ledger = EditedWordCountLedger(spark, new_work_path(spark, "fresh"))
    ledger.merge(apply_review_edits(reviews, edits).select(reviews.columns), None, stops)
    return counts(ledger)


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_word_counts_follow_edits_in_any_order(spark, order):
    reviews, edits = made_up_reviews(spark), made_up_edits(spark)
    stops = spark.createDataFrame([("film",), ("now",)], "word string")
    ledger = EditedWordCountLedger(spark, new_work_path(spark, "edited"))
    batches = [(None, edits.where("edit_id % 2 = 0")), (reviews, None), (None, edits.where("edit_id % 2 = 1"))]
    for k in order:
        ledger.merge(*batches[k], stops)
    want = fresh_counts(spark, reviews, edits, stops)
    assert counts(ledger) == want
    assert ("all", "best", 1) in want and not any(word in ("good", "better", "bad", "old", "film") for _, word, _ in want)
    ledger.merge(reviews, edits, stops)  # everything once more
    assert counts(ledger) == want


def test_a_stopped_batch_of_edits_is_done_again(spark):
    """The last batch lost its mark, as if its run had stopped; the next run repeats it."""
    folder = tables_dir("sf0.001")
    reviews, edits, stops = (read_table(spark, folder, t) for t in ("reviews", "review_edits", "stop_words"))
    root = new_work_path(spark, "edited")
    ledger = EditedWordCountLedger(spark, root)
    ledger.merge(reviews, None, stops)
    (_, first), (_, second) = ingest_batches(edits, 2, "edited_at")
    ledger.merge(None, second, stops)
    done = root.removeprefix("file:") + "/done"
    os.rename(f"{done}/batch=1", f"{done}/stopped")
    ledger.merge(None, second, stops)
    ledger.merge(None, first, stops)
    assert_same_rows(ledger.totals(), word_jobs.REFRESH_WORD_COUNTS_AFTER_EDITS_SQL, folder)
