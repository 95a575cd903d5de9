"""One review delivered thousands of times counts once everywhere
(all texts are made up for the test)."""

from __future__ import annotations

import pytest

from reelscope.operators import browse, edits, search, words

SCHEMA = "review_id long, review string, sentiment string"


@pytest.fixture(scope="module")
def reviews(spark):
    hot = [(1, "The film of the year. Great plot, great cast.", "positive")] * 5000
    rest = [(i, f"Review {i} about a dull plot", "negative" if i % 2 else "positive")
            for i in range(2, 60)]
    return spark.createDataFrame(hot + rest, SCHEMA).repartition(16)


def test_counts_and_pages_see_the_hot_review_once(reviews):
    row = browse.sentiment_counts(reviews).first()
    assert row.total == 59
    page = browse.paginate(reviews, 1, per_page=6)
    ids = [r.review_id for r in page.orderBy("position").collect()]
    assert ids.count(1) == 1 and ids[0] == 1
    assert browse.order_by_length(reviews).count() == 59


def test_words_and_searches_count_the_hot_review_once(spark, reviews):
    stops = spark.createDataFrame([("the",), ("of",)], "word string")
    counts = {r.word: r.n for r in words.frequent_words(reviews, stops, "positive").collect()}
    assert counts["great"] == 2 and counts["film"] == 1
    assert counts["plot"] == 1 + 29
    terms = spark.createDataFrame([(1, "great"), (2, "plot")], "term_id long, term string")
    hits = {r.term_id: r.n_matches for r in search.search_hits_by_term(reviews, terms).collect()}
    assert hits == {1: 1, 2: 59}


def test_edit_report_with_a_hot_review(spark, reviews):
    feed = spark.createDataFrame(
        [(1, 1, "update"), (2, 999, "update")], "edit_id long, review_id long, action string")
    assert [r.edit_id for r in edits.unknown_review_edits(reviews, feed).collect()] == [2]
