"""Word statistics on hand-written reviews, plus sketch accuracy on test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelscope.operators import words
from reelscope.sources.tables import read_table
from tests.conftest import tables_dir
from tests.test_browse import CORPUS

STOPS = ["a", "the", "is", "it", "no", "then", "then", "The", " of", "film"]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(CORPUS, "review_id long, review string, sentiment string")


@pytest.fixture(scope="module")
def stops(spark):
    return spark.createDataFrame([(w,) for w in STOPS], "word string")


def test_top_words_with_ties_by_word(reviews, stops):
    few = stops.where("word <> 'film'")
    got = [(r.rank, r.word, r.n) for r in words.top_words(reviews, few, "all", 4).orderBy("rank").collect()]
    assert got == [(1, "film", 3), (2, "great", 3), (3, "spoiler", 3), (4, "plot", 2)]


def test_word_report_equals_the_three_top_lists(reviews, stops):
    report = words.word_report(reviews, stops, 3).collect()
    for scope in words.SCOPES:
        want = [(r.rank, r.word, r.n) for r in words.top_words(reviews, stops, scope, 3).collect()]
        got = [(r.rank, r.word, r.n) for r in report if r.scope == scope]
        assert sorted(got) == sorted(want)


def test_word_counts_sum_to_token_total(reviews):
    total = words.tokenize_words(reviews).select(F.sum(F.size("words"))).first()[0]
    assert words.word_counts(reviews).select(F.sum("n")).first()[0] == total


def test_exclude_stopwords_keeps_order_and_repeats(reviews, stops):
    got = {r.review_id: r.words for r in words.exclude_stopwords(reviews, stops).collect()}
    assert got[1] == ["great", "great", "cast"]
    assert got[4] == ["spoiler", "spoiler"]
    assert got[8] == []


def test_exclude_stopwords_of_empty_and_stop_word_only_reviews(spark, stops):
    texts = [(1, None), (2, " -- "), (3, "The the IS"), (4, "the plot, the plot"), (5, "plot"), (None, "no plot")]
    reviews = spark.createDataFrame(texts, "review_id long, review string")
    got = {r.review_id: r.words for r in words.exclude_stopwords(reviews.selectExpr("*", "'positive' AS sentiment"), stops).collect()}
    assert got == {1: [], 2: [], 3: [], 4: ["plot", "plot"], 5: ["plot"], None: ["plot"]}


def test_exclude_stopwords_with_a_large_list(spark, reviews, stops):
    longer = stops.select("word").union(spark.range(50_000).selectExpr("concat('filler', id)"))
    small = {r.review_id: r.words for r in words.exclude_stopwords(reviews, stops).collect()}
    big = {r.review_id: r.words for r in words.exclude_stopwords(reviews, longer).collect()}
    assert big == small


def test_frequent_words_ranks_every_word(reviews, stops):
    rows = words.frequent_words(reviews, stops, "negative").orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert rows[0].word == "spoiler" and rows[0].n == 3
    assert "film" not in [r.word for r in rows]


def test_normalize_words(reviews):
    got = {r.piece: r.word for r in words.normalize_words(reviews).collect()}
    assert got["Don't"] == "dont" and got["--"] == "" and got["Dull<br"] == "dullbr"


def test_approx_top_words_within_bounds(spark):
    folder = tables_dir("sf0.01")
    revs, stops = read_table(spark, folder, "reviews"), read_table(spark, folder, "stop_words")
    exact = {r.word: r.n for r in words.frequent_words(revs, stops).collect()}
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    approx = words.approx_top_words(revs, stops).collect()
    assert len({r.word for r in approx}) == len(approx) <= 10
    for r in approx:
        assert abs(r.n_est - exact[r.word]) <= 0.001 * total
        assert exact[r.word] >= c10 - 0.002 * total
    listed = {r.word for r in approx}
    assert all(w in listed for w, n in exact.items() if n > c10 + 0.002 * total)


def test_approx_vocabulary_size_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    revs = read_table(spark, folder, "reviews")
    exact = {}
    for scope in words.SCOPES:
        view = words._scope_view(revs, scope)
        exact[scope] = view.select(F.explode(words.word_tokens("review")).alias("w")).distinct().count()
    for r in words.approx_vocabulary_size(revs).collect():
        assert abs(r.n_words_est - exact[r.scope]) <= 0.05 * exact[r.scope]
