"""Saved-search matching against a per-term brute force, and table versions
(texts and terms are made up)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelscope.functions.text import matches_term
from reelscope.operators import search
from reelscope.plans import storage
from reelscope.session import is_shared, new_work_path

TEXTS = [
    (1, "A great film, not a GREAT cast.", "positive"),
    (2, "f(x) and g(y) were fun; cat|dog too", "negative"),
    (3, "  twist  in the  twist  ending", "positive"),
    (4, "良い 映画 だ and この映画は", "negative"),
    (5, "", None),
    (6, None, "positive"),
    (7, "the end. The End? theend", "neutral"),
    (7, "the end. The End? theend", "neutral"),
    (8, "ΟΔΟΣ'Α", "positive"),
]
TERMS = [(1, "great"), (2, "("), (3, "cat|dog"), (4, "  twist  "), (5, "映画"),
         (6, ""), (7, None), (8, "the end"), (9, "zzz"), (10, "end?"), (11, "a.b"), (12, "οδος"),
         (13, " "), (14, ", "), (15, "|"), (16, ") "), (17, "GREAT film"), (18, " 映画 だ")]


def test_search_hits_match_brute_force(spark):
    reviews = spark.createDataFrame(TEXTS, "review_id long, review string, sentiment string")
    terms = spark.createDataFrame(TERMS, "term_id long, term string")
    got = {r.term_id: (r.n_matches, r.positive, r.negative)
           for r in search.search_hits_by_term(reviews, terms).collect()}
    view = reviews.dropDuplicates(["review_id"]).select(
        "review_id", F.coalesce("review", F.lit("")).alias("review"), "sentiment")
    for term_id, term in TERMS:
        hits = view.where(matches_term("review", term))
        want = (hits.count(), hits.where("sentiment = 'positive'").count(),
                hits.where("sentiment = 'negative'").count())
        assert got[term_id] == want, term
    assert got[6] == got[7] == (8, 4, 2)


def test_only_empty_searches_and_no_reviews(spark):
    reviews = spark.createDataFrame(TEXTS, "review_id long, review string, sentiment string")
    terms = spark.createDataFrame([(-1, "great"), (1, ""), (2, None)], "term_id long, term string")
    got = search.search_hits_by_term(reviews, terms).orderBy("term_id").collect()
    assert [tuple(r) for r in got] == [(-1, 1, 1, 0), (1, 8, 4, 2), (2, 8, 4, 2)]
    none = search.search_hits_by_term(reviews.limit(0), terms).collect()
    assert all((r.n_matches, r.positive, r.negative) == (0, 0, 0) for r in none)


def test_a_search_joins_on_its_longest_word(spark):
    terms = spark.createDataFrame([(1, "of the Ending"), (2, " - "), (3, None)], "term_id long, term string")
    assert {r.term_id: r.key for r in search.term_keys(terms).collect()} == {1: "ending", 2: " - "}


def test_latest_complete_version_wins(spark):
    root = new_work_path(spark, "versions")
    storage.publish(spark.range(3), root)
    second = storage.publish(spark.range(5), root)
    assert storage.latest_path(spark, root) == second
    # An unfinished newer version (no _SUCCESS marker) is ignored by readers.
    os.makedirs(root.replace("file:", "") + "/v=999999999999999-dead", exist_ok=True)
    assert storage.read_latest(spark, root).count() == 5


@pytest.mark.parametrize("master, folder, shared", [
    ("local[8]", "file:/tmp/w", True), ("local", "/tmp/w", True),
    ("yarn", "hdfs://names/w", True), ("spark://host:7077", "s3a://bucket/w", True),
    ("yarn", "file:/tmp/w", False), ("local-cluster[3,1,1024]", "/tmp/w", False),
])
def test_a_local_warehouse_is_no_work_folder_on_a_cluster(master, folder, shared):
    assert is_shared(master, folder) == shared
