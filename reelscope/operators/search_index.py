"""A positional word index that narrows a search down before any text is read.

A posting says where a word starts in one review. Postings carry ``key``, the
word case-folded as in searches, and are stored sorted by it, so a search reads
the lists of its own words. Reviews that hold the words at the distances they
have in the search term are then checked against the exact term, for the
characters between the words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import RUNS, WORD_CHAR, matches_all_terms, search_fold, word_starts
from reelscope.operators.view import review_view

POSTINGS = "key string, word string, review_id long, positions array<int>"


def postings(view: DataFrame) -> DataFrame:
    """key, word, review_id, positions: each word of each text with the places where it starts, from 1.

    Each text is taken apart within its own row, in time that grows with its
    length (times a logarithm, for sorting). Only finished lists become rows, so
    single occurrences are never sorted or grouped across reviews.
    """
    # Words sorted with their places stand in blocks of equal words; each head is where a block begins.
    placed = view.select("review_id", F.sort_array(F.arrays_zip(
        F.transform(F.regexp_extract_all("review", F.lit(WORD_CHAR + "+"), 0), F.lower).alias("word"),
        word_starts("review").alias("start"))).alias("places"))
    headed = placed.select("review_id", "places", F.array_compact(F.transform("places", lambda place, at: F.when(
        ~F.get("places", at - 1)["word"].eqNullSafe(place["word"]), at))).alias("heads"))
    blocks = F.transform("heads", lambda head, n: F.slice(
        "places", head + 1, F.coalesce(F.get("heads", n + 1), F.size("places")) - head))
    lists = headed.select("review_id", F.explode(blocks).alias("block"))
    return lists.select(search_fold(F.col("block")[0]["word"]).alias("key"), F.col("block")[0]["word"].alias("word"),
                        "review_id", F.col("block.start").alias("positions"))


def _word_places(index: DataFrame, term: str) -> list[tuple[str, int]]:
    """The folded words of a term and where in it they start, from 0."""
    cut = F.regexp_extract_all(F.lit(term), F.lit(RUNS), 0)
    runs = index.sparkSession.range(1).select(F.transform(cut, lambda r: F.struct(
        r.alias("run"), search_fold(r).alias("key"), r.rlike("^" + WORD_CHAR).alias("is_word"))).alias("runs")).first().runs
    places, start = [], 0
    for run in runs:
        if run.is_word:
            places.append((run.key, start))
        start += len(run.run)
    return places


def candidates(index: DataFrame, term: str) -> DataFrame | None:
    """review_id of the reviews that hold the term's words at its distances; None if it has no word."""
    places = _word_places(index, term)
    if not places:
        return None
    lists = index.where(F.col("key").isin([key for key, _ in places]))
    if len(places) == 1:
        return lists.select("review_id").distinct()
    shifts = F.array(*[F.struct(F.lit(key).alias("key"), F.lit(at).alias("at"), F.lit(n).alias("n"))
                       for n, (key, at) in enumerate(places)])
    used = lists.select("key", "review_id", "positions", F.explode(shifts).alias("word_at")).where("key = word_at.key")
    starts = used.select("review_id", "word_at.n", F.explode(F.transform("positions", lambda p: p - F.col("word_at.at"))).alias("start"))
    whole = starts.distinct().groupBy("review_id", "start").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") == len(places))
    return whole.select("review_id").distinct()


def search(reviews: DataFrame, index: DataFrame, terms: Sequence[str | None]) -> DataFrame:
    """review_id, review, sentiment of the reviews that match every non-empty term, found through the index.

    Only the texts that the index lets through are searched. A term without any
    word character can't be narrowed down; with such terms alone every text is.
    """
    terms = [t for t in terms if t]
    for term in terms:
        found = candidates(index, term)
        if found is not None:
            reviews = reviews.join(found, "review_id", "left_semi")
    return review_view(reviews, where=matches_all_terms("review", terms))
