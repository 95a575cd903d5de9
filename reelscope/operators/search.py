"""Matching many saved searches against many reviews without a cross join.

If a term occurs in a text between word boundaries, every run of word
characters inside the term is also a complete run of word characters in
the text: a boundary-aligned match cannot cut a run. A term without any
word character needs a word character on both sides, so it is itself a
complete run of other characters. Texts are therefore exploded into their
distinct runs of both kinds and equi-joined with the terms on one run per
term, compared case-folded; each candidate pair is then confirmed with the
exact boundary regex.

A term joins on its longest run, as long words are mostly the rarer ones:
``the end of`` makes candidates of the texts with ``end``, not of all with ``of``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import RUNS, literal_term_regex, search_fold, search_tokens, view_text
from reelscope.operators.browse import is_label
from reelscope.operators.view import dedupe_reviews


def _no_filter(term: str) -> Column:
    return F.col(term).isNull() | (F.col(term) == F.lit(""))


def term_keys(terms: DataFrame) -> DataFrame:
    """term_id, join key (the longest folded word run, else the whole term) and pattern of each non-empty term."""
    longest = F.array_max(F.transform(
        search_tokens("term"), lambda run: F.struct(F.length(run).alias("length"), run.alias("run"))))
    return terms.where(~_no_filter("term")).select(
        "term_id",
        F.coalesce(longest["run"], search_fold("term")).alias("key"),
        literal_term_regex("term").alias("pattern"),
    )


def term_matches(view: DataFrame, terms: DataFrame) -> DataFrame:
    """Every view column plus term_id for each (review, term) match; null or empty terms match nothing.

    Only ids and words take part in the join with the terms. A review's candidate
    terms then come to its text as one list, so each text is read once more,
    and not at all if no term has a word of it.
    """
    runs = F.array_distinct(F.regexp_extract_all(search_fold("review"), F.lit(RUNS), 0))
    words = view.select("review_id", F.explode(runs).alias("key")).join(term_keys(terms), "key")
    asked = words.groupBy("review_id").agg(F.collect_set(F.struct("term_id", "pattern")).alias("asked"))
    matched = F.filter("asked", lambda t: F.regexp_like("review", t["pattern"]))
    return view.join(asked, "review_id").select(*view.columns, F.explode(matched).alias("term")).select(*view.columns, "term.term_id")


def search_hits_by_term(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """term_id, n_matches, positive, negative for every saved search.

    One pass tests each text only against its candidate terms, and
    deduplication happens on the short (term_id, review_id) pairs. Null and
    empty terms match every review, so one count of the view answers them all.
    """
    labels = [is_label("sentiment", label).alias(f"is_{label}") for label in ("positive", "negative")]
    counts = [F.count(F.lit(1)).alias("n_matches"), F.count_if("is_positive").alias("positive"),
              F.count_if("is_negative").alias("negative")]
    texts = reviews.select("review_id", view_text("review").alias("review"), *labels)
    pairs = term_matches(texts, terms).drop("review").dropDuplicates(["term_id", "review_id"])
    per_term = pairs.groupBy("term_id").agg(*counts).withColumn("whole_view", F.lit(False))
    whole_view = dedupe_reviews(reviews.select("review_id", *labels)).agg(*counts).select(
        F.lit(-1).cast("long").alias("term_id"), "*", F.lit(True).alias("whole_view"))
    answers = per_term.unionByName(whole_view).withColumnRenamed("term_id", "answer_id")
    asked = terms.select(
        "term_id", _no_filter("term").alias("whole_view"),
        F.when(_no_filter("term"), F.lit(-1)).otherwise(F.col("term_id")).alias("answer_id"))
    return asked.join(answers, ["whole_view", "answer_id"], "left").select("term_id", *[
        F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_matches", "positive", "negative")
    ])
