"""Word statistics: normalized tokens, stop-word removal, counts, rankings
and the three-scope top-ten report.

Tokens are produced by JVM string functions and exploded in the same
stage. Counts use partial (map-side) aggregation, so a hot word such as
``movie`` is combined per partition before it is shuffled. Stop words are
removed from the counts, where every word is one row; Spark moves that join
below the count by itself when the list is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.text import normalize_word, view_text, word_pieces, word_tokens
from reelscope.operators.browse import browse_predicate, is_label
from reelscope.operators.numbering import number_rows
from reelscope.operators.view import dedupe_reviews, review_view

SCOPES = ("all", "positive", "negative")
TOP_K = 10


def tokenize_words(reviews: DataFrame) -> DataFrame:
    """review_id and its normalized words in text order."""
    return review_view(reviews).select("review_id", word_tokens("review").alias("words"))


def normalize_words(reviews: DataFrame) -> DataFrame:
    """Each distinct whitespace-separated piece and its normalized word.

    Redelivered copies add no new pieces, so the log is not deduplicated
    first: pieces are exploded where the rows are read and only distinct
    pieces are shuffled (combined map-side).
    """
    pieces = reviews.select(F.explode(word_pieces(view_text("review"))).alias("piece"))
    return pieces.distinct().select("piece", normalize_word("piece").alias("word"))


def stop_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop-list entries, compared exactly (no trimming or folding)."""
    return stop_words.select("word").where(F.col("word").isNotNull()).distinct()


def exclude_stopwords(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """review_id and its normalized words with stop-list entries removed.

    Each review's words are looked up in the stop list by a join, which tells
    where its stop words stand. The words themselves stay together as one text, so
    that grouping by review moves a text and some numbers and not every word. The
    view is already spread by review_id, so with a list small enough to broadcast,
    nothing moves again.
    """
    whole = tokenize_words(reviews).select("review_id", "words", F.array_join("words", " ").alias("text"))
    # Every review keeps at least one row (posexplode_outer); its first carries the text.
    tokens = whole.select("review_id", "text", F.posexplode_outer("words").alias("pos", "word"))
    is_first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    looked_up = tokens.select("review_id", "pos", "word", F.when(is_first, F.col("text")).alias("text")).join(
        stop_set(stop_words).withColumn("_stop", F.lit(True)), "word", "left")
    found = looked_up.where(F.col("text").isNotNull() | F.col("_stop")).groupBy("review_id").agg(
        F.max("text").alias("text"), F.collect_list(F.when(F.col("_stop"), F.col("pos"))).alias("stops"))
    cut = found.select("review_id", "stops", F.filter(F.split("text", " "), lambda w: w != "").alias("words"))
    kept = F.array_except(F.transform("words", lambda _, at: at), "stops")
    return cut.select("review_id", F.transform(kept, lambda at: F.get("words", at)).alias("words"))


def without_stop_words(words: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Rows whose ``word`` isn't on the stop list."""
    return words.join(stop_set(stop_words), "word", "left_anti")


def scoped_tokens(view: DataFrame) -> DataFrame:
    """One row per token occurrence: word, is_positive, is_negative."""
    return view.select(
        F.explode(word_tokens("review")).alias("word"),
        is_label("sentiment", "positive").alias("is_positive"),
        is_label("sentiment", "negative").alias("is_negative"),
    )


def view_word_counts(view: DataFrame) -> DataFrame:
    """word and n, its occurrences over the reviews of a view."""
    tokens = view.select(F.explode(word_tokens("review")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts(reviews: DataFrame) -> DataFrame:
    """word and n, its occurrences over all reviews; stop words kept."""
    return view_word_counts(review_view(reviews))


def scope_counts(view: DataFrame, stop_words: DataFrame) -> DataFrame:
    """scope, word, n for the three scopes from one scan and one shuffle.

    Each word is counted once per scope in a single aggregate (conditional
    counts), then unpivoted; words absent from a scope get no row there.
    """
    counted = scoped_tokens(view).groupBy("word").agg(
        F.count(F.lit(1)).alias("all"),
        F.count_if("is_positive").alias("positive"),
        F.count_if("is_negative").alias("negative"),
    )
    stacked = without_stop_words(counted, stop_words).select(
        "word",
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("scope"), F.col(s).alias("n")) for s in SCOPES
        ])).alias("c"),
    ).select("c.scope", "word", "c.n")
    return stacked.where(F.col("n") > 0)


def scope_count_changes(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """scope, word, n: how counts change when texts come (``sign`` 1) and go (``sign`` -1).

    Words whose count stays the same have no row, so an edit that changes one
    word of a long review gives a few rows.
    """
    scopes = F.array_compact(F.array(F.lit("all"), *[F.when(is_label("sentiment", s), F.lit(s)) for s in SCOPES[1:]]))
    scoped = texts.select("sign", "review", F.explode(scopes).alias("scope"))
    tokens = scoped.select("sign", "scope", F.explode(word_tokens("review")).alias("word"))
    changes = tokens.groupBy("scope", "word").agg(F.sum("sign").alias("n")).where("n != 0")
    return without_stop_words(changes, stop_words).select("scope", "word", "n")


def _scope_view(reviews: DataFrame, scope: str) -> DataFrame:
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}")
    if scope == "all":
        return review_view(reviews)
    return review_view(reviews, where=is_label("sentiment", scope))


def frequent_words(reviews: DataFrame, stop_words: DataFrame, scope: str = "all") -> DataFrame:
    """All non-stop word counts in a scope with rank (n desc, word asc).

    The rank is a global numbering of the distinct words, computed without
    a single-partition window.
    """
    counts = without_stop_words(view_word_counts(_scope_view(reviews, scope)), stop_words)
    return number_rows(counts, [F.col("n").desc(), F.col("word").asc()], "rank").select(
        "word", "n", "rank")


def _top_k(counts: DataFrame, k: int) -> DataFrame:
    """The k highest counts with rank 1..k; a top-k, not a full sort."""
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "word", "n")


def top_words(reviews: DataFrame, stop_words: DataFrame, scope: str = "all",
              k: int = TOP_K) -> DataFrame:
    """rank, word, n of the k most frequent non-stop words in a scope."""
    return _top_k(without_stop_words(view_word_counts(_scope_view(reviews, scope)), stop_words), k)


def top_words_for_view(reviews: DataFrame, stop_words: DataFrame, sentiment: str | None = None,
                       spoilers: str | None = "with",
                       terms: Sequence[str | None] | None = ("plot",),
                       k: int = TOP_K) -> DataFrame:
    """The k most frequent non-stop words among the reviews of a browse view."""
    view = review_view(
        reviews, where=browse_predicate("review", "sentiment", sentiment, spoilers, list(terms or [])))
    return _top_k(without_stop_words(view_word_counts(view), stop_words), k)


def rank_within_scope(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """scope, rank, word, n: the k highest counts per scope.

    ``row_number() <= k`` over a window partitioned by scope is planned as
    a ``WindowGroupLimit``: each partition keeps its own k best per scope
    before the shuffle, so only ``3 * k`` rows per partition move.
    """
    w = Window.partitionBy("scope").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= k).select("scope", "rank", "word", "n")


def word_report(reviews: DataFrame, stop_words: DataFrame, k: int = TOP_K) -> DataFrame:
    """The three-scope top-k report (scope, rank, word, n) from one scan."""
    return rank_within_scope(scope_counts(review_view(reviews), stop_words), k)


def movie_report(reviews: DataFrame, stop_words: DataFrame, k: int = TOP_K) -> DataFrame:
    """movie_id, total, positive, negative and top_words, its k most frequent non-stop words.

    Words are counted per movie and word, so a movie with a large part of all
    reviews is spread by its words. Each task keeps only its k best words of a
    movie before a movie's candidates meet.
    """
    flags = dedupe_reviews(reviews.select("review_id", "movie_id", *[
        is_label("sentiment", s).alias(s) for s in SCOPES[1:]]))
    totals = flags.groupBy("movie_id").agg(F.count(F.lit(1)).alias("total"), *[F.count_if(s).alias(s) for s in SCOPES[1:]])
    tokens = review_view(reviews, "movie_id").select("movie_id", F.explode(word_tokens("review")).alias("word"))
    counts = without_stop_words(tokens.groupBy("movie_id", "word").agg(F.count(F.lit(1)).alias("n")), stop_words)
    best = Window.partitionBy("movie_id").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    words = ranked.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("words"))
    return totals.join(words, "movie_id", "left").select(
        *totals.columns, F.coalesce(F.transform("words", lambda w: w["word"]), F.array().cast("array<string>")).alias("top_words"))


def approx_top_words(reviews: DataFrame, stop_words: DataFrame, k: int = TOP_K,
                     max_items_tracked: int = 10_000) -> DataFrame:
    """Approximate top-k non-stop words in one pass with a frequent-items sketch.

    ``approx_top_k`` keeps a mergeable sketch of ``max_items_tracked``
    counters per partition, so memory is fixed however many distinct words
    there are; the count error is bounded by a small fraction of the token
    total (about 3.5 / max_items_tracked of it).
    """
    tokens = review_view(reviews).select(F.explode(word_tokens("review")).alias("word"))
    sketch = without_stop_words(tokens, stop_words).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("n_est"))


def approx_vocabulary_size(reviews: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct normalized words per scope (HLL sketches).

    One global aggregate holds three compact DataSketches HLL sketches (one
    per scope; words outside a scope are null and skipped), so each
    partition ships three small binary sketches and no token is shuffled.
    ``lg_k`` = 14 gives a relative standard error of about 0.8%.
    """
    # Copies add no new words, so the raw log feeds the sketches directly.
    tokens = reviews.select(
        F.explode(word_tokens(view_text("review"))).alias("word"),
        is_label("sentiment", "positive").alias("is_positive"),
        is_label("sentiment", "negative").alias("is_negative"),
    )
    est = tokens.agg(
        F.hll_sketch_agg("word", lg_k).alias("all"),
        F.hll_sketch_agg(F.when(F.col("is_positive"), F.col("word")), lg_k).alias("positive"),
        F.hll_sketch_agg(F.when(F.col("is_negative"), F.col("word")), lg_k).alias("negative"),
    )
    return est.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("scope"),
                 F.coalesce(F.hll_sketch_estimate(F.col(s)), F.lit(0)).cast("double").alias("n_words_est"))
        for s in SCOPES
    ])).alias("e")).select("e.*")
