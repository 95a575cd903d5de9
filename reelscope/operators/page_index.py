"""An index of review lengths that opens any page of a filtered view at once.

Two tables: ``lengths`` counts, for each of the nine sentiment and spoiler
filter pairs, the reviews of every length and those longer than that; ``keys``
holds the length and filter flags of every review, sorted by length. The first
has a few thousand rows per view and tells which lengths a page covers, the
second is read for those lengths only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.functions.text import review_length, spoiler_score, view_text
from reelscope.operators.browse import ORDERS, PER_PAGE, SENTIMENTS, SPOILER_FILTERS, is_label, pages_for, with_texts
from reelscope.operators.numbering import number_top
from reelscope.operators.view import dedupe_reviews


def review_keys(reviews: DataFrame) -> DataFrame:
    """review_id, review_length, sentiment_filter (null for other labels) and spoiler_filter, once per review."""
    text = view_text("review")
    label = F.coalesce(*[F.when(is_label("sentiment", s), F.lit(s)) for s in SENTIMENTS])
    return dedupe_reviews(reviews.select(
        "review_id", review_length(text).alias("review_length"), label.alias("sentiment_filter"),
        F.when(spoiler_score(text) > 0, F.lit("with")).otherwise(F.lit("without")).alias("spoiler_filter")))


def length_index(keys: DataFrame) -> DataFrame:
    """sentiment_filter, spoiler_filter, review_length, n_reviews, n_longer for all filter pairs.

    Reviews are counted once per length and flags; the nine views are sums of
    those counts. The running total goes over the distinct lengths of a view.
    """
    counts = keys.groupBy("sentiment_filter", "spoiler_filter", "review_length").agg(F.count(F.lit(1)).alias("n"))
    for name in ("sentiment_filter", "spoiler_filter"):
        counts = counts.withColumn(name, F.explode(F.array_compact(F.array(F.lit("all"), F.col(name)))))
    longer = Window.partitionBy("sentiment_filter", "spoiler_filter").orderBy(F.col("review_length").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    views = counts.groupBy("sentiment_filter", "spoiler_filter", "review_length").agg(F.sum("n").alias("n_reviews"))
    return views.withColumn("n_longer", F.coalesce(F.sum("n_reviews").over(longer), F.lit(0)))


def open_page(reviews: DataFrame, lengths: DataFrame, keys: DataFrame, page: int, per_page: int = PER_PAGE,
              order: str = "longest", sentiment: str | None = None, spoilers: str | None = None) -> DataFrame:
    """One page of a view without search terms: review_id, review, sentiment, position, total_pages.

    The page's rows are the top few among the reviews of the lengths it covers,
    after those of the first such length that belong to earlier pages. A page
    past the end is empty.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page start at 1")
    if order not in ORDERS or sentiment not in (None, *SENTIMENTS) or spoilers not in (None, *SPOILER_FILTERS):
        raise ValueError("unknown order or filter")
    view = lengths.where((F.col("sentiment_filter") == (sentiment or "all")) & (F.col("spoiler_filter") == (spoilers or "all")))
    total = view.agg(F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n")).first().n
    first = (page - 1) * per_page
    before = F.col("n_longer") if order == "longest" else F.lit(total) - F.col("n_longer") - F.col("n_reviews")
    covered = view.where((before < first + per_page) & (before + F.col("n_reviews") > first)).agg(
        F.min("review_length").alias("low"), F.max("review_length").alias("high"), F.min(before).alias("before")).first()
    inside = F.col("review_length").between(covered.low, covered.high) if covered.low is not None else F.lit(False)
    for name, wanted in (("sentiment_filter", sentiment), ("spoiler_filter", spoilers)):
        inside = inside & (F.col(name) == wanted) if wanted else inside
    length = F.col("review_length").desc() if order == "longest" else F.col("review_length").asc()
    rows = number_top(keys.where(inside).select("review_id", "review_length"), [length, F.col("review_id").asc()],
                      per_page, first - (covered.before or 0) if covered.low is not None else 0)
    placed = rows.select("review_id", (F.col("position") + F.lit(covered.before or 0)).cast("long").alias("position"))
    return with_texts(reviews, placed).select(
        "review_id", "review", "sentiment", "position", pages_for(F.lit(total), per_page).alias("total_pages"))
