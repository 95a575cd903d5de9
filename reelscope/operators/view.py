"""The deduplicated, cleaned review view every browse query starts from.

The arrival log may deliver a review more than once; copies share the
review_id and are equal in every column. Deduplication is a shuffle on
review_id, so callers project what they need first: Catalyst prunes the
unused columns out of the aggregate and the shuffle carries only those.
Queries that only count derive their small flags *before* deduplication
(copies are identical, so the flags are too) and never shuffle the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from reelscope.functions.text import view_text


def dedupe_reviews(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per review_id with every column unchanged.

    Copies are combined map-side, so a review redelivered many times is
    collapsed before the shuffle. With text columns Spark sorts by the key to
    do so; with numbers and flags alone it hashes.
    """
    return reviews.dropDuplicates([key])


def review_view(reviews: DataFrame, *extra: str, where: Column | None = None) -> DataFrame:
    """``review_id, review, sentiment`` once per review, text cleaned.

    ``review`` has every ``<br /><br />`` replaced by a space and null
    turned into ''. ``extra`` names further source columns to keep.
    ``where`` is a predicate over the cleaned columns; it is applied
    before deduplication (copies are identical, so the result is the same)
    because Catalyst cannot push it below the deduplicating aggregate, and
    filtering first keeps the shuffle small.
    """
    cols = ["review_id", view_text("review").alias("review"), "sentiment", *extra]
    cleaned = reviews.select(*cols)
    if where is not None:
        cleaned = cleaned.filter(where)
    return dedupe_reviews(cleaned)
