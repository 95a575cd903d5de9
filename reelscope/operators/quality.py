"""Data-quality checks on the review table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.view import dedupe_reviews

LABELS = ("positive", "negative")


def review_problems(reviews: DataFrame) -> DataFrame:
    """review_id, reason for each failed check; a review can fail two.

    ``null_text``: review is null. ``blank_text``: empty or only Unicode
    White_Space. ``bad_label``: sentiment null or not exactly a label.
    The checks run on the raw log and the short result is deduplicated.
    """
    text = F.col("review")
    text_reason = (
        F.when(text.isNull(), F.lit("null_text"))
        .when(text.rlike(r"(?U)\A\s*\z"), F.lit("blank_text"))
    )
    label_reason = F.when(
        ~F.coalesce(F.col("sentiment").isin(*LABELS), F.lit(False)), F.lit("bad_label"))
    reasons = reviews.select(
        "review_id",
        F.explode(F.filter(F.array(text_reason, label_reason), lambda r: r.isNotNull())).alias("reason"),
    )
    return reasons.distinct()


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicated reviews that pass every check (for the clean table)."""
    bad = review_problems(reviews).select("review_id")
    return dedupe_reviews(reviews).join(bad, "review_id", "left_anti")


def null_audit(table: DataFrame) -> DataFrame:
    """column_name, null_cells for every column, plus ``*`` with the sum.

    One aggregate of conditional counts over the whole table, then
    unpivoted; every row counts, copies included.
    """
    cols = table.columns
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    total = reduce(lambda a, b: a + b, [F.col(c) for c in cols]).alias("*")
    with_total = counts.select(*[F.col(c) for c in cols], total)
    return with_total.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("null_cells"))
        for c in [*cols, "*"]
    ])).alias("a")).select("a.*")
