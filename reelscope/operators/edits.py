"""Merging the edit feed (updates and deletes) into the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.view import dedupe_reviews
from reelscope.sources.tables import REVIEWS

REVIEW_COLUMNS = ["review_id", "movie_id", "user_id", "posted_at", "ingested_at",
                  "review", "sentiment"]


def deciding_edits(edits: DataFrame) -> DataFrame:
    """The deciding edit per review: latest edited_at, ties to larger edit_id.

    ``max`` over a struct led by (edited_at, edit_id) picks it in one hash
    aggregate with map-side partial aggregation, so a review with very many
    edits is reduced per partition before the shuffle.
    """
    latest = edits.groupBy("review_id").agg(
        F.max(F.struct("edited_at", "edit_id", "action", "review", "sentiment")).alias("e"))
    return latest.select(
        "review_id",
        F.col("e.edited_at").alias("last_edited_at"),
        F.col("e.action").alias("action"),
        F.col("e.review").alias("edit_review"),
        F.col("e.sentiment").alias("edit_sentiment"),
    )


def apply_review_edits(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """Current state of every review after its deciding edit.

    Deletes drop the review; updates replace text and label (nulls
    included); edits of unknown reviews are ignored. Both sides are keyed
    by review_id, so the join is a sort-merge join on the partitioning the
    deduplication already produced. Rerunning with the same edits gives
    the same table.
    """
    base = dedupe_reviews(reviews.select(*REVIEW_COLUMNS))
    decided = deciding_edits(edits)
    merged = base.join(decided, "review_id", "left")
    updated = F.col("action") == F.lit("update")
    return merged.where(F.coalesce(F.col("action") != F.lit("delete"), F.lit(True))).select(
        "review_id", "movie_id", "user_id", "posted_at", "ingested_at",
        F.when(updated, F.col("edit_review")).otherwise(F.col("review")).alias("review"),
        F.when(updated, F.col("edit_sentiment")).otherwise(F.col("sentiment")).alias("sentiment"),
        "last_edited_at",
    )


def review_changes(reviews: DataFrame | None, edits: DataFrame | None,
                   columns: list[str] = REVIEW_COLUMNS[1:]) -> DataFrame:
    """Rows of the log and of the edit feed in one form: review_id, stored, edit.

    ``stored`` holds ``columns`` of a log row and is null for an edit; ``edit``
    the other way round. Works on streams too.
    """
    parts = []
    if reviews is not None:
        no_edit = "struct<edited_at:timestamp,edit_id:long,action:string,review:string,sentiment:string>"
        parts.append(reviews.select("review_id", F.struct(*columns).alias("stored"), F.lit(None).cast(no_edit).alias("edit")))
    if edits is not None:
        kinds = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in REVIEWS if f.name in columns)
        parts.append(edits.select("review_id", F.lit(None).cast(f"struct<{kinds}>").alias("stored"),
                                  F.struct("edited_at", "edit_id", "action", "review", "sentiment").alias("edit")))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def merge_changes(changes: DataFrame) -> DataFrame:
    """One row per review_id: its log row, if it has arrived, and its deciding edit, if it has one.

    Both are maxima, so changes can be merged in any order, in any number of
    steps and more than once, with the same result.
    """
    return changes.groupBy("review_id").agg(F.max("stored").alias("stored"), F.max("edit").alias("edit"))


def visible_reviews(merged: DataFrame) -> DataFrame:
    """The current reviews among merged changes: arrived and not deleted, with the deciding edit's text and label."""
    edited = F.col("edit.action") == F.lit("update")
    stored = [c for c in merged.schema["stored"].dataType.names if c not in ("review", "sentiment")]
    present = F.col("stored").isNotNull() & F.coalesce(F.col("edit.action") != F.lit("delete"), F.lit(True))
    return merged.where(present).select(
        "review_id", *[f"stored.{c}" for c in stored],
        *[F.when(edited, F.col(f"edit.{c}")).otherwise(F.col(f"stored.{c}")).alias(c) for c in ("review", "sentiment")],
        F.col("edit.edited_at").alias("last_edited_at"),
    )


def unknown_review_edits(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits naming a review_id that is not in the review table.

    The log's ids are made distinct first (copies combine map-side), so a
    review delivered very many times cannot pile up in one join task.
    """
    ids = reviews.select("review_id").distinct()
    return edits.join(ids, "review_id", "left_anti")
