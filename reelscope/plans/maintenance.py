"""Table maintenance jobs: deduplicated table, validation split, edit
merges and the static page export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.browse import PER_PAGE, export_view_pages
from reelscope.operators.edits import apply_review_edits, unknown_review_edits
from reelscope.operators.quality import review_problems, valid_reviews
from reelscope.operators.view import dedupe_reviews
from reelscope.plans import storage

# Pages per output folder of the static export. One folder per page would
# mean one directory per six reviews; ranges keep folders few and large.
PAGES_PER_FOLDER = 10_000


def write_deduplicated(reviews: DataFrame, out_path: str) -> str:
    """One row per review_id, written once."""
    dedupe_reviews(reviews).write.parquet(out_path)
    return out_path


def write_validation(reviews: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Valid deduplicated reviews, and (review_id, reason) for the others."""
    valid_reviews(reviews).write.parquet(valid_path)
    review_problems(reviews).write.parquet(quarantine_path)


def publish_current_reviews(reviews: DataFrame, edits: DataFrame, root: str,
                            unknown_path: str | None = None) -> str:
    """Publish the reviews after applying every edit as a new table version.

    Updates are upserted and deletes removed by recomputing the current
    state from the base table and the whole feed, so rerunning with the
    same edits gives an identical version. Edits of unknown reviews are
    written to ``unknown_path`` as a report.
    """
    path = storage.publish(apply_review_edits(reviews, edits), root)
    if unknown_path:
        unknown_review_edits(reviews, edits).write.parquet(unknown_path)
    return path


def write_view_pages(reviews: DataFrame, out_path: str, sentiment=None, spoilers=None,
                     terms=None, order="longest", per_page: int = PER_PAGE,
                     pages_per_folder: int = PAGES_PER_FOLDER) -> str:
    """Write review_id, page, slot of a browse view, partitioned by page range."""
    pages = export_view_pages(reviews, sentiment, spoilers, terms, order, per_page)
    folder = (F.floor((F.col("page") - 1) / F.lit(pages_per_folder)) * pages_per_folder + 1).cast("long")
    (pages.withColumn("first_page", folder).repartition("first_page")
     .sortWithinPartitions("page", "slot")
     .write.partitionBy("first_page").parquet(out_path))
    return out_path
