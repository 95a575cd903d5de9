"""Stored results that grow batch by batch and count every review once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.view import review_view
from reelscope.plans import storage


class BatchLedger:
    """Results of batches under ``root``, one folder ``<part>/batch=<b>`` each.

    ``done/batch=<b>`` is written last; without it a batch doesn't count. The next
    run writes it anew, beside what a stopped run left of it. Run one writer
    per root at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def processed_batches(self) -> list[int]:
        """Batches that were written completely."""
        return sorted(storage.complete_batches(self.spark, f"{self.root}/done"))

    def next_batch(self) -> int:
        return max(self.processed_batches(), default=-1) + 1

    def read(self, part: str, schema: str, batches: list[int] | None = None) -> DataFrame:
        """The rows of ``part`` from the given batches, or from all completed ones."""
        batches = self.processed_batches() if batches is None else batches
        if not batches:
            return self.spark.createDataFrame([], schema)
        written = storage.complete_batches(self.spark, f"{self.root}/{part}")
        return self.spark.read.schema(schema).parquet(*[written[b] for b in batches])

    def write(self, part: str, batch_id: int, rows: DataFrame) -> None:
        storage.publish_batch(rows, f"{self.root}/{part}", batch_id)

    def finish(self, batch_id: int) -> None:
        """Make the batch count."""
        self.write("done", batch_id, self.spark.range(1))


class ReviewLedger(BatchLedger):
    """A ledger whose batches are new rows of the arrival log.

    ``seen`` holds the review_ids that each batch was the first to count, so a
    batch that is run again gives the same result, and a copy that arrives
    later adds nothing. Only ids are compared with earlier batches; a review's
    text is read where its batch is counted and not stored.
    """

    def add(self, batch_id: int, reviews: DataFrame, part: str,
            results: Callable[[DataFrame], DataFrame]) -> None:
        """Write ``results(view)`` for the reviews of this batch that no earlier batch has."""
        ids = reviews.select("review_id").distinct()
        earlier = [b for b in self.processed_batches() if b < batch_id]
        if earlier:
            # The stored ids keep growing; only those that this batch repeats go on.
            seen = self.read("seen", "review_id long", earlier).join(ids, "review_id", "left_semi")
            ids = ids.join(seen, "review_id", "left_anti")
        self.write("seen", batch_id, ids)
        new = self.read("seen", "review_id long", [batch_id])
        self.write(part, batch_id, results(review_view(reviews).join(new, "review_id", "left_semi")))
        self.finish(batch_id)

    def uncounted(self, reviews: DataFrame) -> DataFrame:
        """Rows of the log whose review isn't counted yet, whenever they were logged."""
        if not self.processed_batches():
            return reviews
        return reviews.join(self.read("seen", "review_id long"), "review_id", "left_anti").select(reviews.columns)


def ingest_batches(rows: DataFrame, n_batches: int, column: str = "ingested_at") -> list[tuple[int, DataFrame]]:
    """``n_batches`` numbered, consecutive ranges of ``column``; none for an empty table.

    Range bounds come from one min/max aggregate; each batch is a filter
    on the table, so no batch is ever collected. Rows without a time are in the first.
    """
    lo, hi = rows.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return [] if rows.isEmpty() else [(0, rows)]
    bounds = [lo + (hi - lo) / n_batches * b for b in range(n_batches)]
    out = []
    for b, start in enumerate(bounds):
        inside = F.col(column) >= F.lit(start) if b else F.lit(True)
        if b + 1 < n_batches:
            inside = inside & (F.col(column) < F.lit(bounds[b + 1]))
        out.append((b, rows.where(inside if b else F.coalesce(inside, F.lit(True)))))
    return out
