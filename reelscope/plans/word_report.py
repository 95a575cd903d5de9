"""Word report jobs: the published three-scope top-ten table and its
incremental refresh from arriving batches of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import view_text
from reelscope.operators.edits import merge_changes, review_changes, visible_reviews
from reelscope.operators.words import TOP_K, rank_within_scope, scope_count_changes, scope_counts, word_report
from reelscope.plans import storage
from reelscope.plans.ledger import BatchLedger, ReviewLedger, ingest_batches


def publish_word_report(reviews: DataFrame, stop_words: DataFrame, root: str,
                        k: int = TOP_K) -> str:
    """Compute the report and publish it partitioned by scope.

    The new version becomes visible only when complete, replacing the
    previous report atomically for readers of :func:`storage.read_latest`.
    """
    return storage.publish(word_report(reviews, stop_words, k), root, ["scope"])


class WordCountLedger(ReviewLedger):
    """Running per-scope word counts; the totals are the sum of what all batches added."""

    def refresh(self, reviews: DataFrame, stop_words: DataFrame, n_batches: int = 1) -> None:
        """Count every review of the log that isn't counted yet, as ``n_batches`` new batches."""
        first = self.next_batch()
        for number, batch in ingest_batches(self.uncounted(reviews), n_batches):
            self.merge(first + number, batch, stop_words)

    def merge(self, batch_id: int, reviews: DataFrame, stop_words: DataFrame) -> None:
        """Count the reviews of one batch that no earlier batch counted."""
        self.add(batch_id, reviews, "counts", lambda view: scope_counts(view, stop_words))

    def totals(self) -> DataFrame:
        """scope, word, n summed over every completed batch."""
        return total_counts(self)

    def report(self, k: int = TOP_K) -> DataFrame:
        return rank_within_scope(self.totals(), k)


class EditedWordCountLedger(BatchLedger):
    """Per-scope word counts that follow both new reviews and edits.

    Each batch stores the state of the reviews it changed (``states``) and what
    that does to the counts (``counts``): the words of the old state are taken
    away, those of the new one added. States only ever move forward (see
    :func:`merge_changes`), so batches may come in any order, an edit may come
    before its review, and rows that were merged before change nothing.
    """

    STATE = ("review_id long, stored struct<review:string,sentiment:string>, "
             "edit struct<edited_at:timestamp,edit_id:long,action:string,review:string,sentiment:string>")

    def merge(self, reviews: DataFrame | None, edits: DataFrame | None, stop_words: DataFrame) -> None:
        """Merge new rows of the log, of the edit feed or of both, as one batch."""
        earlier, batch = self.processed_batches(), self.next_batch()
        news = merge_changes(review_changes(reviews, edits, ["review", "sentiment"]))
        before = self._states(earlier, news)
        after = merge_changes(before.unionByName(news))
        changed = after.alias("a").join(before.alias("b"), "review_id", "left").where(
            ~(F.col("a.stored").eqNullSafe(F.col("b.stored")) & F.col("a.edit").eqNullSafe(F.col("b.edit"))))
        self.write("states", batch, changed.select("review_id", "a.stored", "a.edit"))
        after = self.read("states", self.STATE, [batch])
        signed = visible_reviews(after).withColumn("sign", F.lit(1)).unionByName(
            visible_reviews(self._states(earlier, after)).withColumn("sign", F.lit(-1)))
        texts = signed.select("sign", "sentiment", view_text("review").alias("review"))
        self.write("counts", batch, scope_count_changes(texts, stop_words))
        self.finish(batch)

    def _states(self, batches: list[int], of: DataFrame) -> DataFrame:
        """The stored states of the reviews in ``of``."""
        rows = self.read("states", self.STATE, batches)
        return merge_changes(rows.join(of.select("review_id"), "review_id", "left_semi"))

    def totals(self) -> DataFrame:
        """scope, word, n of every word that the current reviews hold."""
        return total_counts(self).where("n > 0")


def total_counts(ledger: BatchLedger) -> DataFrame:
    """scope, word, n summed over the completed batches of a ledger."""
    counts = ledger.read("counts", "scope string, word string, n long")
    return counts.groupBy("scope", "word").agg(F.sum("n").cast("long").alias("n"))
