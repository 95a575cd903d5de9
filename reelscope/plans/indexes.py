"""Stored indexes of the review table: pages by length, and words by place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators import page_index, search_index
from reelscope.operators.browse import PER_PAGE
from reelscope.plans import storage
from reelscope.plans.ledger import ReviewLedger, ingest_batches


class PageIndex:
    """The page index under ``root``; each build replaces the one before at once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def build(self, reviews: DataFrame) -> None:
        version = storage.new_version()
        keys = page_index.review_keys(reviews).repartitionByRange("review_length", "review_id").sortWithinPartitions(
            "review_length", "review_id")
        path = storage.publish(keys, f"{self.root}/keys", version=version)
        storage.publish(page_index.length_index(self.spark.read.parquet(path)), f"{self.root}/lengths", version=version)

    def _version(self) -> str:
        return storage.latest_path(self.spark, f"{self.root}/lengths").rsplit("/", 1)[1]

    def lengths(self) -> DataFrame:
        """How many reviews of each length every filtered view holds."""
        return self.spark.read.parquet(f"{self.root}/lengths/{self._version()}")

    def open(self, reviews: DataFrame, page: int, per_page: int = PER_PAGE, order: str = "longest",
             sentiment: str | None = None, spoilers: str | None = None) -> DataFrame:
        """A page of a view without search terms; see :func:`page_index.open_page`."""
        version = self._version()
        lengths, keys = (self.spark.read.parquet(f"{self.root}/{part}/{version}") for part in ("lengths", "keys"))
        return page_index.open_page(reviews, lengths, keys, page, per_page, order, sentiment, spoilers)


class SearchIndex(ReviewLedger):
    """Where each word occurs, growing with the log: every batch adds the lists of its new reviews."""

    def refresh(self, reviews: DataFrame, n_batches: int = 1) -> None:
        """Index every review of the log that isn't indexed yet, as ``n_batches`` new batches."""
        first = self.next_batch()
        for number, batch in ingest_batches(self.uncounted(reviews), n_batches):
            self.add(first + number, batch, "postings", self._sorted_postings)

    @staticmethod
    def _sorted_postings(view: DataFrame) -> DataFrame:
        # A frequent word has a long list: ranges over both columns spread it over many files.
        return search_index.postings(view).repartitionByRange("key", "review_id").sortWithinPartitions("key", "review_id")

    def postings(self) -> DataFrame:
        return self.read("postings", search_index.POSTINGS)

    def search(self, reviews: DataFrame, terms: Sequence[str | None]) -> DataFrame:
        """Indexed reviews that match every term, with the rows of a search over all texts."""
        indexed = reviews.join(self.read("seen", "review_id long"), "review_id", "left_semi")
        return search_index.search(indexed, self.postings(), terms)
