"""Ingest jobs for export-file lines: full load, incremental load by file,
and the quarantine split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.plans import storage
from reelscope.sources.export_lines import (
    accepted_lines,
    file_ordinals,
    ingest_review_files,
    parse_lines,
    quarantine_bad_lines,
    with_review_ids,
)

REVIEW_FILE_COLUMNS = ["review_id", "file_name", "line_no", "review", "sentiment"]
TABLE_SCHEMA = "review_id long, file_name string, line_no long, review string, sentiment string"
FILES_SCHEMA = "file_name string, file_ordinal long"


def write_reviews_table(lines: DataFrame, out_path: str) -> str:
    """Parse every export line and write the reviews table once."""
    ingest_review_files(lines).write.parquet(out_path)
    return out_path


def write_quarantine(lines: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted lines as reviews and failing lines with their reason."""
    good = accepted_lines(lines)
    ordinals = file_ordinals(parse_lines(lines))
    with_review_ids(good, ordinals).select(*REVIEW_FILE_COLUMNS).write.parquet(accepted_path)
    quarantine_bad_lines(lines).write.parquet(quarantine_path)


class IncrementalFileIngest:
    """Loads export files not yet in the target table, each whole and once.

    A run that finds new files adds one version to ``files`` (file_name,
    file_ordinal) and then one to ``reviews``, both under the target. It counts
    once its reviews carry the success marker that Spark writes last. What a
    stopped run left is ignored, also on object stores that copy piece by
    piece, and the next run loads those files again. Run one loader per
    target at a time.

    review_id = file ordinal << 32 | line_no. Ordinals continue from the
    largest one already loaded, in file-name order, and never change once a
    file is loaded.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")

    def _read(self, part: str, schema: str) -> DataFrame:
        """Table ``part`` over all completed runs."""
        runs = storage.complete_versions(self.spark, f"{self.target}/reviews")
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.target}/{part}/{run}" for run in runs])

    def loaded_files(self) -> DataFrame:
        """file_name and file_ordinal of every loaded file."""
        return self._read("files", FILES_SCHEMA)

    def run(self, lines: DataFrame) -> int:
        """Load every file of ``lines`` missing from the target; return how many."""
        loaded = self.loaded_files()
        start = loaded.agg(F.coalesce(F.max("file_ordinal"), F.lit(0))).first()[0]
        parsed = parse_lines(lines)
        new_files = parsed.select("file_name").distinct().join(loaded, "file_name", "left_anti")
        ordinals = file_ordinals(new_files, start)
        n_new = ordinals.count()
        if n_new:
            version = storage.new_version()
            storage.publish(ordinals, f"{self.target}/files", version=version)
            rows = with_review_ids(parsed, ordinals).select(*REVIEW_FILE_COLUMNS)
            storage.publish(rows, f"{self.target}/reviews", version=version)
        return n_new

    def table(self) -> DataFrame:
        """The reviews of every loaded file."""
        return self._read("reviews", TABLE_SCHEMA)
