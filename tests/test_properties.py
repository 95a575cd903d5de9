"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelscope.catalog import stream_jobs
from reelscope.operators import browse, search, words
from reelscope.sources.tables import SCHEMAS
from reelscope.streaming import jobs as stream
from tests.conftest import assert_same_rows, tables_dir


def load(spark, name, parts):
    df = spark.read.schema(SCHEMAS[name]).parquet(os.path.join(tables_dir("odd"), f"{name}.parquet"))
    return df.coalesce(1) if parts == 1 else df.repartition(parts)


@pytest.mark.parametrize("job", [
    lambda r, s, t: browse.sentiment_counts(r),
    lambda r, s, t: browse.order_by_length(r),
    lambda r, s, t: browse.paginate(r, 3, sentiment="positive"),
    lambda r, s, t: words.word_report(r, s),
    lambda r, s, t: words.exclude_stopwords(r, s),
    lambda r, s, t: search.search_hits_by_term(r, t),
], ids=["counts", "order", "page", "word_report", "exclude", "search_hits"])
def test_same_result_for_one_or_many_partitions(spark, job):
    results = []
    for parts in (1, 13):
        r, s, t = (load(spark, n, parts) for n in ("reviews", "stop_words", "search_terms"))
        results.append(sorted(tuple(row) for row in job(r, s, t).collect()))
    assert results[0] == results[1]


def test_windowed_counts_with_a_generous_watermark(spark):
    folder = tables_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"
    source = stream.review_stream(spark, os.path.join(folder, "reviews.parquet") + "*")
    stream.windowed_sentiment_counts(source, out, ck, allowed_lateness="400 days").awaitTermination()
    assert_same_rows(stream.read_windowed_counts(spark, out),
                     stream_jobs.STREAM_WINDOWED_SENTIMENT_COUNTS_SQL, folder)
