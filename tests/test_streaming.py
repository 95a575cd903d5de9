"""Streaming jobs: resume after a stop, replay a batch, converge to batch results."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from reelscope.catalog import stream_jobs, table_jobs, word_jobs
from reelscope.operators import sentiment
from reelscope.operators.view import review_view
from reelscope.plans import storage
from reelscope.sources.tables import read_table
from reelscope.streaming import jobs as stream
from tests.conftest import assert_same_rows, tables_dir

N_CHUNKS = 6


@pytest.fixture(scope="module")
def chunked(spark):
    """The sf0.01 review log cut into files in stored order, plus its folder."""
    folder = tables_dir("sf0.01")
    table = pq.read_table(os.path.join(folder, "reviews.parquet"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    size = -(-table.num_rows // N_CHUNKS)
    paths = []
    for i in range(N_CHUNKS):
        path = os.path.join(work, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return folder, paths


def staged(paths, upto):
    """A source folder holding the first ``upto`` chunk files."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for p in paths[:upto]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    return src


def add_rest(src, paths, start):
    for p in paths[start:]:
        os.link(p, os.path.join(src, os.path.basename(p)))


def forget_last_commit(checkpoint):
    """Make the next start replay the last micro-batch, as after a crash."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run_twice(spark, paths, start_query, replay=True):
    src = staged(paths, 2)
    checkpoint = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/checkpoint"
    start_query(stream.review_stream(spark, src, max_files_per_trigger=1), checkpoint).awaitTermination()
    if replay:
        forget_last_commit(checkpoint)
    add_rest(src, paths, 2)
    start_query(stream.review_stream(spark, src, max_files_per_trigger=1), checkpoint).awaitTermination()


def test_ingest_resumes_without_loss_or_duplicates(spark, chunked):
    folder, paths = chunked
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    run_twice(spark, paths, lambda s, ck: stream.ingest_reviews(s, out, ck))
    assert_same_rows(spark.read.schema(stream.REVIEWS).parquet(out), table_jobs.DEDUPE_REVIEWS_SQL, folder)


def test_sentiment_counts_resume(spark, chunked):
    folder, paths = chunked
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    run_twice(spark, paths, lambda s, ck: stream.sentiment_counts(s, out, ck))
    assert_same_rows(stream.read_sentiment_counts(spark, out),
                     stream_jobs.STREAM_SENTIMENT_COUNTS_SQL, folder)


def test_windowed_counts_take_late_rows(spark, chunked):
    folder, paths = chunked
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    run_twice(spark, paths, lambda s, ck: stream.windowed_sentiment_counts(s, out, ck))
    assert_same_rows(stream.read_windowed_counts(spark, out),
                     stream_jobs.STREAM_WINDOWED_SENTIMENT_COUNTS_SQL, folder)


def test_top_words_report_after_each_batch_converges(spark, chunked):
    folder, paths = chunked
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    stops = read_table(spark, folder, "stop_words")
    run_twice(spark, paths, lambda s, ck: stream.top_words(s, stops, out, ck))
    assert_same_rows(stream.read_top_words(spark, out), word_jobs.WORD_REPORT_SQL, folder)


def test_saved_search_matches_once(spark, chunked):
    folder, paths = chunked
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    terms = read_table(spark, folder, "search_terms")
    run_twice(spark, paths, lambda s, ck: stream.saved_search_matches(s, terms, out, ck))
    got = storage.read_batches(spark, out, "term_id long, review_id long, posted_at timestamp").drop("batch")
    assert_same_rows(got, stream_jobs.STREAM_SAVED_SEARCH_MATCHES_SQL, folder)


def test_stream_scores_equal_batch_scores(spark):
    folder = tables_dir("sf0.01")
    view = review_view(read_table(spark, folder, "reviews"))
    model = sentiment.fit_sentiment_model(view)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    ck = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ck"
    texts = stream.text_stream(spark, os.path.join(folder, "unscored_reviews.parquet") + "*")
    stream.score_reviews(texts, model, out, ck).awaitTermination()
    got = {r.review_id: (r.prediction, r.probability) for r in spark.read.parquet(out).collect()}
    from reelscope.plans.sentiment_jobs import predict_texts

    want = {r.review_id: (r.prediction, r.probability)
            for r in predict_texts(model, read_table(spark, folder, "unscored_reviews")).collect()}
    assert got == want


@pytest.mark.parametrize("job, sql", [
    (stream_jobs.stream_ingest_reviews, stream_jobs.STREAM_INGEST_REVIEWS_SQL),
    (stream_jobs.stream_sentiment_counts, stream_jobs.STREAM_SENTIMENT_COUNTS_SQL),
    (stream_jobs.stream_windowed_sentiment_counts, stream_jobs.STREAM_WINDOWED_SENTIMENT_COUNTS_SQL),
    (stream_jobs.stream_top_words, stream_jobs.STREAM_TOP_WORDS_SQL),
    (stream_jobs.stream_saved_search_matches, stream_jobs.STREAM_SAVED_SEARCH_MATCHES_SQL),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_a_job_called_again_adds_what_arrived_since(spark, chunked, job, sql):
    folder, paths = chunked
    tables, work = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for name in ("search_terms", "stop_words"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    log = os.path.join(tables, "reviews.parquet")
    os.mkdir(log)
    add_rest(log, paths[:3], 0)
    folders = {"out": os.path.join(work, "out"), "checkpoint": os.path.join(work, "checkpoint")}
    job(spark, tables, **folders, files_per_batch=2).collect()
    add_rest(log, paths, 3)
    assert_same_rows(job(spark, tables, **folders, files_per_batch=2), sql, folder)
    with pytest.raises(ValueError):
        job(spark, tables, out=folders["out"])
