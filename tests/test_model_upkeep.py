"""Tuning, merging and explaining the sentiment model, against plain Python and a new training."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover

from reelscope.catalog import model_jobs
from reelscope.operators import sentiment
from reelscope.operators.view import review_view
from reelscope.plans import sentiment_jobs
from reelscope.session import new_work_path
from reelscope.sources.tables import read_table
from tests.conftest import assert_same_rows, tables_dir

SMOOTHINGS = (0.1, 0.5, 1.0, 2.0)


def cross_validated(rows, stops):
    """n_rows and n_correct per smoothing: a model is counted anew for each fold."""
    texts = {r.review_id: (re.findall("[a-z0-9_]+", r.review.lower()), r.sentiment) for r in rows}
    texts = {k: ([w for w in words if w not in stops], label) for k, (words, label) in texts.items()}
    vocabulary = len({w for words, _ in texts.values() for w in words})
    bucket = {k: int(hashlib.md5(f"0:{k}".encode()).hexdigest()[:8], 16) % 100 for k in texts}
    train = [(bucket[k] % 5, words, int(label == "positive")) for k, (words, label) in texts.items()
             if bucket[k] < 70 and label is not None]
    correct = Counter()
    for fold in range(5):
        counts, docs = (Counter(), Counter()), Counter()
        for f, words, label in train:
            if f != fold:
                counts[label].update(words)
                docs[label] += 1
        for a in SMOOTHINGS:
            for f, words, label in train:
                if f == fold:
                    scores = [math.log((docs[c] + a) / (sum(docs.values()) + 2 * a)) + sum(
                        math.log((counts[c][w] + a) / (counts[c].total() + a * vocabulary)) for w in words) for c in (0, 1)]
                    correct[a] += (scores[1] > scores[0]) == label
    return [(len(train), correct[a]) for a in SMOOTHINGS]


def test_tuning_equals_a_model_per_fold(spark):
    folder = tables_dir("odd")
    root = new_work_path(spark, "models")
    got = model_jobs.tune_sentiment_model(spark, folder, model_root=root).collect()
    want = cross_validated(review_view(read_table(spark, folder, "reviews")).collect(),
                           set(StopWordsRemover.loadDefaultStopWords("english")))
    assert [(r.smoothing, r.n_rows, r.n_correct) for r in got] == [(a, *w) for a, w in zip(SMOOTHINGS, want, strict=True)]
    best = max(n for _, n in want)
    assert [r.smoothing for r in got if r.chosen] == [min(r.smoothing for r in got if r.n_correct == best)]
    saved = sentiment_jobs.load_model(spark, sentiment_jobs.latest_model_path(spark, root))
    trained = sentiment.fit_sentiment_model(review_view(read_table(spark, folder, "reviews")))
    assert sorted(map(repr, saved.drop("smoothing").collect())) == sorted(map(repr, trained.collect()))
    chosen = next(r.smoothing for r in got if r.chosen)
    _, priors = sentiment.model_weights(saved)
    docs = [r.n_docs for r in sentiment.model_summary(saved).orderBy("label").collect()]
    assert priors == pytest.approx([math.log((n + chosen) / (sum(docs) + 2 * chosen)) for n in docs])


def test_tuning_without_reviews(spark):
    nothing = read_table(spark, tables_dir("odd"), "reviews").limit(0)
    _, table = sentiment_jobs.tune_sentiment_model(nothing, new_work_path(spark, "models"))
    assert [tuple(r) for r in table.collect()] == [(a, 0, 0, None, a == 0.1) for a in SMOOTHINGS]


def test_merged_model_equals_a_new_training_after_every_batch(spark):
    """Every second review first, then the whole log with the copies of those, then nothing new."""
    folder = tables_dir("sf0.001")
    reviews = read_table(spark, folder, "reviews")
    ledger = sentiment_jobs.SentimentLedger(spark, new_work_path(spark, "model"))
    assert [tuple(r) for r in ledger.model().collect()] == [(None, 0, 0)]
    for batch in (reviews.where("review_id % 2 = 0"), reviews, reviews):
        ledger.refresh(batch, 2)
        trained = sentiment.fit_sentiment_model(review_view(batch))
        assert sorted(map(repr, ledger.model().collect())) == sorted(map(repr, trained.collect()))
    assert ledger.processed_batches() == [0, 1, 2, 3]
    texts = read_table(spark, folder, "unscored_reviews")
    path = sentiment_jobs.save_model(ledger.model(), new_work_path(spark, "models"))
    assert_same_scores(model_jobs.predict_sentiment(spark, folder, path), sentiment_jobs.predict_texts(trained, texts))


def assert_same_scores(got, want):
    got, want = ({r.review_id: (r.prediction, r.probability) for r in df.collect()} for df in (got, want))
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_contributions_add_up_to_the_prediction(spark):
    folder = tables_dir("odd")
    path, _ = sentiment_jobs.train_sentiment_model(read_table(spark, folder, "reviews"), new_work_path(spark, "models"))
    total, priors = Counter(), Counter()
    for r in model_jobs.explain_predictions(spark, folder, path).collect():
        total[r.review_id] += r.contribution
        priors[r.review_id] += r.term is None
    scored = model_jobs.predict_sentiment(spark, folder, path).collect()
    assert set(total) == {r.review_id for r in scored} and set(priors.values()) == {1}
    for r in scored:
        assert r.probability == pytest.approx(1 / (1 + math.exp(-total[r.review_id])), abs=1e-9)
        assert abs(total[r.review_id]) < 1e-9 or r.prediction == (total[r.review_id] > 0)


def test_completed_labels(spark):
    """Labels made up for the test."""
    labels = ["positive", " Negative ", "POSITIVE", "pos", "", None, "\tnegative\r"]
    rows = spark.createDataFrame([(k, "so good", label) for k, label in enumerate([*labels, "pos"])] + [(0, "so good", "positive")],
                                 "review_id long, review string, sentiment string")
    model = spark.createDataFrame([(None, 1, 1), ("good", 0, 9), ("bad", 9, 0)], "term string, n_0 long, n_1 long")
    got = {r.review_id: (r.sentiment, r.predicted) for r in sentiment_jobs.completed_labels(model, rows).collect()}
    assert got == {0: ("positive", False), 1: ("negative", False), 2: ("positive", False), 3: ("positive", True),
                   4: ("positive", True), 5: ("positive", True), 6: ("negative", False), 7: ("positive", True)}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_model_counts_equal_their_sql(spark, table_set):
    folder = tables_dir(table_set)
    assert_same_rows(model_jobs.refresh_model_counts(spark, folder), model_jobs.REFRESH_MODEL_COUNTS_SQL, folder)
