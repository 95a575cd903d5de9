"""The Naive Bayes sentiment model (training texts are made up)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelscope.catalog.sql_fragments import NB_HOLDOUT
from reelscope.operators import sentiment
from reelscope.operators.view import review_view
from reelscope.plans import sentiment_jobs
from reelscope.session import new_work_path
from reelscope.sources.tables import read_table
from tests.conftest import duckdb_rows, tables_dir

TRAIN = [
    (1, "great great fun", "positive"),
    (2, "great cast", "positive"),
    (3, "dull dull plot", "negative"),
    (4, "dull cast", "negative"),
]


@pytest.fixture(scope="module")
def small_model(spark):
    view = spark.createDataFrame(TRAIN, "review_id long, review string, sentiment string")
    # share=100: every row trains
    return sentiment.fit_sentiment_model(view, share=100)


@pytest.mark.parametrize("text, p_positive, prediction", [
    ("great", 4 / 5, 1.0),
    ("dull plot", 1 / 9, 0.0),
    ("not great", 4 / 5, 1.0),
    ("cast", 1 / 2, 0.0),
    ("zzz", 1 / 2, 0.0),
    ("", 1 / 2, 0.0),
    (None, 1 / 2, 0.0),
])
def test_add_one_smoothing_and_ties(spark, small_model, text, p_positive, prediction):
    texts = spark.createDataFrame([(1, text)], "review_id long, review string")
    row = sentiment.score(small_model, texts).first()
    assert row.prediction == prediction
    assert math.isclose(row.probability, p_positive, rel_tol=1e-12)


def test_bayes_table_holds_priors_and_term_weights(small_model):
    rows = {(r.label, r.term): r.log_prob for r in sentiment.bayes_table(small_model).collect()}
    assert math.isclose(rows[(1, None)], math.log(3 / 6))
    assert math.isclose(rows[(1, "great")], math.log((3 + 1) / (5 + 5)))
    assert math.isclose(rows[(0, "great")], math.log((0 + 1) / (5 + 5)))
    assert len(rows) == 2 * (5 + 1)


def test_saved_model_scores_identically(spark, small_model):
    root = new_work_path(spark, "models")
    path = sentiment_jobs.save_model(small_model, root)
    assert sentiment_jobs.latest_model_path(spark, root) == path
    loaded = sentiment_jobs.load_model(spark, path)
    texts = spark.createDataFrame([(i, t) for i, t, _ in TRAIN] + [(9, "great dull")],
                                  "review_id long, review string")
    a = sorted(tuple(r) for r in sentiment.score(small_model, texts).collect())
    b = sorted(tuple(r) for r in sentiment.score(loaded, texts).collect())
    assert a == b


def test_split_depends_only_on_the_id(spark):
    ids = spark.range(5000).withColumnRenamed("id", "review_id")
    one = {r.review_id: r.s for r in ids.coalesce(1).select(
        "review_id", sentiment.split_of("review_id").alias("s")).collect()}
    many = {r.review_id: r.s for r in ids.repartition(13).select(
        "review_id", sentiment.split_of("review_id").alias("s")).collect()}
    assert one == many
    share = sum(1 for s in one.values() if s == "train") / len(one)
    assert 0.67 < share < 0.73


def test_holdout_scores_match_the_closed_form(spark):
    folder = tables_dir("sf0.01")
    reviews = read_table(spark, folder, "reviews")
    view = review_view(reviews)
    model = sentiment.fit_sentiment_model(view)
    got = {r.review_id: r for r in sentiment_jobs.holdout_predictions(model, view).collect()}
    want, _ = duckdb_rows(NB_HOLDOUT + " SELECT review_id, label, s0, s1 FROM scores", folder)
    assert len(got) == len(want) > 0
    for review_id, label, s0, s1 in want:
        row = got[review_id]
        assert row.label == label
        assert row.prediction == (1.0 if s1 > s0 else 0.0)
        p = 1.0 / (1.0 + math.exp(s0 - s1))
        assert math.isclose(row.probability, p, rel_tol=1e-9, abs_tol=1e-12)


def test_term_counts_match_tokens(spark):
    texts = spark.createDataFrame(TRAIN, "review_id long, review string, sentiment string")
    features = sentiment.fit_features(texts)
    got = sorted((r.review_id, r.term, r.tf) for r in sentiment.term_counts(features, texts).collect())
    assert (1, "great", 2) in got and (3, "dull", 2) in got and (4, "cast", 1) in got
    assert len(got) == 8


def test_training_summary_counts(small_model):
    rows = {r.label: r for r in sentiment.model_summary(small_model).collect()}
    assert (rows[1].n_docs, rows[1].n_tokens, rows[1].vocabulary_size) == (2, 5, 5)
    assert (rows[0].n_docs, rows[0].n_tokens) == (2, 5)


def test_vocabulary_has_no_limit(spark):
    """More made-up terms than the ranked vocabulary may hold: all of them count."""
    rows, each = 300, 1000
    assert rows * each > sentiment.VOCAB_SIZE
    view = spark.range(rows).select(
        F.col("id").alias("review_id"),
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(each - 1)), lambda k: F.concat(F.lit("t"), F.col("id") * each + k)), " ").alias("review"),
        F.lit("positive").alias("sentiment"))
    summary = {r.label: r for r in sentiment.model_summary(sentiment.fit_sentiment_model(view, share=100)).collect()}
    assert summary[1].vocabulary_size == summary[1].n_tokens == rows * each


def test_a_half_saved_model_is_passed_over(spark, small_model):
    root = new_work_path(spark, "models")
    path = sentiment_jobs.save_model(small_model, root)
    # A later version whose job stopped before its commit: data files, no marker.
    small_model.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/v=999999999999999-stopped")
    assert sentiment_jobs.latest_model_path(spark, root) == path


def test_bayes_table_matches_the_closed_form(spark):
    from reelscope.catalog.sql_fragments import IS_TRAIN, MODEL_TOKENS, VIEW

    folder = tables_dir("sf0.01")
    model = sentiment.fit_sentiment_model(review_view(read_table(spark, folder, "reviews")))
    got = {(r.label, r.term): r.log_prob for r in sentiment.bayes_table(model).collect()}
    sql = f"""
    WITH v AS ({VIEW}),
    tok AS (SELECT {MODEL_TOKENS} AS t, CASE WHEN sentiment = 'positive' THEN 1 ELSE 0 END AS label,
                   {IS_TRAIN} AS is_train, sentiment FROM v),
    vocab AS (SELECT DISTINCT unnest(t) AS term FROM tok),
    train AS (SELECT * FROM tok WHERE is_train AND sentiment IS NOT NULL),
    occ AS (SELECT label, unnest(t) AS term FROM train),
    tc AS (SELECT label, count(*) AS T FROM occ GROUP BY label),
    ncw AS (SELECT label, term, count(*) AS n FROM occ GROUP BY label, term)
    SELECT c.label, vocab.term,
           ln((coalesce(ncw.n, 0) + 1)::DOUBLE / (tc.T + (SELECT count(*) FROM vocab))) AS lp
    FROM (VALUES (0), (1)) c(label) CROSS JOIN vocab JOIN tc ON tc.label = c.label
    LEFT JOIN ncw ON ncw.label = c.label AND ncw.term = vocab.term
    UNION ALL
    SELECT label, NULL, ln((count(*) + 1)::DOUBLE / ((SELECT count(*) FROM train) + 2)) FROM train GROUP BY label
    """
    want, _ = duckdb_rows(sql, folder)
    assert len(want) == len(got)
    for label, term, lp in want:
        assert math.isclose(got[(label, term)], lp, rel_tol=1e-9, abs_tol=1e-12)


def test_evaluation_laws(spark):
    from reelscope.catalog import model_jobs

    folder = tables_dir("sf0.001")
    acc = model_jobs.holdout_accuracy(spark, folder).first()
    cells = {(r.label, r.prediction): r.n for r in model_jobs.evaluate_sentiment_model(spark, folder).collect()}
    wrong = model_jobs.misclassified_reviews(spark, folder).collect()
    assert len(cells) == 4 and sum(cells.values()) == acc.n_test
    assert cells[(0, 0.0)] + cells[(1, 1.0)] == acc.n_correct
    assert len(wrong) == acc.n_test - acc.n_correct
    assert all(r.prediction != float(r.label) for r in wrong)


def test_saved_model_scores_equal_in_memory_predictions(spark):
    from reelscope.catalog import model_jobs

    folder = tables_dir("sf0.001")
    saved = {r.review_id: r for r in model_jobs.score_unscored_reviews(spark, folder).collect()}
    fresh = {r.review_id: r for r in model_jobs.predict_sentiment(spark, folder).collect()}
    assert saved.keys() == fresh.keys() and len(saved) > 0
    # two separate trainings: feature order among equally frequent terms may
    # differ, so scores agree up to floating-point rounding
    for review_id, row in saved.items():
        assert row.prediction == fresh[review_id].prediction
        assert math.isclose(row.probability, fresh[review_id].probability, rel_tol=1e-12, abs_tol=1e-15)
