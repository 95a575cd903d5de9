"""Sentiment-model jobs: tokens, vocabulary, split, training, evaluation
and scoring.

Each job takes the session and the tables folder; a ``*_SQL`` constant
after a job restates it for DuckDB where the result is exact (scores and
log-probabilities are floating-point and are checked with a tolerance in
the tests instead).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.catalog.sql_fragments import IS_TRAIN, MODEL_TOKENS, NB_HOLDOUT, VIEW
from reelscope.operators import sentiment
from reelscope.operators.view import dedupe_reviews, review_view
from reelscope.plans import sentiment_jobs
from reelscope.session import new_work_path
from reelscope.sources.tables import read_table


def _reviews(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "reviews")


def regex_tokenize(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's model tokens (lower-case runs of letters, digits, underscore)."""
    return sentiment.model_words(_reviews(spark, tables))


REGEX_TOKENIZE_SQL = f"SELECT review_id, regexp_extract_all(lower(review), '[a-z0-9_]+') AS words FROM ({VIEW})"


def remove_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's model tokens without Spark's English stop words."""
    return sentiment.model_filtered(_reviews(spark, tables))


REMOVE_STOPWORDS_SQL = f"SELECT review_id, {MODEL_TOKENS} AS filtered FROM ({VIEW})"


def fit_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """The model vocabulary with term frequencies, capped at 262,144 terms."""
    return sentiment_jobs.vocabulary_counts(_reviews(spark, tables))


FIT_VOCABULARY_SQL = f"""
SELECT term, count(*) AS n FROM (SELECT unnest({MODEL_TOKENS}) AS term FROM ({VIEW}))
GROUP BY term"""


def count_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Non-zero term counts of every review over the fitted vocabulary."""
    view = review_view(_reviews(spark, tables))
    return sentiment.term_counts(sentiment.fit_features(view), view)


COUNT_VECTORS_SQL = f"""
SELECT review_id, term, count(*) AS tf
FROM (SELECT review_id, unnest({MODEL_TOKENS}) AS term FROM ({VIEW}))
GROUP BY review_id, term"""


def encode_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's stored label and numeric class (positive 1, else 0)."""
    ids = dedupe_reviews(_reviews(spark, tables).select("review_id", "sentiment"))
    return ids.select("review_id", "sentiment", sentiment.encode_label("sentiment").alias("label"))


ENCODE_LABELS_SQL = """
SELECT DISTINCT review_id, sentiment,
       CASE WHEN sentiment = 'positive' THEN 1 ELSE 0 END::INTEGER AS label
FROM reviews"""


def train_test_split(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's id-hash split, train (about 70%) or test."""
    ids = dedupe_reviews(_reviews(spark, tables).select("review_id"))
    return ids.select("review_id", sentiment.split_of("review_id").alias("split"))


TRAIN_TEST_SPLIT_SQL = f"""
SELECT DISTINCT review_id, CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'test' END AS split
FROM reviews"""


def _trained(spark: SparkSession, tables: str, model_path: str | None = None):
    """The model saved at ``model_path``, or else one that is trained and saved now."""
    if model_path is None:
        model_path, _ = sentiment_jobs.train_sentiment_model(_reviews(spark, tables), new_work_path(spark, "models"))
    return sentiment_jobs.load_model(spark, model_path)


def train_naive_bayes(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save the model; return its class priors and term weights."""
    return sentiment.bayes_table(_trained(spark, tables))


def _holdout(spark: SparkSession, tables: str) -> DataFrame:
    return sentiment_jobs.holdout_predictions(_trained(spark, tables), review_view(_reviews(spark, tables)))


def score_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Predictions for the held-out labelled reviews."""
    return _holdout(spark, tables).select("review_id", "label", "prediction", "probability")


def holdout_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Share of held-out predictions equal to the label."""
    return sentiment_jobs.holdout_accuracy(_holdout(spark, tables))


HOLDOUT_ACCURACY_SQL = NB_HOLDOUT + """
SELECT count(*) AS n_test,
       count(*) FILTER (WHERE (s1 > s0)::INTEGER = label) AS n_correct,
       count_if((s1 > s0)::INTEGER = label)::DOUBLE / count(*) AS accuracy
FROM scores"""


def evaluate_sentiment_model(spark: SparkSession, tables: str) -> DataFrame:
    """Confusion matrix of the held-out predictions."""
    return sentiment_jobs.confusion_matrix(_holdout(spark, tables))


EVALUATE_SENTIMENT_MODEL_SQL = NB_HOLDOUT + """,
cells AS (SELECT l.label, p.prediction FROM (VALUES (0), (1)) l(label)
          CROSS JOIN (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) p(prediction))
SELECT cells.label::INTEGER AS label, cells.prediction,
       count(scores.review_id) AS n
FROM cells LEFT JOIN scores
  ON scores.label = cells.label AND (s1 > s0)::INTEGER::DOUBLE = cells.prediction
GROUP BY cells.label, cells.prediction"""


def misclassified_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out reviews the model gets wrong, for error analysis."""
    return sentiment_jobs.misclassified(_holdout(spark, tables))


def split_class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews per split and stored label."""
    return sentiment_jobs.split_class_balance(_reviews(spark, tables))


SPLIT_CLASS_BALANCE_SQL = f"""
SELECT CASE WHEN {IS_TRAIN} THEN 'train' ELSE 'test' END AS split, sentiment,
       CASE WHEN sentiment = 'positive' THEN 1 ELSE 0 END::INTEGER AS label,
       count(*) AS n
FROM (SELECT DISTINCT review_id, sentiment FROM reviews)
GROUP BY 1, 2, 3"""


def predict_sentiment(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Predictions for the unscored review texts, by the saved model at ``model_path`` if given."""
    model = _trained(spark, tables, model_path)
    return sentiment_jobs.predict_texts(model, read_table(spark, tables, "unscored_reviews"))


def train_sentiment_model(spark: SparkSession, tables: str) -> DataFrame:
    """Train, save and summarize the sentiment model per class."""
    return sentiment.model_summary(_trained(spark, tables))


_TRAIN_SUMMARY = f"""
WITH v AS ({{view}}),
tok AS (SELECT review_id, sentiment, {MODEL_TOKENS} AS t,
               CASE WHEN sentiment = 'positive' THEN 1 ELSE 0 END AS label,
               {IS_TRAIN} AS is_train FROM v),
vsize AS (SELECT count(DISTINCT term) AS V FROM (SELECT unnest(t) AS term FROM tok)),
train AS (SELECT * FROM tok WHERE is_train AND sentiment IS NOT NULL)
SELECT c.label::INTEGER AS label, count(train.review_id) AS n_docs,
       coalesce(sum(len(train.t)), 0)::BIGINT AS n_tokens,
       (SELECT V FROM vsize)::BIGINT AS vocabulary_size
FROM (VALUES (0), (1)) c(label) LEFT JOIN train ON train.label = c.label
GROUP BY c.label"""

TRAIN_SENTIMENT_MODEL_SQL = _TRAIN_SUMMARY.replace("{view}", VIEW)


def tune_sentiment_model(spark: SparkSession, tables: str, smoothings: Sequence[float] = (0.1, 0.5, 1.0, 2.0),
                         model_root: str | None = None) -> DataFrame:
    """Choose the model's smoothing by cross-validation and save the best model under ``model_root``."""
    _, table = sentiment_jobs.tune_sentiment_model(
        _reviews(spark, tables), model_root or new_work_path(spark, "models"), smoothings)
    return table


def refresh_model_counts(spark: SparkSession, tables: str, n_batches: int = 4,
                         ledger_root: str | None = None) -> DataFrame:
    """Merge the reviews that aren't counted yet into the stored model; its counts by label and term.

    With a stable ``ledger_root`` each call adds what has arrived since the last one.
    """
    ledger = sentiment_jobs.SentimentLedger(spark, ledger_root or new_work_path(spark, "model_counts"))
    ledger.refresh(_reviews(spark, tables), n_batches)
    return ledger.model().select("term", F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(f"n_{c}").alias("n")) for c in (0, 1)])).alias("c")).select("c.label", "term", "c.n")


REFRESH_MODEL_COUNTS_SQL = f"""
WITH tok AS (SELECT sentiment = 'positive' AS is_positive, {IS_TRAIN} AND sentiment IS NOT NULL AS trains, {MODEL_TOKENS} AS t
             FROM ({VIEW})),
terms AS (SELECT is_positive, trains, unnest(t) AS term FROM tok
          UNION ALL SELECT is_positive, trains, NULL FROM tok UNION ALL SELECT false, false, NULL)
SELECT l.label::INTEGER AS label, term, count(*) FILTER (WHERE trains AND is_positive = (l.label = 1)) AS n
FROM terms CROSS JOIN (VALUES (0), (1)) l(label) GROUP BY l.label, term"""


def explain_predictions(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """What each word of the unscored texts adds to the prediction, by the saved model at ``model_path`` if given."""
    texts = dedupe_reviews(read_table(spark, tables, "unscored_reviews").select("review_id", "review"))
    return sentiment.explain(_trained(spark, tables, model_path), texts)


def complete_labels(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Write every review's label, predicted where the stored one is missing or odd."""
    out = new_work_path(spark, "completed_labels")
    sentiment_jobs.completed_labels(_trained(spark, tables, model_path), _reviews(spark, tables)).write.parquet(out)
    return spark.read.parquet(out)


def score_unscored_reviews(spark: SparkSession, tables: str, model_path: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Score the unscored texts with a saved model (trained first if none is given) and write the scores."""
    if model_path is None:
        model_path, _ = sentiment_jobs.train_sentiment_model(_reviews(spark, tables), new_work_path(spark, "models"))
    scores = sentiment_jobs.score_and_write(
        model_path, read_table(spark, tables, "unscored_reviews"), out or new_work_path(spark, "scores"))
    return spark.read.parquet(scores).select("review_id", "prediction", "probability")


def retrain_after_edits(spark: SparkSession, tables: str, model_root: str | None = None) -> DataFrame:
    """Apply the edit feed, retrain, and save the model as a new version under ``model_root``."""
    _, summary = sentiment_jobs.retrain_after_edits(
        _reviews(spark, tables), read_table(spark, tables, "review_edits"),
        model_root or new_work_path(spark, "models"))
    return summary


# The current reviews after the edit feed, as a view of cleaned text.
_CURRENT_VIEW = """
SELECT review_id, coalesce(replace(review, '<br /><br />', ' '), '') AS review, sentiment
FROM (
  SELECT r.review_id,
         CASE WHEN e.action = 'update' THEN e.review ELSE r.review END AS review,
         CASE WHEN e.action = 'update' THEN e.sentiment ELSE r.sentiment END AS sentiment,
         e.action
  FROM (SELECT DISTINCT * FROM reviews) r
  LEFT JOIN (SELECT * FROM review_edits
             QUALIFY row_number() OVER (PARTITION BY review_id
                                        ORDER BY edited_at DESC, edit_id DESC) = 1) e
    USING (review_id))
WHERE action IS NULL OR action <> 'delete'"""

RETRAIN_AFTER_EDITS_SQL = _TRAIN_SUMMARY.replace("{view}", _CURRENT_VIEW)
