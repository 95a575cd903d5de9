"""Training, evaluation and batch-scoring jobs for the sentiment model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.edits import apply_review_edits
from reelscope.operators.sentiment import (
    SPLIT_SEED,
    TRAIN_SHARE,
    VOCAB_SIZE,
    cross_validate,
    fit_sentiment_model,
    fold_counts,
    labelled_split,
    model_filtered,
    model_summary,
    score,
    term_frequencies,
)
from reelscope.operators.view import dedupe_reviews, review_view
from reelscope.plans import storage
from reelscope.plans.ledger import ReviewLedger, ingest_batches
from reelscope.session import written


def train_sentiment_model(reviews: DataFrame, model_root: str, seed: int = SPLIT_SEED,
                          share: int = TRAIN_SHARE) -> tuple[str, DataFrame]:
    """Fit on the deduplicated reviews, save a new model version, summarize.

    Returns the saved model path and a per-label summary: label, n_docs
    (training rows), n_tokens (terms in them) and vocabulary_size.
    """
    path = save_model(fit_sentiment_model(review_view(reviews), seed, share), model_root)
    return path, model_summary(load_model(reviews.sparkSession, path))


def save_model(model: DataFrame, model_root: str) -> str:
    """Save as a new version beside earlier ones; older versions stay usable."""
    return storage.publish(model, model_root)


def latest_model_path(spark: SparkSession, model_root: str) -> str:
    """The newest model that was saved completely; one left half-saved by a stop is passed over."""
    return storage.latest_path(spark, model_root)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("term string, n_0 long, n_1 long, smoothing double").parquet(path)


def tune_sentiment_model(reviews: DataFrame, model_root: str, smoothings: Sequence[float] = (0.1, 0.5, 1.0, 2.0),
                         folds: int = 5, seed: int = SPLIT_SEED, share: int = TRAIN_SHARE) -> tuple[str, DataFrame]:
    """Choose the smoothing by cross-validation on the training reviews and save the model with it.

    Returns the saved model path and one row per smoothing: smoothing, n_rows,
    n_correct, accuracy and whether it was chosen. The saved model is the sum of
    the folds' counts, so nothing is trained twice.
    """
    view = review_view(reviews)
    counts = written(fold_counts(view, folds, seed, share), "fold_counts")
    results = cross_validate(view, counts, list(smoothings), folds, seed, share)
    best = max(zip(smoothings, results, strict=True), key=lambda s: (s[1][1], -s[0]))[0]
    model = counts.select("term", *[
        F.aggregate(f"n_{c}", F.lit(0).cast("long"), lambda a, x: a + x).alias(f"n_{c}") for c in (0, 1)])
    path = save_model(model.withColumn("smoothing", F.lit(float(best))), model_root)
    table = [(float(s), n, good, good / n if n else None, s == best) for s, (n, good) in zip(smoothings, results, strict=True)]
    return path, reviews.sparkSession.createDataFrame(
        table, "smoothing double, n_rows long, n_correct long, accuracy double, chosen boolean")


class SentimentLedger(ReviewLedger):
    """A sentiment model that grows by batches of reviews instead of being trained anew.

    The model is a table of counts, so the sum of what each batch added equals
    a new training on all reviews so far.
    """

    def refresh(self, reviews: DataFrame, n_batches: int = 1) -> None:
        """Merge every review of the log that isn't counted yet, as ``n_batches`` new batches."""
        first = self.next_batch()
        for number, batch in ingest_batches(self.uncounted(reviews), n_batches):
            self.add(first + number, batch, "model", fit_sentiment_model)

    def model(self) -> DataFrame:
        """The merged model, in the form that scoring and :func:`save_model` take."""
        counts = "term string, n_0 long, n_1 long"
        none = self.spark.createDataFrame([(None, 0, 0)], counts)  # without reviews, the counts of training rows are 0
        return self.read("model", counts).unionByName(none).groupBy("term").agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"))


def completed_labels(model: DataFrame, reviews: DataFrame) -> DataFrame:
    """review_id, sentiment, predicted: the label of each review, predicted where it is missing or odd.

    A label counts as given if it is ``positive`` or ``negative`` but for case and
    white space around it. Only the texts of the others are scored.
    """
    given = F.regexp_replace(F.lower("sentiment"), r"(?U)^\s+|\s+$", "")
    labels = reviews.select("review_id", "review", F.when(given.isin("positive", "negative"), given).alias("sentiment"))
    known = dedupe_reviews(labels.where("sentiment is not null").select("review_id", "sentiment", F.lit(False).alias("predicted")))
    scored = score(model, dedupe_reviews(labels.where("sentiment is null").select("review_id", "review")))
    return known.unionByName(scored.select(
        "review_id", F.when(F.col("prediction") == 1, F.lit("positive")).otherwise(F.lit("negative")).alias("sentiment"),
        F.lit(True).alias("predicted")))


def holdout_predictions(model: DataFrame, view: DataFrame, seed: int = SPLIT_SEED,
                        share: int = TRAIN_SHARE) -> DataFrame:
    """Held-out reviews with a label: review_id, sentiment, review, label, prediction, probability."""
    held = labelled_split(view, seed, share).where(
        (F.col("split") == "test") & F.col("sentiment").isNotNull())
    return score(model, held.select("review_id", "review", "sentiment", "label"))


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """n_test, n_correct, accuracy in one aggregate."""
    agg = predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col("label").cast("double")).alias("n_correct"),
    )
    return agg.select(
        "n_test", "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """label, prediction, n for all four cells, zeros included."""
    agg = predictions.agg(*[
        F.count_if((F.col("label") == lab) & (F.col("prediction") == float(pred))).alias(f"c{lab}{pred}")
        for lab in (0, 1) for pred in (0, 1)
    ])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(lab).cast("int").alias("label"), F.lit(float(pred)).alias("prediction"),
                 F.col(f"c{lab}{pred}").cast("long").alias("n"))
        for lab in (0, 1) for pred in (0, 1)
    ])).alias("c")).select("c.*")


def misclassified(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("prediction") != F.col("label").cast("double")).select(
        "review_id", "sentiment", "label", "prediction", "probability", "review")


def split_class_balance(reviews: DataFrame, seed: int = SPLIT_SEED,
                        share: int = TRAIN_SHARE) -> DataFrame:
    """split, sentiment (as stored), label, n; labels are never shuffled as text."""
    ids = dedupe_reviews(reviews.select("review_id", "sentiment"))
    return labelled_split(ids, seed, share).groupBy("split", "sentiment").agg(
        F.first("label").alias("label"), F.count(F.lit(1)).alias("n"))


def predict_texts(model: DataFrame, texts: DataFrame) -> DataFrame:
    """review_id, prediction, probability for each distinct review_id."""
    scored = score(model, dedupe_reviews(texts.select("review_id", "review")))
    return scored.select("review_id", "prediction", "probability")


def score_and_write(model_path: str, texts: DataFrame, out_root: str) -> str:
    """Score every text once with a saved model and write the scores as a new version of the table at ``out_root``.

    Earlier versions stay. The newest complete one has exactly one row per
    review_id, also after a run that was stopped.
    """
    return storage.publish(predict_texts(load_model(texts.sparkSession, model_path), texts), out_root)


def retrain_after_edits(reviews: DataFrame, edits: DataFrame, model_root: str,
                        seed: int = SPLIT_SEED, share: int = TRAIN_SHARE) -> tuple[str, DataFrame]:
    """Apply the edit feed, then train and save a new model version."""
    current = apply_review_edits(reviews, edits)
    return train_sentiment_model(current, model_root, seed, share)


def vocabulary_counts(reviews: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """term, n over all reviews' model tokens, capped at the ``vocab_size`` most frequent."""
    return term_frequencies(model_filtered(reviews), vocab_size).select("term", "n")
