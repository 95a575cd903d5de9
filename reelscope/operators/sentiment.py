"""Bag-of-words multinomial Naive Bayes sentiment model.

Texts are cleaned and tokenized by MLlib stages. The model itself is a table of
counts with one row per term of *all* reviews: how often the term occurs in the
training reviews of either class. It has no limit on its vocabulary, is built in
one aggregation and never gathered on the driver. Scoring joins the terms of the
texts with it; review texts take no part in that join.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    RegexTokenizer,
    SQLTransformer,
    StopWordsRemover,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import DOUBLE_BREAK
from reelscope.operators.view import review_view

# Limit of the ranked vocabulary and of count vectors; the classifier has none.
VOCAB_SIZE = 262_144
SPLIT_SEED = 0
TRAIN_SHARE = 70

_CLEAN_SQL = (
    "SELECT *, coalesce(replace(review, '" + DOUBLE_BREAK + "', ' '), '') AS text FROM __THIS__"
)


def text_cleaner() -> SQLTransformer:
    return SQLTransformer(statement=_CLEAN_SQL)


def tokenizer() -> RegexTokenizer:
    return RegexTokenizer(inputCol="text", outputCol="words", pattern="\\W", toLowercase=True)


def stop_word_remover() -> StopWordsRemover:
    return StopWordsRemover(inputCol="words", outputCol="filtered")


def token_pipeline() -> PipelineModel:
    """Cleaning, tokenizing and stop-word removal (nothing to fit)."""
    return PipelineModel(stages=[text_cleaner(), tokenizer(), stop_word_remover()])


def model_words(reviews: DataFrame) -> DataFrame:
    """review_id and ``words``: lower-cased runs of ``[a-z0-9_]``."""
    return token_pipeline().transform(review_view(reviews)).select("review_id", "words")


def model_filtered(reviews: DataFrame) -> DataFrame:
    """review_id and ``filtered``: model tokens without English stop words."""
    return token_pipeline().transform(review_view(reviews)).select("review_id", "filtered")


def encode_label(sentiment: Column | str) -> Column:
    """1 for exactly ``positive``, else 0 (null included)."""
    col = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return F.when(col == F.lit("positive"), F.lit(1)).otherwise(F.lit(0))


def split_bucket(review_id: Column | str, seed: int = SPLIT_SEED) -> Column:
    """0..99 from the first 8 hex digits of md5("<seed>:<review_id>").

    Depends only on the id, never on partitioning or order, so the split
    is the same on any cluster and after any repartition.
    """
    col = F.col(review_id) if isinstance(review_id, str) else review_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100


def split_of(review_id: Column | str, seed: int = SPLIT_SEED, share: int = TRAIN_SHARE) -> Column:
    return F.when(split_bucket(review_id, seed) < share, F.lit("train")).otherwise(F.lit("test"))


def labelled_split(view: DataFrame, seed: int = SPLIT_SEED, share: int = TRAIN_SHARE) -> DataFrame:
    return view.withColumn("label", encode_label("sentiment")).withColumn(
        "split", split_of("review_id", seed, share))


def term_frequencies(tokens: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """term, n, rank of the ``vocab_size`` most frequent model tokens.

    Ranked by n descending, ties by term, with the distributed numbering,
    so the vocabulary (and every feature index) is the same on every run.
    """
    from reelscope.operators.numbering import number_rows

    counts = tokens.select(F.explode("filtered").alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = number_rows(counts, [F.col("n").desc(), F.col("term").asc()], "rank")
    return ranked.where(F.col("rank") <= vocab_size)


def vectorizer(vocab_size: int = VOCAB_SIZE) -> CountVectorizer:
    """Term counts over the ``vocab_size`` most frequent model tokens."""
    return CountVectorizer(inputCol="filtered", outputCol="features", vocabSize=vocab_size,
                           minDF=1.0, minTF=1.0, binary=False)


def fit_vocabulary_model(tokens: DataFrame, vocab_size: int = VOCAB_SIZE) -> CountVectorizerModel:
    """Fit the vocabulary on the JVM (one counting pass; only the capped
    vocabulary reaches the driver)."""
    return vectorizer(vocab_size).fit(tokens)


def fit_features(view: DataFrame, vocab_size: int = VOCAB_SIZE) -> PipelineModel:
    """Cleaning, tokenizing, stop-word removal and the vocabulary fitted on all rows."""
    tokens = token_pipeline().transform(view)
    return PipelineModel(stages=[*token_pipeline().stages, fit_vocabulary_model(tokens, vocab_size)])


def fit_sentiment_model(view: DataFrame, seed: int = SPLIT_SEED, share: int = TRAIN_SHARE) -> DataFrame:
    """The model: ``term``, ``n_0`` and ``n_1``, its occurrences in the training texts of each class.

    ``view`` holds review_id, review (raw or cleaned) and sentiment, one row per
    review. Training rows are those in the training split with a non-null
    sentiment. Terms of other reviews are part of the vocabulary with counts of
    0. The row whose term is null counts the training rows themselves.
    """
    split = labelled_split(view, seed, share).select(
        "review", F.when((F.col("split") == "train") & F.col("sentiment").isNotNull(), F.col("label")).alias("label"))
    tokens = token_pipeline().transform(split)
    # Each review gives one null besides its terms, so one pass counts both.
    terms = tokens.select("label", F.explode(F.concat(F.array(F.lit(None).cast("string")), "filtered")).alias("term"))
    return terms.groupBy("term").agg(*[F.count_if(F.col("label") == c).alias(f"n_{c}") for c in (0, 1)])


def _totals(model: DataFrame) -> DataFrame:
    """One row: the sums over a model's terms and training rows, and its smoothing."""
    is_term = F.col("term").isNotNull()
    smoothing = F.max("smoothing") if "smoothing" in model.columns else F.lit(None)
    return model.agg(F.count_if(is_term).alias("vocabulary_size"), F.coalesce(smoothing, F.lit(1.0)).alias("smoothing"), *[
        F.coalesce(F.sum(F.when(is_term if kind == "tokens" else ~is_term, F.col(f"n_{c}"))), F.lit(0)).alias(f"{kind}_{c}")
        for kind in ("docs", "tokens") for c in (0, 1)
    ])


def model_summary(model: DataFrame) -> DataFrame:
    """label, n_docs (training rows), n_tokens (terms in them) and vocabulary_size."""
    return _totals(model).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(f"docs_{c}").alias("n_docs"), F.col(f"tokens_{c}").alias("n_tokens"),
                 "vocabulary_size") for c in (0, 1)
    ])).alias("c")).select("c.*")


def model_weights(model: DataFrame) -> tuple[DataFrame, list[float]]:
    """``term`` with its log-probability in each class (``w_0``, ``w_1``), and the two class priors.

    Counts are smoothed by what the model's column ``smoothing`` says, or by 1 without it.
    """
    total = _totals(model).first()
    extra = total.smoothing
    priors = [math.log((total[f"docs_{c}"] + extra) / (total.docs_0 + total.docs_1 + 2 * extra)) for c in (0, 1)]
    weights = model.filter("term is not null").select("term", *[
        F.log((F.col(f"n_{c}") + extra) / F.lit(total[f"tokens_{c}"] + extra * total.vocabulary_size)).alias(f"w_{c}")
        for c in (0, 1)
    ])
    return weights, priors


def vocabulary_model(model: PipelineModel) -> CountVectorizerModel:
    return next(s for s in model.stages if isinstance(s, CountVectorizerModel))


def text_terms(texts: DataFrame) -> DataFrame:
    """review_id, term, tf: how often each model token occurs in each text."""
    return token_pipeline().transform(texts.select("review_id", "review")).select(
        "review_id", F.explode("filtered").alias("term")).groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def explain(model: DataFrame, texts: DataFrame) -> DataFrame:
    """review_id, term, tf, contribution: what speaks for a positive (above 0) or negative review.

    The contributions of a text add up to the difference of its class scores;
    the row without a term is the share of the class priors. ``texts`` has one
    row per review_id. Terms that the model doesn't know have no row.
    """
    weights, priors = model_weights(model)
    terms = text_terms(texts).join(weights, "term").select(
        "review_id", "term", "tf", (F.col("tf") * (F.col("w_1") - F.col("w_0"))).alias("contribution"))
    return terms.unionByName(texts.select(
        "review_id", F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("tf"),
        F.lit(priors[1] - priors[0]).alias("contribution")))


def fold_counts(view: DataFrame, folds: int, seed: int = SPLIT_SEED, share: int = TRAIN_SHARE) -> DataFrame:
    """``term`` with arrays ``n_0`` and ``n_1``: its occurrences in each fold's training rows of either class.

    Like :func:`fit_sentiment_model`, with one count per fold instead of one in
    all. The model without a fold is then the sum of the others.
    """
    rows = token_pipeline().transform(_training_folds(view, folds, seed, share))
    terms = rows.select("fold", "label", F.explode(F.concat(F.array(F.lit(None).cast("string")), "filtered")).alias("term"))
    return terms.groupBy("term").agg(*[
        F.array(*[F.count_if((F.col("fold") == f) & (F.col("label") == c)) for f in range(folds)]).alias(f"n_{c}")
        for c in (0, 1)])


def _training_folds(view: DataFrame, folds: int, seed: int, share: int) -> DataFrame:
    """review_id, review, label and fold; fold is null for rows that don't train."""
    bucket = split_bucket("review_id", seed)
    trains = (bucket < share) & F.col("sentiment").isNotNull()
    return view.select("review_id", "review", encode_label("sentiment").alias("label"),
                       F.when(trains, bucket % folds).cast("int").alias("fold"))


def cross_validate(view: DataFrame, counts: DataFrame, smoothings: list[float], folds: int,
                   seed: int = SPLIT_SEED, share: int = TRAIN_SHARE) -> list[tuple[int, int]]:
    """(rows, correct predictions) per smoothing, each training row scored by the model without its fold.

    ``counts`` comes from :func:`fold_counts`. All smoothings and folds are
    scored in one pass over the terms of the training rows: what differs between
    them are a few constants, and the counts that a term has outside the fold.
    """
    is_term = F.col("term").isNotNull()
    sums = counts.agg(F.count_if(is_term).alias("v"), *[
        F.coalesce(F.sum(F.when(is_term == (kind == "t"), F.col(f"n_{c}")[f])), F.lit(0)).alias(f"{kind}{c}_{f}")
        for kind in "dt" for c in (0, 1) for f in range(folds)]).first()

    def without(kind: str, c: int, f: int) -> int:
        return sum(sums[f"{kind}{c}_{g}"] for g in range(folds) if g != f)

    outside = [F.aggregate(f"n_{c}", F.lit(0).cast("long"), lambda a, x: a + x) - F.col(f"n_{c}")[F.col("fold")] for c in (0, 1)]
    rows = _training_folds(view, folds, seed, share).where("fold is not null")
    terms = text_terms(rows).withColumn("fold", (split_bucket("review_id", seed) % folds).cast("int")).join(counts, "term")
    found = terms.groupBy("review_id").agg(F.sum("tf").alias("n"), *[
        F.sum(F.col("tf") * F.log((outside[1] + a) / (outside[0] + a))).alias(f"s{k}") for k, a in enumerate(smoothings)])
    correct = []
    for k, a in enumerate(smoothings):
        prior = F.array(*[F.lit(math.log((without("d", 1, f) + a) / (without("d", 0, f) + a))) for f in range(folds)])
        size = F.array(*[F.lit(math.log((without("t", 1, f) + a * sums.v) / (without("t", 0, f) + a * sums.v)) if sums.v else 0.0)
                         for f in range(folds)])
        lead = prior[F.col("fold")] + F.coalesce(F.col(f"s{k}") - F.col("n") * size[F.col("fold")], F.lit(0.0))
        # Rounded, so that the order of adding up can't decide a tie.
        correct.append(F.count_if((F.round(lead, 9) > 0).cast("int") == F.col("label")).alias(f"c{k}"))
    result = rows.select("review_id", "label", "fold").join(found, "review_id", "left").agg(F.count(F.lit(1)).alias("n"), *correct).first()
    return [(result.n, result[f"c{k}"]) for k in range(len(smoothings))]


def score(model: DataFrame, texts: DataFrame) -> DataFrame:
    """Input columns plus prediction (0.0 / 1.0) and probability of positive.

    ``texts`` has one row per review_id. Terms outside the vocabulary count for
    nothing; on a tie the prediction is 0. Only ids and terms are shuffled, each
    term once per review; a term that most reviews hold makes a skewed partition,
    which adaptive execution splits.
    """
    return score_with(model_weights(model), texts)


def score_with(model: tuple[DataFrame, list[float]], texts: DataFrame) -> DataFrame:
    """:func:`score` with weights and priors that :func:`model_weights` has worked out before."""
    weights, priors = model
    sums = text_terms(texts).join(weights, "term").groupBy("review_id").agg(*[
        # Added up in order of size, so that a score is the same to the last bit on every run.
        F.aggregate(F.array_sort(F.collect_list(F.col("tf") * F.col(f"w_{c}"))), F.lit(0.0), lambda a, x: a + x).alias(f"_s{c}")
        for c in (0, 1)])
    s0, s1 = (F.lit(priors[c]) + F.coalesce(f"_s{c}", F.lit(0.0)) for c in (0, 1))
    return texts.join(sums, "review_id", "left").select(
        *[texts[c] for c in texts.columns],
        (s1 > s0).cast("double").alias("prediction"),
        (1 / (1 + F.exp(s0 - s1))).alias("probability"))


def vocabulary_table(model: PipelineModel) -> DataFrame:
    """term_index, term of the fitted vocabulary (at most vocab_size rows)."""
    cv = vocabulary_model(model)
    spark = _spark()
    return spark.createDataFrame(list(enumerate(cv.vocabulary)), "term_index int, term string")


def bayes_table(model: DataFrame) -> DataFrame:
    """label, term, log_prob: class priors (term null) and the weights of all terms."""
    weights, priors = model_weights(model)
    rows = weights.select("term", F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(f"w_{c}").alias("log_prob")) for c in (0, 1)
    ])).alias("w")).select("w.label", "term", "w.log_prob")
    prior_rows = model.sparkSession.createDataFrame([(c, None, priors[c]) for c in (0, 1)], rows.schema)
    return prior_rows.unionByName(rows)


def term_counts(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """review_id, term, tf for every non-zero entry of the count vectors.

    Reads the sparse vectors' index and value arrays directly and maps
    indices to terms with a broadcast of the (capped) vocabulary, so no
    token is shuffled.
    """
    feats = PipelineModel(stages=model.stages[:4]).transform(texts)
    entries = feats.select(
        "review_id",
        F.explode(F.arrays_zip(
            F.unwrap_udt("features")["indices"].alias("term_index"),
            F.unwrap_udt("features")["values"].alias("tf"),
        )).alias("e"),
    ).select("review_id", F.col("e.term_index").alias("term_index"),
             F.col("e.tf").cast("long").alias("tf"))
    vocab = F.broadcast(vocabulary_table(model))
    return entries.join(vocab, "term_index").select("review_id", "term", "tf")


def _spark():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark
