"""Named jobs over the corpus tables: each takes (spark, tables folder).

Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (
    decontamination, filteraudit, htmltext, licenses, neardup, ngramtrie, packing, quality, secretscan, toxicity, urlfilter,
)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    judged = quality.judge(quality.measure(read(spark, tables, "documents")).drop("text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "source", "n_capitals", *[f"max_{name}" for name in quality.MARGINS],
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to, by shingles of four words."""
    return neardup.near_duplicates(read(spark, tables, "documents"), shingle=4, percent=80)


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names, in its lines or as its whole text."""
    found = licenses.find_licenses(read(spark, tables, "documents"), licenses.known_licenses(spark))
    return found.select("doc_id", "licenses", "whole_text_license")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the URL filter lets each page in, and the site rule that decided."""
    rules = urlfilter.site_rules(spark).unionByName(urlfilter.pattern_rules(spark))
    judged = urlfilter.judge_urls(read(spark, tables, "pages"), rules)
    return judged.select(
        "page_id", "host", "path", F.when(F.col("rank") == 0, F.col("rule")).alias("rule"), "verdict",
        F.when(F.col("rank") == 1, F.col("rule")).alias("pattern_rule"),
    )


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = htmltext.extract_text(read(spark, tables, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark questions that documents hold, word for word or with other values."""
    return decontamination.find_leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def word_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies among the training sequences, with a checksum of its ids."""
    packed = packing.pack(read(spark, tables, "documents"), tokenizer or word_tokenizer_path())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """The secrets in every document: counts by kind, and all spans."""
    found = secretscan.scan(read(spark, tables, "documents"), vocabulary=word_tokenizer_path())

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    by_form = F.filter("secrets", lambda s: s["kind"] != "password")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans(by_form), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"),
        count("password").alias("n_password"),
    )


def filter_order_effects(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five filters removes from every language, in every order of the filters."""
    return filteraudit.audit_filters(read(spark, tables, "documents"), read(spark, tables, "labels"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is to a model of word pairs that never saw a fifth of them."""
    docs = read(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return ngramtrie.score_documents(docs.select("doc_id", "text", held_out.alias("held_out")), ~F.col("held_out"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, by a classifier that never saw a fifth of them.

    ``flagged`` compares the score with the threshold of the document's language.
    """
    docs = read(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read(spark, tables, "labels").filter(F.col("doc_id").isNotNull() & ~held_out)
    sample = toxicity.sample_labels(labels.select("doc_id", "toxic"), "doc_id")
    network = toxicity.fit(docs.select("doc_id", "text", "lang").join(sample, "doc_id").withColumnRenamed("doc_id", "key"))
    scored = toxicity.score(docs.select("doc_id", "lang", "text"), network)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        (F.col("score") >= toxicity.lang_threshold(network, F.col("lang"))).alias("flagged"),
    )
