"""What each of several filters removes, in every order in which they could run.

Word counts come from a sparse document-term matrix: row sums are the words of a
document, stored entries its different words. What a filter removes in some
order follows from which filters a document fails, so documents are first counted
by that, and only those few counts are worked out for each order.
"""

from __future__ import annotations

from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.wordids import Block, Dictionary, with_word_ids

FILTERS = "ABCDE"


class TermMatrix(NamedTuple):
    """A block of documents as compressed sparse rows; columns are word numbers of the whole corpus."""

    starts: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    def row_sums(self) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(self.counts))[self.starts])

    def row_sizes(self) -> np.ndarray:
        return np.diff(self.starts)


def term_matrix(block: Block) -> TermMatrix:
    """The words of each document, each once with its count."""
    width = int(block.ids.max(initial=0)) + 1
    rows = np.repeat(np.arange(len(block.docs)), np.diff(block.bounds))
    cells, counts = np.unique(rows * width + block.ids, return_counts=True)
    return TermMatrix(np.searchsorted(cells, np.arange(len(block.docs) + 1) * width), cells % width, counts)


def _word_counts(block: Block, _: Dictionary) -> pa.Table:
    matrix = term_matrix(block)
    return pa.table({"doc": block.docs, "n_words": matrix.row_sums(), "n_distinct": matrix.row_sizes()})


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, lang and ``failed``, the letters of the filters that each document fails.

    A: fewer than 200 words. B: fewer than half of its words are different. C:
    more than 3 % capitals A-Z. D: holds one of ``#$%&*|``. E: has the text of a
    document with a smaller doc_id. Words are parted by ASCII white space, and
    their case counts. A null text is an empty one; a document without a doc_id
    never fails E, nor does any for its sake.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.struct("doc_id", "lang", F.md5(text).alias("digest"),
                     (100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.char_length(text)).alias("C"),
                     text.rlike(r"[#$%&*|]").alias("D"))
    kind = docs.select(known.alias("doc")).schema["doc"].dataType.simpleString()
    counted, _ = with_word_ids(docs, _word_counts, f"doc {kind}, n_words long, n_distinct long", keep=known, fold_case=False)
    flags = counted.select("doc.*", (F.col("n_words") < 200).alias("A"), (100 * F.col("n_distinct") < 50 * F.col("n_words")).alias("B"))
    # Joined on the id as well, so that the copies of one text are spread over all tasks.
    first = flags.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    judged = flags.join(first, ["digest", "doc_id"], "left").withColumn("E", F.col("is_first").isNull() & F.col("doc_id").isNotNull())
    return judged.select("doc_id", "lang", F.concat(*[F.when(F.col(f), F.lit(f)).otherwise(F.lit("")) for f in FILTERS]).alias("failed"))


def order_effects(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of every order of the filters does, by part.

    ``judged`` has a row per document: part, failed (letters of the filters it
    fails), is_good and is_toxic. Returns for each part, filter_order and step:
    kept after the step, removed by it, redundant (fail its filter, but were gone
    before), unique_fails (fail no other filter), good_lost and toxic_lost
    (removed and good or toxic), and shapley: what the step\'s filter removes,
    summed over all orders.
    """
    groups = judged.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_good").alias("n_good"), F.count_if("is_toxic").alias("n_toxic"))
    orders = ["".join(p) for p in permutations(filters)]
    steps = groups.withColumn("filter_order", F.explode(F.split(F.lit(",".join(orders)), ","))).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))

    def passes(letters: Column) -> Column:
        """Whether none of these filters fails the documents."""
        return F.call_function("translate", F.col("failed"), letters, F.lit("")) == F.col("failed")

    letter, failed = F.col("filter_order").substr(F.col("step"), F.lit(1)), F.length("failed")
    fails = F.contains("failed", letter)
    before = passes(F.col("filter_order").substr(F.lit(1), F.col("step") - 1))

    def total(n: Column | str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, n)), F.lit(0)).cast("long")

    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("n"), before & ~fails).alias("kept"), total(F.col("n"), before & fails).alias("removed"),
        total(F.col("n"), ~before & fails).alias("redundant"), total(F.col("n"), F.col("failed") == letter).alias("unique_fails"),
        total(F.col("n_good"), before & fails).alias("good_lost"), total(F.col("n_toxic"), before & fails).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same number of orders.
        total((F.col("n") * len(orders) / failed).cast("long"), fails).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`order_effects` of the five filters for each language; without a language the part is empty.

    ``labels`` has doc_id, quality and toxic; a document counts as good or toxic
    if one of its rows says 1.
    """
    known = labels.groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(name)
                                           for c, name in (("quality", "is_good"), ("toxic", "is_toxic"))])
    judged = failed_filters(docs).join(known, "doc_id", "left")
    return order_effects(judged.select(F.coalesce("lang", F.lit("")).alias("part"), "failed", *[
        F.coalesce(c, F.lit(False)).alias(c) for c in ("is_good", "is_toxic")]))
