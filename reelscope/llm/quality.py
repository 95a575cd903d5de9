"""Quality rules with thresholds that adapt to each language and source.

Each document gets a few signals (symbols, capitals, repeated words, repeated
lines). Quantile sketches of the signals are built for every language and source
and merged upwards, for each language and for everything, so that a small group
is judged by the sketch of its language. A document fails when a signal lies far
above what is usual in its group, or when it breaks one of two base rules.

Only built-in column functions are used, so all of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# How far a signal may lie above its group's 75 % quantile: so many times the
# distance from the median to that quantile, and at least the margin given here.
SPREAD = 4.0
MARGINS = {"symbols": 0.15, "capitals": 0.2, "repeats": 0.3, "repeated_lines": 0.3}

# A group with fewer documents is judged by the merged sketch of its language,
# and a language with fewer by the merged sketch of all documents.
MIN_GROUP = 50


COUNTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of words, symbols, capitals, repeated lines and words.

    A null text counts as one without words. ``n_repeat_words`` are the words in
    windows of three words that occur at least twice in the text. The windows
    are compared by 64-bit hashes: after sorting, equal ones are neighbours, so
    a long text costs no more than sorting it. Columns of ``docs`` that have the
    name of a count are replaced.
    """
    filled = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("_text", filled).withColumn(
        "_words", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), "")
    )
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate("_text", WHITE_SPACE, "")).cast("long"),
        "n_symbols": _occurrences(F.col("_text"), SYMBOLS).cast("long"),
        "n_capitals": _occurrences(F.col("_text"), CAPITALS).cast("long"),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: F.trim(F.translate(line, WHITE_SPACE, " ")) != ""),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    count = F.greatest(F.size("_hashes") - 2, F.lit(0))
    out = out.withColumns({
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.zip_with(
            F.zip_with(F.slice("_hashes", F.lit(1), count), F.slice("_hashes", F.lit(2), count), lambda a, b: F.xxhash64(a, b)),
            F.slice("_hashes", F.lit(3), count),
            lambda ab, c: F.xxhash64(ab, c),
        ),
    })
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn(
        "_sorted",
        F.when(repeated, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    pairs = F.zip_with(
        F.slice("_sorted", F.lit(1), F.size("_sorted") - 1),
        F.slice("_sorted", F.lit(2), F.size("_sorted") - 1),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    out = out.withColumn(
        "_places", F.when(F.col("_sorted").isNotNull(), F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    )
    steps = F.zip_with(
        F.slice("_places", F.lit(1), F.size("_places") - 1),
        F.slice("_places", F.lit(2), F.size("_places") - 1),
        lambda a, b: F.least(b - a, F.lit(3)),
    )
    covered = F.when(F.col("_places").isNotNull(), F.aggregate(steps, F.lit(3), lambda total, step: total + step))
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_text", "_words", "_lines", "_hashes", "_windows", "_sorted", "_places"
    )


def _signals() -> dict[str, Column]:
    return {
        "symbols": _share("n_symbols", "n_words"),
        "capitals": _share("n_capitals", "word_chars"),
        "repeats": _share("n_repeat_words", "n_words"),
        "repeated_lines": _share("n_dup_lines", "n_lines"),
    }


def thresholds(measured: DataFrame) -> DataFrame:
    """The highest accepted value of each signal for each language and source.

    One row per language and source with ``max_<signal>`` columns. The sketches
    are merged, never the rows: a source with a third of all documents sends one
    sketch per task.
    """
    names = list(MARGINS)
    by_source = measured.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("_docs"),
        *[F.kll_sketch_agg_double(signal).alias(name) for name, signal in _signals().items()],
    )

    def merged(keys: list[str], prefix: str) -> DataFrame:
        return by_source.groupBy(*[F.col(k).alias(f"{prefix}{k}") for k in keys]).agg(
            F.sum("_docs").alias(f"{prefix}docs"), *[F.kll_merge_agg_double(n).alias(f"{prefix}{n}") for n in names]
        )

    by_lang, overall = merged(["lang"], "_l_"), merged([], "_a_")
    joined = by_source.join(by_lang, F.col("lang").eqNullSafe(F.col("_l_lang"))).join(F.broadcast(overall))

    def limit(name: str) -> Column:
        sketch = (
            F.when(F.col("_docs") >= MIN_GROUP, F.col(name))
            .when(F.col("_l_docs") >= MIN_GROUP, F.col(f"_l_{name}"))
            .otherwise(F.col(f"_a_{name}"))
        )
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        return upper + F.greatest(SPREAD * (upper - middle), F.lit(MARGINS[name]))

    return joined.select("lang", "source", *[limit(n).alias(f"max_{n}") for n in names])


def judge(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Measured documents with ``base_failed``, ``kept`` and the thresholds used.

    ``base_failed``: under 50 words, or over half of the words repeated.
    ``kept``: the base rules hold and no signal exceeds the threshold of the
    document's language and source. Null languages and sources are groups of
    their own. Each row is returned once; an empty table gives an empty result.

    ``measured`` is what :func:`measure` returns. It is kept on the executors for
    the second pass, so drop the text first if it isn't needed.
    """
    measured = measured.persist(StorageLevel.MEMORY_AND_DISK)
    limits = thresholds(measured.select(F.col(lang).alias("lang"), F.col(source).alias("source"), *COUNTS))
    limits = limits.withColumnsRenamed({"lang": "_t_lang", "source": "_t_source"})
    joined = measured.drop(*[f"max_{name}" for name in MARGINS]).join(
        limits,
        F.col(lang).eqNullSafe(F.col("_t_lang")) & F.col(source).eqNullSafe(F.col("_t_source")),
        "left",
    )
    usual = F.lit(True)
    for name, signal in _signals().items():
        usual = usual & (signal <= F.col(f"max_{name}"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        joined.withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(usual, F.lit(True)))
        .drop("_t_lang", "_t_source")
    )


def quality_filter(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their own columns."""
    own = {c: f"_in_{k}" for k, c in enumerate(docs.columns)}
    judged = judge(measure(docs.toDF(*own.values()), own["text"]), own["lang"], own["source"])
    return judged.filter("kept").select(*[F.col(new).alias(c) for c, new in own.items()])
