"""Word-statistics jobs: tokens, counts, rankings and the word report.

Each job takes the session and the tables folder; the ``*_SQL`` constant
after it restates the job for DuckDB over the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelscope.catalog.sql_fragments import SPOILER_SCORE, TOKENS, VIEW, WHITESPACE, literal_search
from reelscope.catalog.table_jobs import APPLY_REVIEW_EDITS_SQL
from reelscope.operators import words
from reelscope.plans import storage, word_report
from reelscope.session import new_work_path
from reelscope.sources.tables import read_table


def _reviews(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "reviews")


def _stops(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stop_words")


# One row per token occurrence of the view: review_id, pos, word, sentiment.
_OCCURRENCES = f"""
SELECT review_id, sentiment, unnest({TOKENS}) AS word FROM ({VIEW})"""

_NON_STOP = f"""
SELECT * FROM ({_OCCURRENCES}) o WHERE word NOT IN (SELECT word FROM stop_words)"""


def normalize_words(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct whitespace piece of the texts and its normalized word."""
    return words.normalize_words(_reviews(spark, tables))


NORMALIZE_WORDS_SQL = f"""
SELECT piece, regexp_replace(lower(piece), '[^a-z0-9]+', '', 'g') AS word
FROM (SELECT DISTINCT unnest(regexp_split_to_array(review, '[{WHITESPACE}]+')) AS piece
      FROM ({VIEW}))
WHERE piece <> ''"""


def tokenize_words(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's normalized words in order."""
    return words.tokenize_words(_reviews(spark, tables))


TOKENIZE_WORDS_SQL = f"SELECT review_id, {TOKENS} AS words FROM ({VIEW})"


def word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every normalized word, stop words kept."""
    return words.word_counts(_reviews(spark, tables))


WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM ({_OCCURRENCES}) GROUP BY word"


def exclude_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    """Each review's normalized words without the user's stop words."""
    return words.exclude_stopwords(_reviews(spark, tables), _stops(spark, tables))


EXCLUDE_STOPWORDS_SQL = f"""
WITH v AS ({VIEW}),
pos AS (SELECT review_id, unnest(generate_series(1, len({TOKENS}))) AS i, {TOKENS} AS t FROM v),
kept AS (SELECT review_id, i, t[i] AS word FROM pos
         WHERE t[i] NOT IN (SELECT word FROM stop_words))
SELECT v.review_id,
       coalesce((SELECT list(word ORDER BY i) FROM kept WHERE kept.review_id = v.review_id),
                []::VARCHAR[]) AS words
FROM v"""


def _frequent_sql(where: str) -> str:
    return f"""
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
FROM (SELECT word, count(*) AS n FROM ({_NON_STOP}) WHERE {where} GROUP BY word)"""


def frequent_words(spark: SparkSession, tables: str) -> DataFrame:
    """All non-stop word counts over every review, ranked."""
    return words.frequent_words(_reviews(spark, tables), _stops(spark, tables), "all")


FREQUENT_WORDS_SQL = _frequent_sql("TRUE")


def frequent_words_positive(spark: SparkSession, tables: str) -> DataFrame:
    """All non-stop word counts over positive reviews, ranked."""
    return words.frequent_words(_reviews(spark, tables), _stops(spark, tables), "positive")


FREQUENT_WORDS_POSITIVE_SQL = _frequent_sql("sentiment = 'positive'")


def frequent_words_negative(spark: SparkSession, tables: str) -> DataFrame:
    """All non-stop word counts over negative reviews, ranked."""
    return words.frequent_words(_reviews(spark, tables), _stops(spark, tables), "negative")


FREQUENT_WORDS_NEGATIVE_SQL = _frequent_sql("sentiment = 'negative'")


def _top_sql(where: str) -> str:
    return f"""
SELECT rank, word, n FROM ({_frequent_sql(where)}) WHERE rank <= 10"""


def top_words(spark: SparkSession, tables: str, k: int = words.TOP_K) -> DataFrame:
    """The ten most frequent non-stop words over every review."""
    return words.top_words(_reviews(spark, tables), _stops(spark, tables), "all", k)


TOP_WORDS_SQL = _top_sql("TRUE")


def top_words_positive(spark: SparkSession, tables: str, k: int = words.TOP_K) -> DataFrame:
    """The ten most frequent non-stop words in positive reviews."""
    return words.top_words(_reviews(spark, tables), _stops(spark, tables), "positive", k)


TOP_WORDS_POSITIVE_SQL = _top_sql("sentiment = 'positive'")


def top_words_negative(spark: SparkSession, tables: str, k: int = words.TOP_K) -> DataFrame:
    """The ten most frequent non-stop words in negative reviews."""
    return words.top_words(_reviews(spark, tables), _stops(spark, tables), "negative", k)


TOP_WORDS_NEGATIVE_SQL = _top_sql("sentiment = 'negative'")


def word_report_job(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the three-scope report as a new table version and read it back."""
    root = new_work_path(spark, "word_report")
    word_report.publish_word_report(_reviews(spark, tables), _stops(spark, tables), root)
    return storage.read_latest(spark, root, "rank long, word string, n long, scope string").select("scope", "rank", "word", "n")


_SCOPE_COUNTS = f"""
SELECT 'all' AS scope, word, count(*) AS n FROM ({_NON_STOP}) GROUP BY word
UNION ALL
SELECT sentiment AS scope, word, count(*) AS n FROM ({_NON_STOP})
WHERE sentiment IN ('positive', 'negative') GROUP BY sentiment, word"""

WORD_REPORT_SQL = f"""
SELECT scope, rank, word, n FROM (
  SELECT scope, word, n, row_number() OVER (PARTITION BY scope ORDER BY n DESC, word) AS rank
  FROM ({_SCOPE_COUNTS})) WHERE rank <= 10"""


def refresh_word_report(spark: SparkSession, tables: str, n_batches: int = 6,
                        ledger_root: str | None = None) -> DataFrame:
    """Merge the reviews that aren't counted yet into stored per-scope counts.

    With a stable ``ledger_root`` each call adds what has arrived since the last
    one, whenever it was logged; without one the counts start in a fresh folder.
    """
    ledger = word_report.WordCountLedger(spark, ledger_root or new_work_path(spark, "word_counts"))
    ledger.refresh(_reviews(spark, tables), _stops(spark, tables), n_batches)
    return ledger.totals()


REFRESH_WORD_REPORT_SQL = f"SELECT scope, word, n FROM ({_SCOPE_COUNTS})"


def refresh_word_counts_after_edits(spark: SparkSession, tables: str, n_batches: int = 3,
                                    ledger_root: str | None = None) -> DataFrame:
    """Per-scope word counts of the reviews as edited: first the log is counted, then edits come in batches.

    With a stable ``ledger_root`` each call merges what has arrived since in
    either table; rows that were merged before change nothing.
    """
    ledger = word_report.EditedWordCountLedger(spark, ledger_root or new_work_path(spark, "edited_word_counts"))
    ledger.merge(_reviews(spark, tables), None, _stops(spark, tables))
    for _, edits in word_report.ingest_batches(read_table(spark, tables, "review_edits"), n_batches, "edited_at"):
        ledger.merge(None, edits, _stops(spark, tables))
    return ledger.totals()


def _counts_after_edits_sql() -> str:
    current = f"WITH current_reviews AS ({APPLY_REVIEW_EDITS_SQL})"
    return f"{current} SELECT scope, word, n FROM ({_SCOPE_COUNTS.replace('FROM reviews', 'FROM current_reviews')})"


REFRESH_WORD_COUNTS_AFTER_EDITS_SQL = _counts_after_edits_sql()


def top_words_for_view(spark: SparkSession, tables: str, sentiment: str | None = None,
                       spoilers: str | None = "with", terms: Sequence[str | None] | None = ("plot",),
                       k: int = words.TOP_K) -> DataFrame:
    """The most frequent non-stop words of a browse view."""
    return words.top_words_for_view(_reviews(spark, tables), _stops(spark, tables), sentiment, spoilers, terms, k)


TOP_WORDS_FOR_VIEW_SQL = f"""
WITH v AS (SELECT * FROM ({VIEW})
           WHERE {SPOILER_SCORE} > 0 AND regexp_matches(review, '{literal_search("plot")}')),
o AS (SELECT unnest({TOKENS}) AS word FROM v)
SELECT rank, word, n FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
  FROM (SELECT word, count(*) AS n FROM o
        WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY word))
WHERE rank <= 10"""


def movie_report(spark: SparkSession, tables: str, k: int = words.TOP_K) -> DataFrame:
    """Write each movie's review counts and most frequent non-stop words."""
    root = new_work_path(spark, "movie_report")
    storage.publish(words.movie_report(_reviews(spark, tables), _stops(spark, tables), k), root)
    return storage.read_latest(spark, root)


MOVIE_REPORT_SQL = f"""
WITH v AS (SELECT DISTINCT review_id, movie_id, sentiment, coalesce(replace(review, '<br /><br />', ' '), '') AS review FROM reviews),
o AS (SELECT movie_id, unnest({TOKENS}) AS word FROM v),
c AS (SELECT movie_id, word, count(*) AS n FROM o WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY movie_id, word),
r AS (SELECT movie_id, word, row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, word) AS rank FROM c),
t AS (SELECT movie_id, list(word ORDER BY rank) AS top_words FROM r WHERE rank <= 10 GROUP BY movie_id)
SELECT movie_id, count(*) AS total, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative, coalesce(any_value(top_words), []::VARCHAR[]) AS top_words
FROM v LEFT JOIN t USING (movie_id) GROUP BY movie_id"""


def approx_top_words(spark: SparkSession, tables: str) -> DataFrame:
    """One-pass sketch estimate of the ten most frequent non-stop words."""
    return words.approx_top_words(_reviews(spark, tables), _stops(spark, tables))


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch estimate of distinct normalized words per scope."""
    return words.approx_vocabulary_size(_reviews(spark, tables))


def load_stopwords(spark: SparkSession, tables: str) -> DataFrame:
    """The user's stop list as distinct entries, compared exactly."""
    return words.stop_set(_stops(spark, tables))


LOAD_STOPWORDS_SQL = "SELECT DISTINCT word FROM stop_words"
