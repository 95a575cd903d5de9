"""Browse jobs: filters, search, length order, pages and counts.

Each job takes the session and the tables folder; the ``*_SQL`` constant
after it restates the job for DuckDB over the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.catalog.sql_fragments import (
    NON_WORD_OR_EDGE_AFTER,
    NON_WORD_OR_EDGE_BEFORE,
    SPOILER_SCORE,
    VIEW,
    WORD,
    literal_search,
)
from reelscope.functions.text import clean_breaks, matches_regex, spoiler_score
from reelscope.operators import browse, search
from reelscope.operators.view import dedupe_reviews, review_view
from reelscope.plans import maintenance
from reelscope.plans.indexes import PageIndex, SearchIndex
from reelscope.session import new_work_path
from reelscope.sources.tables import read_table


def _reviews(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "reviews")


def clean_breaks_job(spark: SparkSession, tables: str) -> DataFrame:
    """review_id, review with double breaks replaced (null stays null), sentiment."""
    rows = _reviews(spark, tables).select(
        "review_id", clean_breaks("review").alias("review"), "sentiment")
    return dedupe_reviews(rows)


CLEAN_BREAKS_SQL = """
SELECT DISTINCT review_id, replace(review, '<br /><br />', ' ') AS review, sentiment
FROM reviews"""


def filter_positive(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews of the view labelled exactly positive."""
    return review_view(_reviews(spark, tables), where=F.col("sentiment") == "positive")


FILTER_POSITIVE_SQL = f"SELECT * FROM ({VIEW}) WHERE sentiment = 'positive'"


def filter_negative(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews of the view labelled exactly negative."""
    return review_view(_reviews(spark, tables), where=F.col("sentiment") == "negative")


FILTER_NEGATIVE_SQL = f"SELECT * FROM ({VIEW}) WHERE sentiment = 'negative'"


def _spoiler_rows(spark: SparkSession, tables: str, with_spoilers: bool) -> DataFrame:
    score = spoiler_score("review")
    cond = score > 0 if with_spoilers else score <= 0
    return review_view(_reviews(spark, tables), where=cond).withColumn("spoiler_score", score)


def filter_spoilers(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews whose spoiler score is above 0, with the score."""
    return _spoiler_rows(spark, tables, True)


FILTER_SPOILERS_SQL = f"""
SELECT review_id, review, sentiment, {SPOILER_SCORE} AS spoiler_score
FROM ({VIEW}) WHERE {SPOILER_SCORE} > 0"""


def filter_no_spoilers(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews whose spoiler score is 0 or below (never mentioning spoilers included), with the score."""
    return _spoiler_rows(spark, tables, False)


FILTER_NO_SPOILERS_SQL = f"""
SELECT review_id, review, sentiment, {SPOILER_SCORE} AS spoiler_score
FROM ({VIEW}) WHERE {SPOILER_SCORE} <= 0"""


def search_reviews(spark: SparkSession, tables: str, term: str | None = "from") -> DataFrame:
    """Reviews containing a literal term as a whole word or phrase, ignoring case."""
    return browse.browse_view(_reviews(spark, tables), terms=[term])


SEARCH_REVIEWS_SQL = f"""
SELECT * FROM ({VIEW}) WHERE regexp_matches(review, '{literal_search("from")}')"""


def refine_search(spark: SparkSession, tables: str,
                  terms: tuple[str | None, ...] = ("from", "of the")) -> DataFrame:
    """Reviews containing every one of several literal terms."""
    return browse.browse_view(_reviews(spark, tables), terms=list(terms))


REFINE_SEARCH_SQL = f"""
SELECT * FROM ({VIEW})
WHERE regexp_matches(review, '{literal_search("from")}')
  AND regexp_matches(review, '{literal_search("of the")}')"""


def search_reviews_regex(spark: SparkSession, tables: str,
                         pattern: str | None = "great|awful") -> DataFrame:
    """Reviews matching a user regular expression between word boundaries."""
    return review_view(_reviews(spark, tables), where=matches_regex("review", pattern))


SEARCH_REVIEWS_REGEX_SQL = f"""
SELECT * FROM ({VIEW})
WHERE regexp_matches(review, '(?i){NON_WORD_OR_EDGE_BEFORE}great')
   OR regexp_matches(review, '(?i)awful{NON_WORD_OR_EDGE_AFTER}')"""


_BROWSE_DEFAULT_WHERE = (f"sentiment = 'positive' AND {SPOILER_SCORE} <= 0 "
                         f"AND regexp_matches(review, '{literal_search('from')}')")


def browse_reviews(spark: SparkSession, tables: str, sentiment: str | None = "positive",
                   spoilers: str | None = "without", terms=("from",),
                   order: str | None = "longest") -> DataFrame:
    """A filtered, ordered browse view with 1-based positions."""
    return browse.browse_reviews(_reviews(spark, tables), sentiment, spoilers, list(terms or []), order)


BROWSE_REVIEWS_SQL = f"""
SELECT review_id, review, sentiment,
       row_number() OVER (ORDER BY length(review) DESC, review_id) AS position
FROM ({VIEW}) WHERE {_BROWSE_DEFAULT_WHERE}"""


def order_longest(spark: SparkSession, tables: str) -> DataFrame:
    """Every review's cleaned length and position, longest first."""
    return browse.order_by_length(_reviews(spark, tables), longest=True)


ORDER_LONGEST_SQL = f"""
SELECT review_id, length(review)::INTEGER AS review_length,
       row_number() OVER (ORDER BY length(review) DESC, review_id) AS position
FROM ({VIEW})"""


def order_shortest(spark: SparkSession, tables: str) -> DataFrame:
    """Every review's cleaned length and position, shortest first."""
    return browse.order_by_length(_reviews(spark, tables), longest=False)


ORDER_SHORTEST_SQL = f"""
SELECT review_id, length(review)::INTEGER AS review_length,
       row_number() OVER (ORDER BY length(review), review_id) AS position
FROM ({VIEW})"""


def paginate(spark: SparkSession, tables: str, page: int = 2,
             per_page: int = browse.PER_PAGE) -> DataFrame:
    """One page of six reviews in longest-first order, with positions."""
    page_rows = browse.paginate(_reviews(spark, tables), page, per_page, "longest")
    return page_rows.select("review_id", "review", "sentiment", "position")


PAGINATE_SQL = f"""
SELECT * FROM (
  SELECT review_id, review, sentiment,
         row_number() OVER (ORDER BY length(review) DESC, review_id) AS position
  FROM ({VIEW})) WHERE position BETWEEN 7 AND 12"""


def paginate_view(spark: SparkSession, tables: str, page: int = 2, per_page: int = browse.PER_PAGE,
                  sentiment: str | None = "negative", spoilers: str | None = "without",
                  terms: Sequence[str | None] | None = ("film",), order: str | None = "shortest") -> DataFrame:
    """One page of the current browse view with positions and the number of pages in all."""
    reviews = _reviews(spark, tables)
    rows = browse.paginate(reviews, page, per_page, order, sentiment, spoilers, terms)
    pages = browse.page_count(reviews, per_page, sentiment, spoilers, terms)
    # Both sides are bounded: a page of rows and a single count.
    return rows.join(pages.select(F.col("pages").alias("total_pages"))).select(
        "review_id", "review", "sentiment", "position", "total_pages")


PAGINATE_VIEW_SQL = f"""
SELECT * FROM (
  SELECT review_id, review, sentiment, row_number() OVER (ORDER BY length(review), review_id) AS position,
         ceil(count(*) OVER () / 6.0)::BIGINT AS total_pages
  FROM ({VIEW}) WHERE sentiment = 'negative' AND {SPOILER_SCORE} <= 0 AND regexp_matches(review, '{literal_search("film")}'))
WHERE position BETWEEN 7 AND 12"""


def review_length_profile(spark: SparkSession, tables: str,
                          percents: Sequence[int] = (25, 50, 75, 90, 99)) -> DataFrame:
    """Estimated quantiles of the review length, overall and per sentiment."""
    return browse.length_profile(_reviews(spark, tables), percents)


def page_count(spark: SparkSession, tables: str, per_page: int = browse.PER_PAGE, sentiment: str | None = None,
               spoilers: str | None = None, terms: Sequence[str | None] | None = None) -> DataFrame:
    """Reviews in the view and the pages of six they fill."""
    return browse.page_count(_reviews(spark, tables), per_page, sentiment, spoilers, terms)


PAGE_COUNT_SQL = f"""
SELECT count(*) AS n_reviews, ((count(*) + 5) // 6)::BIGINT AS pages FROM ({VIEW})"""


def sentiment_counts(spark: SparkSession, tables: str, sentiment: str | None = None, spoilers: str | None = None,
                     terms: Sequence[str | None] | None = None) -> DataFrame:
    """Total, positive and negative counts of the view."""
    return browse.sentiment_counts(_reviews(spark, tables), sentiment, spoilers, terms)


SENTIMENT_COUNTS_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative
FROM ({VIEW})"""


def browse_first_page(spark: SparkSession, tables: str) -> DataFrame:
    """The six longest positive, spoiler-free reviews containing ``from``."""
    page_rows = browse.paginate(_reviews(spark, tables), 1, browse.PER_PAGE, "longest",
                                sentiment="positive", spoilers="without", terms=["from"])
    return page_rows.select("review_id", "review", "review_length", "position")


BROWSE_FIRST_PAGE_SQL = f"""
SELECT * FROM (
  SELECT review_id, review, length(review)::INTEGER AS review_length,
         row_number() OVER (ORDER BY length(review) DESC, review_id) AS position
  FROM ({VIEW}) WHERE {_BROWSE_DEFAULT_WHERE}) WHERE position <= 6"""


def view_summary(spark: SparkSession, tables: str, sentiment: str | None = None,
                 spoilers: str | None = "with", terms: Sequence[str | None] | None = None,
                 per_page: int = browse.PER_PAGE) -> DataFrame:
    """Counts by label and page total of a browse view."""
    return browse.view_summary(_reviews(spark, tables), sentiment, spoilers, terms, per_page)


VIEW_SUMMARY_SQL = f"""
SELECT count(*) AS total,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       ((count(*) + 5) // 6)::BIGINT AS pages
FROM ({VIEW}) WHERE {SPOILER_SCORE} > 0"""


def seek_next_page(spark: SparkSession, tables: str, last_length: int = 1000,
                   last_review_id: int = 0, per_page: int = browse.PER_PAGE) -> DataFrame:
    """The page after a given (length, review_id), for deep paging."""
    return browse.seek_next_page(_reviews(spark, tables), last_length, last_review_id, per_page)


SEEK_NEXT_PAGE_SQL = f"""
SELECT * FROM (
  SELECT review_id, length(review)::INTEGER AS review_length,
         row_number() OVER (ORDER BY length(review) DESC, review_id) AS rank
  FROM ({VIEW})
  WHERE length(review) < 1000 OR (length(review) = 1000 AND review_id > 0)) WHERE rank <= 6"""


def export_view_pages(spark: SparkSession, tables: str, sentiment: str | None = None,
                      spoilers: str | None = None, terms: Sequence[str | None] | None = None,
                      order: str | None = "longest", per_page: int = browse.PER_PAGE) -> DataFrame:
    """Write every review of a browse view as pages; by default of all reviews, longest first."""
    out = new_work_path(spark, "view_pages")
    maintenance.write_view_pages(_reviews(spark, tables), out, sentiment, spoilers, terms, order, per_page)
    return spark.read.schema("review_id long, page long, slot int").parquet(out).drop("first_page")


EXPORT_VIEW_PAGES_SQL = f"""
SELECT review_id, ((p - 1) // 6 + 1)::BIGINT AS page, ((p - 1) % 6 + 1)::INTEGER AS slot
FROM (SELECT review_id, row_number() OVER (ORDER BY length(review) DESC, review_id) AS p
      FROM ({VIEW}))"""


def search_hits_by_term(spark: SparkSession, tables: str) -> DataFrame:
    """Matching reviews, positive and negative, for every saved search."""
    return search.search_hits_by_term(_reviews(spark, tables), read_table(spark, tables, "search_terms"))


# Terms are escaped for RE2; a boundary next to a word character at the
# term's edge needs a non-word neighbour (or the text edge), and next to a
# non-word character a word-character neighbour.
SEARCH_HITS_BY_TERM_SQL = f"""
WITH v AS ({VIEW}),
t AS (
  SELECT term_id, term,
         '(?i)'
         || CASE WHEN regexp_matches(left(term, 1), '^{WORD}$') THEN '{NON_WORD_OR_EDGE_BEFORE}'
                 ELSE '{WORD}' END
         || regexp_replace(term, '([\\\\.^$|?*+()\\[\\]{{}}])', '\\\\\\1', 'g')
         || CASE WHEN regexp_matches(right(term, 1), '^{WORD}$') THEN '{NON_WORD_OR_EDGE_AFTER}'
                 ELSE '{WORD}' END AS pattern
  FROM search_terms)
SELECT t.term_id,
       count(v.review_id) AS n_matches,
       count(v.review_id) FILTER (WHERE v.sentiment = 'positive') AS positive,
       count(v.review_id) FILTER (WHERE v.sentiment = 'negative') AS negative
FROM t LEFT JOIN v
  ON t.term IS NULL OR t.term = '' OR regexp_matches(v.review, t.pattern)
GROUP BY t.term_id"""


def view_counts_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and pages for all nine sentiment and spoiler filter pairs."""
    return browse.view_counts_grid(_reviews(spark, tables))


VIEW_COUNTS_GRID_SQL = f"""
WITH v AS (SELECT sentiment, {SPOILER_SCORE} AS s FROM ({VIEW})),
sf AS (SELECT * FROM (VALUES ('all'), ('positive'), ('negative')) x(sentiment_filter)),
pf AS (SELECT * FROM (VALUES ('all'), ('with'), ('without')) y(spoiler_filter))
SELECT sentiment_filter, spoiler_filter,
       count(v.s) AS n_reviews, ((count(v.s) + 5) // 6)::BIGINT AS pages
FROM sf CROSS JOIN pf LEFT JOIN v
  ON (sentiment_filter = 'all' OR v.sentiment = sentiment_filter)
 AND (spoiler_filter = 'all' OR (spoiler_filter = 'with' AND v.s > 0)
      OR (spoiler_filter = 'without' AND v.s <= 0))
GROUP BY sentiment_filter, spoiler_filter"""


def build_page_index(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Index the length of every review, so that :class:`PageIndex` opens any page of a filtered view."""
    index = PageIndex(spark, root or new_work_path(spark, "page_index"))
    index.build(_reviews(spark, tables))
    return index.lengths()


BUILD_PAGE_INDEX_SQL = f"""
WITH v AS (SELECT sentiment, {SPOILER_SCORE} AS s, length(review)::INTEGER AS review_length FROM ({VIEW})),
sf AS (SELECT * FROM (VALUES ('all'), ('positive'), ('negative')) x(sentiment_filter)),
pf AS (SELECT * FROM (VALUES ('all'), ('with'), ('without')) y(spoiler_filter)),
c AS (SELECT sentiment_filter, spoiler_filter, review_length, count(*) AS n_reviews
      FROM sf CROSS JOIN pf JOIN v
        ON (sentiment_filter = 'all' OR v.sentiment = sentiment_filter)
       AND (spoiler_filter = 'all' OR (spoiler_filter = 'with') = (v.s > 0))
      GROUP BY ALL)
SELECT *, coalesce(sum(n_reviews) OVER (PARTITION BY sentiment_filter, spoiler_filter ORDER BY review_length DESC
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS n_longer
FROM c"""


def refresh_search_index(spark: SparkSession, tables: str, n_batches: int = 3, root: str | None = None) -> DataFrame:
    """Index the words of the reviews that aren't indexed yet, for searches by :class:`SearchIndex`.

    With a stable ``root`` each call adds what has arrived since the last one.
    """
    index = SearchIndex(spark, root or new_work_path(spark, "search_index"))
    index.refresh(_reviews(spark, tables), n_batches)
    return index.postings().select("word", "review_id", "positions")
