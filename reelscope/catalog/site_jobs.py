"""The whole site from its export files.

The job takes the session and the tables folder; the ``*_SQL`` constant
after it restates the job for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelscope.catalog.table_jobs import INGEST_REVIEW_FILES_SQL
from reelscope.catalog.word_jobs import WORD_REPORT_SQL
from reelscope.plans import site
from reelscope.session import new_work_path
from reelscope.sources.tables import read_table


def build_site_from_exports(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Build reviews, word report and sentiment model from the export lines, and sum up what the site shows."""
    return site.build_site(
        read_table(spark, tables, "review_lines"), read_table(spark, tables, "stop_words"), root or new_work_path(spark, "site"))


BUILD_SITE_FROM_EXPORTS_SQL = f"""
WITH exported AS ({INGEST_REVIEW_FILES_SQL}),
report AS ({WORD_REPORT_SQL.replace("FROM reviews", "FROM exported")}),
scopes AS (SELECT unnest(['all', 'positive', 'negative']) AS scope),
counts AS (SELECT scope, count(review_id) AS n_reviews
           FROM scopes LEFT JOIN exported ON scope = 'all' OR scope = sentiment GROUP BY scope)
SELECT scope, n_reviews, ceil(n_reviews / 6)::BIGINT AS pages,
       coalesce((SELECT list(word ORDER BY rank) FROM report WHERE report.scope = counts.scope), []::VARCHAR[]) AS top_words
FROM counts"""
