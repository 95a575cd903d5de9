"""Physical-plan properties the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F

from reelscope.operators import browse, search, search_index, words
from reelscope.operators.numbering import number_rows
from reelscope.sources.tables import read_table
from tests.conftest import plan_text, tables_dir


@pytest.fixture(scope="module")
def tables(spark):
    folder = tables_dir("sf0.01")
    return {t: read_table(spark, folder, t) for t in ("reviews", "stop_words", "search_terms")}


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_counts_read_two_columns_and_shuffle_no_text(tables):
    plan = plan_text(browse.sentiment_counts(tables["reviews"]))
    assert read_schemas(plan) == ["struct<review_id:bigint,sentiment:string>"]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_page_is_a_top_k_and_fetches_texts_by_broadcast(tables):
    plan = plan_text(browse.paginate(tables["reviews"], 2, sentiment="positive", terms=["from"]))
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
    assert "RangePartitioning" not in plan


def test_numbering_a_view_moves_no_text(tables):
    """Exporting the pages of an unfiltered view sorts ids and lengths only."""
    keys = browse._length_keys(tables["reviews"], None)
    assert keys.columns == ["review_id", "review_length"]
    shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan_text(keys))
    assert len(shuffled) == 1 and "review#" not in shuffled[0]


def test_word_report_probes_a_short_stop_list_before_the_shuffle(tables):
    tree = plan_text(words.word_report(tables["reviews"], tables["stop_words"]), "simple")
    assert tree.count("WindowGroupLimit") == 2  # partial before the scope shuffle, final after
    word_shuffle = tree.index("Exchange hashpartitioning(word")
    partial = tree.index("partial_count")
    anti = tree.index("BroadcastHashJoin [word")
    # printed top-down: the anti join sits below the map-side count, which sits below the shuffle
    assert word_shuffle < partial < anti


def test_word_report_joins_a_long_stop_list_after_the_count(spark, tables):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = plan_text(words.word_report(tables["reviews"], tables["stop_words"]), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # no word occurrence is shuffled: the join sits above the finished count
    assert tree.index("LeftAnti") < tree.index("partial_count")


def test_no_single_partition_window_over_the_corpus(tables):
    ranked = number_rows(tables["reviews"].select("review_id"), [F.col("review_id")])
    plan = plan_text(ranked)
    # the only unpartitioned window runs over one row per partition (the offsets)
    assert "Scan ExistingRDD" in plan
    assert "Exchange SinglePartition" not in plan.split("BroadcastExchange")[0]


def test_saved_searches_join_without_a_nested_loop(tables):
    plan = plan_text(search.search_hits_by_term(tables["reviews"], tables["search_terms"]))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_stop_word_filter_tokenizes_each_review_once(tables):
    plan = plan_text(words.exclude_stopwords(tables["reviews"], tables["stop_words"]), "extended")
    optimized = plan.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("regexp_replace(lower(") == 1


def test_stop_word_filter_groups_no_words(tables):
    """A review's words travel as one text; only the places of its stop words are collected."""
    plan = plan_text(words.exclude_stopwords(tables["reviews"], tables["stop_words"]), "simple")
    grouped = [line for line in plan.splitlines() if "collect_list" in line]
    assert grouped and not any("word#" in line for line in grouped)


def test_search_index_lists_words_within_their_review(tables):
    """Occurrences are neither sorted nor grouped as rows, so they can't fill a task's memory."""
    plan = plan_text(search_index.postings(tables["reviews"].select("review_id", "review")), "simple")
    assert not re.findall(r"Window|Aggregate|Exchange|\bSort\b", plan)
