"""Column expressions on hand-written texts (all texts are made up)."""

from __future__ import annotations

import pytest

from reelscope.functions.text import (
    clean_breaks,
    matches_regex,
    matches_term,
    normalize_word,
    spoiler_score,
    view_text,
    word_tokens,
)
from reelscope.operators.sentiment import token_pipeline
from tests.conftest import plan_text


def one(spark, expr, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("text, want", [
    ("a<br /><br />b", "a b"),
    ("a<br />b", "a<br />b"),
    ("<br /><br /><br /><br />", "  "),
    ("<br /><br /><br />", " <br />"),
    (None, None),
])
def test_clean_breaks(spark, text, want):
    assert one(spark, clean_breaks("t"), text) == want


def test_view_text_turns_null_into_empty(spark):
    assert one(spark, view_text("t"), None) == ""


@pytest.mark.parametrize("text, want", [
    ("SPOILER: the plot is dull", 1),
    ("No spoilers: a great plot", 0),
    ("No spoiler, then a spoiler", 1),
    ("spoiler-free", 1),
    ("casino spoiler", 0),
    ("no  spoiler", 1),
    ("", 0),
    ("SpOiLeR spoiler no spoiler", 2),
])
def test_spoiler_score(spark, text, want):
    assert one(spark, spoiler_score("t"), text) == want


@pytest.mark.parametrize("term, text, want", [
    ("great", "Great film. Great cast!", True),
    ("great", "The greatest café", False),
    ("CAFÉ", "The greatest café", True),
    ("caf", "The greatest café", False),
    ("film", "Dull<br />film", True),
    ("of the", "best OF THE year", True),
    ("of the", "best of theatre", False),
    ("cat|dog", "a catalog and a hotdog", False),
    ("cat|dog", "it was cat|dog time", True),
    ("(", "a ( b", False),
    ("(", "f(x)", True),
    ("a.b", "axb", False),
    ("a.b", "see a.b now", True),
    ("10/10", "rated 10/10!", True),
    ("10/10!", "rated 10/10!", False),
    ("10/10!", "rated 10/10!x", True),
    ("映画", "この映画は", False),
    ("映画", "良い 映画 だ", True),
    ("naïve", "NAÏVE fans", True),
    (r"\Q", r"a \Q b", False),
    (r"\Q", r"a\Qb", False),
    (r"x\E", r"x\E y", True),
    (r"x\E", r"x\Ey", False),
    (r"x\E", "xE y", False),
    ("a_b", "a_b", True),
    ("a_b", "xa_b", False),
    ("", "anything", True),
    (None, "anything", True),
])
def test_matches_term_is_literal_with_word_boundaries(spark, term, text, want):
    assert one(spark, matches_term("t", term), text) is want


@pytest.mark.parametrize("pattern, text, want", [
    ("cat|dog", "a catalog", True),
    ("cat|dog", "a hotdog", True),
    ("cat|dog", "a bobcat", False),
    ("great|awful", "AWFUL!", True),
    ("café", "CAFÉ au lait", True),
    ("", "x", True),
])
def test_matches_regex_keeps_user_pattern_ungrouped(spark, pattern, text, want):
    assert one(spark, matches_regex("t", pattern), text) is want


def test_matches_regex_rejects_invalid_pattern(spark):
    df = spark.createDataFrame([("x",)], "t string")
    with pytest.raises(Exception):
        df.where(matches_regex("t", "(")).collect()


@pytest.mark.parametrize("text, want", [
    ("Don't stop-motion", ["dont", "stopmotion"]),
    ("10/10 café -- a_b", ["1010", "caf", "ab"]),
    ("one<br />two", ["onebr", "two"]),
    ("tab\there\x1cfs nbsp　ideo", ["tab", "here", "fs", "nbsp", "ideo"]),
    ("  ", []),
    ("", []),
    ("ÉCOLE İstanbul", ["cole", "istanbul"]),
])
def test_word_tokens(spark, text, want):
    assert one(spark, word_tokens("t"), text) == want


def test_normalize_word(spark):
    assert one(spark, normalize_word("t"), "Don't!") == "dont"
    assert one(spark, normalize_word("t"), "--") == ""


@pytest.mark.parametrize("text, words, filtered", [
    ("Don't stop-motion", ["don", "t", "stop", "motion"], ["stop", "motion"]),
    ("10/10 café -- a_b", ["10", "10", "caf", "a_b"], ["10", "10", "caf", "a_b"]),
    ("one<br />two", ["one", "br", "two"], ["one", "br", "two"]),
    ("not good, no", ["not", "good", "no"], ["good"]),
    (None, [], []),
])
def test_model_tokens(spark, text, words, filtered):
    df = spark.createDataFrame([(1, text, "positive")], "review_id long, review string, sentiment string")
    row = token_pipeline().transform(df).first()
    assert row["words"] == words
    assert row["filtered"] == filtered


def test_text_functions_stay_on_the_jvm(spark):
    df = spark.createDataFrame([("x",)], "t string").select(
        word_tokens("t"), spoiler_score("t"), matches_term("t", "x"))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
