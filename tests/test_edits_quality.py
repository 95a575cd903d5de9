"""Edit-feed merge, validation and the null audit on made-up rows."""

from __future__ import annotations

import datetime as dt

from reelscope.operators import edits, quality

REVIEW_SCHEMA = ("review_id long, movie_id long, user_id long, posted_at timestamp, "
                 "ingested_at timestamp, review string, sentiment string")
EDIT_SCHEMA = ("edit_id long, review_id long, action string, edited_at timestamp, "
               "review string, sentiment string")

T0 = dt.datetime(2026, 1, 1)


def t(h):
    return T0 + dt.timedelta(hours=h)


def reviews(spark):
    rows = [
        (1, 10, 100, t(0), t(0), "one", "positive"),
        (1, 10, 100, t(0), t(0), "one", "positive"),
        (2, 10, None, t(1), t(1), "two", "negative"),
        (3, 11, 101, t(2), t(2), "three", "positive"),
        (4, 11, 101, t(3), t(3), "four", "negative"),
    ]
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def feed(spark):
    rows = [
        # review 1: two edits at the same time, the larger edit_id decides
        (11, 1, "update", t(5), "one A", "negative"),
        (12, 1, "update", t(5), "one B", "positive"),
        # review 2: deleted, then updated later -> present with the update
        (21, 2, "delete", t(5), None, None),
        (22, 2, "update", t(6), None, "positive"),
        # review 3: updated, then deleted -> absent
        (31, 3, "update", t(5), "three!", "positive"),
        (32, 3, "delete", t(7), None, None),
        # unknown review
        (91, 99, "update", t(5), "ghost", "positive"),
    ]
    return spark.createDataFrame(rows, EDIT_SCHEMA)


def test_apply_review_edits(spark):
    got = {r.review_id: r for r in edits.apply_review_edits(reviews(spark), feed(spark)).collect()}
    assert set(got) == {1, 2, 4}
    assert (got[1].review, got[1].sentiment, got[1].last_edited_at) == ("one B", "positive", t(5))
    assert (got[2].review, got[2].sentiment, got[2].user_id) == (None, "positive", None)
    assert (got[4].review, got[4].last_edited_at) == ("four", None)


def test_rerun_with_same_edits_is_identical(spark):
    first = sorted(tuple(r) for r in edits.apply_review_edits(reviews(spark), feed(spark)).collect())
    second = sorted(tuple(r) for r in edits.apply_review_edits(reviews(spark), feed(spark)).collect())
    assert first == second


def test_unknown_review_edits_are_reported(spark):
    unknown = edits.unknown_review_edits(reviews(spark), feed(spark)).collect()
    assert [r.edit_id for r in unknown] == [91]


def test_validate_reviews(spark):
    rows = [
        (1, 1, 1, t(0), t(0), None, "positive"),
        (2, 1, 1, t(0), t(0), " \t 　", "Positive"),
        (3, 1, 1, t(0), t(0), "fine", "negative"),
        (4, 1, 1, t(0), t(0), "", None),
        (5, 1, 1, t(0), t(0), "fine", "negative\r"),
        (6, 1, 1, t(0), t(0), "​", "positive"),
    ]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = sorted((r.review_id, r.reason) for r in quality.review_problems(df).collect())
    assert got == [(1, "null_text"), (2, "bad_label"), (2, "blank_text"),
                   (4, "bad_label"), (4, "blank_text"), (5, "bad_label")]
    assert sorted(r.review_id for r in quality.valid_reviews(df).collect()) == [3, 6]


def test_null_audit(spark):
    got = {r.column_name: r.null_cells for r in quality.null_audit(reviews(spark)).collect()}
    assert got["user_id"] == 1 and got["review"] == 0 and got["*"] == 1
    assert len(got) == 8
