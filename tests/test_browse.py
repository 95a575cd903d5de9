"""Browse operators on a small hand-written corpus (texts are made up)."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from reelscope.catalog import browse_jobs
from reelscope.operators import browse
from reelscope.operators.numbering import number_rows
from reelscope.operators.view import review_view
from tests.conftest import plan_text, tables_dir

CORPUS = [
    (1, "Great film.<br /><br />Great cast!", "positive"),
    (2, "No spoilers: a great plot", "positive"),
    (3, "SPOILER: the plot is dull", "negative"),
    (4, "No spoiler, then a spoiler", "negative"),
    (5, "Dull<br />film", "negative"),
    (6, "Don't miss it -- 10/10", "positive"),
    (7, "The greatest café", "positive"),
    (8, "A film", "neutral"),
    # a redelivered copy of review 2
    (2, "No spoilers: a great plot", "positive"),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(CORPUS, "review_id long, review string, sentiment string")


def ids(df, order="review_id"):
    return [r["review_id"] for r in df.orderBy(order).collect()]


def test_counts(reviews):
    row = browse.sentiment_counts(reviews).first()
    assert (row.total, row.positive, row.negative) == (8, 4, 3)


def test_orders(reviews):
    assert ids(browse.order_by_length(reviews, True), "position") == [4, 2, 3, 1, 6, 7, 5, 8]
    assert ids(browse.order_by_length(reviews, False), "position") == [8, 5, 7, 6, 1, 2, 3, 4]
    lengths = {r.review_id: r.review_length for r in browse.order_by_length(reviews).collect()}
    assert lengths[1] == 23 and lengths[5] == 14


def test_pages(reviews):
    assert ids(browse.paginate(reviews, 2), "position") == [5, 8]
    assert browse.paginate(reviews, 3).count() == 0
    assert browse.page_count(reviews).first().pages == 2
    with pytest.raises(ValueError):
        browse.paginate(reviews, 0)


def test_pages_concatenate_to_the_ordered_view(reviews):
    full = ids(browse.order_by_length(reviews, False), "position")
    pages = [ids(browse.paginate(reviews, p, per_page=3, order="shortest"), "position")
             for p in (1, 2, 3, 4)]
    assert list(itertools.chain(*pages)) == full


def test_pages_agree_with_the_numbered_view(reviews):
    numbered = {r.review_id: r.position for r in browse.browse_positions(reviews, order="longest").collect()}
    page = browse.paginate(reviews, 2, per_page=3).collect()
    assert len(page) == 3
    assert all(numbered[r.review_id] == r.position for r in page)


def test_seek_next_page_follows_the_last_row(reviews):
    first = browse.seek_next_page(reviews, 10**9, 0, per_page=3).orderBy("rank").collect()
    assert [r.review_id for r in first] == [4, 2, 3]
    last = first[-1]
    nxt = browse.seek_next_page(reviews, last.review_length, last.review_id, per_page=3)
    assert ids(nxt, "rank") == [1, 6, 7]


@pytest.mark.parametrize("term, want", [
    ("great", [1, 2]), ("film", [1, 5, 8]), ("CAFÉ", [7]), ("caf", []), ("", list(range(1, 9))),
])
def test_search(reviews, term, want):
    assert ids(browse.browse_view(reviews, terms=[term])) == want


def test_refine_search_is_a_conjunction_in_any_order(reviews):
    assert ids(browse.browse_view(reviews, terms=["great", "plot"])) == [2]
    assert ids(browse.browse_view(reviews, terms=["plot", "great"])) == [2]


def test_spoiler_filters_partition_the_view(reviews):
    view = review_view(reviews)
    with_ = set(ids(browse.filter_spoilers(view, True)))
    without = set(ids(browse.filter_spoilers(view, False)))
    assert with_ == {3, 4}
    assert with_ | without == set(range(1, 9)) and not with_ & without


def test_all_browse_combinations_agree_with_python(reviews):
    rows = {r[0]: r for r in CORPUS}

    def score(t):
        u = t.upper()
        return u.count("SPOILER") - u.count("NO SPOILER")

    def clean(t):
        return t.replace("<br /><br />", " ")

    for sentiment, spoilers, order in itertools.product(
            (None, "positive", "negative"), (None, "with", "without"), (None, "longest", "shortest")):
        got = browse.browse_reviews(reviews, sentiment, spoilers, ["film"], order)
        got_ids = ids(got, "position")
        want = [i for i, t, s in rows.values()
                if (sentiment is None or s == sentiment)
                and (spoilers is None or (score(clean(t)) > 0) == (spoilers == "with"))
                and i in (1, 5, 8)]
        if order is None:
            want.sort()
        else:
            sign = -1 if order == "longest" else 1
            want.sort(key=lambda i: (sign * len(clean(rows[i][1])), i))
        assert got_ids == want, (sentiment, spoilers, order)
        assert [r.position for r in got.orderBy("position").collect()] == list(range(1, len(want) + 1))


def test_view_counts_grid(reviews):
    grid = {(r.sentiment_filter, r.spoiler_filter): (r.n_reviews, r.pages)
            for r in browse.view_counts_grid(reviews).collect()}
    assert len(grid) == 9
    assert grid[("all", "all")] == (8, 2)
    assert grid[("negative", "with")] == (2, 1)
    assert grid[("positive", "with")] == (0, 0)


def test_export_pages(reviews):
    pages = {r.review_id: (r.page, r.slot) for r in browse.export_view_pages(reviews).collect()}
    assert pages[4] == (1, 1) and pages[6] == (1, 5) and pages[8] == (2, 2)


def test_page_is_a_top_k_not_a_full_sort(reviews):
    assert "TakeOrderedAndProject" in plan_text(
        browse._length_keys(reviews, None).orderBy("review_length").limit(6))


def test_number_rows_matches_python_sort_across_partitions(spark):
    import random

    rng = random.Random(7)
    data = [(i, rng.randint(0, 20)) for i in range(2000)]
    df = spark.createDataFrame(data, "id long, v int").repartition(7)
    got = number_rows(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    want = sorted(data, key=lambda r: (-r[1], r[0]))
    assert sorted((r.position, r.id) for r in got) == [(p + 1, r[0]) for p, r in enumerate(want)]


def test_number_rows_handles_empty_and_tiny_inputs(spark):
    empty = spark.range(0).withColumn("v", F.col("id"))
    assert number_rows(empty, [F.col("v")]).count() == 0
    tiny = spark.range(3).repartition(16)
    assert sorted(r.position for r in number_rows(tiny, [F.col("id")]).collect()) == [1, 2, 3]


def test_length_profile_stays_within_its_error(spark):
    """Made-up reviews of 1 to 2,000 characters; each length once, half of them positive."""
    reviews = spark.range(1, 2001).selectExpr(
        "id AS review_id", "repeat('x', int(id)) AS review", "if(id % 2 = 0, 'positive', null) AS sentiment")
    rows = browse.length_profile(reviews, [25, 50, 99]).collect()
    assert {r.scope for r in rows} == {"all", "positive"} and len(rows) == 6
    assert all(abs(r.length_est - 20 * r.percent) <= 20 for r in rows)


def test_pages_of_a_view_without_reviews(spark):
    """A search term that matches nothing gives no page, and the usual columns."""
    pages = browse_jobs.export_view_pages(spark, tables_dir("sf0.001"), terms=["no such phrase anywhere"])
    assert pages.columns == ["review_id", "page", "slot"] and pages.count() == 0
