"""Pages and searches through the stored indexes equal those without them."""

from __future__ import annotations

import itertools

import pytest

from reelscope.catalog import browse_jobs
from reelscope.operators import browse, search_index
from reelscope.plans.indexes import PageIndex, SearchIndex
from reelscope.session import new_work_path
from reelscope.sources.tables import read_table
from tests.conftest import plan_text, tables_dir

# Made up for the tests: ties in length, no text, letters that change their length with case, signs without words.
TEXTS = ["The end of the film", "the END, of the film!", "end of", None, "", "ΣΊΣΥΦΟΣ σίσυφος", "STRASSE straße", "İstanbul istanbul",
         "no no no", "no, no", "wow... (great) film", "a_b a-b", "漢字 film 漢字", "😀😀 the 😀 end", "so<br /><br />so", "C++ or c", "...", "(great)"]


def made_up(spark):
    labels = itertools.cycle(["positive", "negative", None, "Positive"])
    rows = [(k, text if k % 5 else f"spoiler: {text}", label) for k, (text, label) in enumerate(zip(TEXTS, labels))]
    return spark.createDataFrame([*rows, rows[1]], "review_id long, review string, sentiment string").selectExpr(
        "*", "timestamp_seconds(review_id) AS ingested_at")


def same(got, want):
    assert got.columns == want.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


@pytest.mark.parametrize("order", browse.ORDERS)
@pytest.mark.parametrize("sentiment, spoilers", [(None, None), ("positive", "without"), ("negative", None), (None, "with")])
def test_every_page_equals_ranking_all_reviews(spark, order, sentiment, spoilers):
    reviews = made_up(spark)
    index = PageIndex(spark, new_work_path(spark, "pages"))
    index.build(reviews)
    columns = ["review_id", "review", "sentiment", "position"]
    pages = browse.page_count(reviews, 4, sentiment, spoilers).first().pages
    for page in range(1, pages + 2):
        got = index.open(reviews, page, 4, order, sentiment, spoilers)
        same(got.select(columns), browse.paginate(reviews, page, 4, order, sentiment, spoilers).select(columns))
        assert {r.total_pages for r in got.collect()} <= {pages}


def test_late_page_of_the_review_table(spark):
    folder = tables_dir("sf0.01")
    reviews, index = read_table(spark, folder, "reviews"), PageIndex(spark, new_work_path(spark, "pages"))
    index.build(reviews.limit(0))
    assert index.open(reviews, 1).count() == 0
    index.build(reviews)
    for page in (1, 20, 40):
        same(index.open(reviews, page, order="shortest", sentiment="negative", spoilers="without"),
             browse_jobs.paginate_view(spark, folder, page, terms=None))


def test_searches_through_the_index(spark):
    reviews = made_up(spark)
    index = SearchIndex(spark, new_work_path(spark, "words"))
    index.refresh(reviews.where("review_id % 3 = 0"))
    index.refresh(reviews, 2)
    index.refresh(reviews)
    terms = [["the"], ["end of the"], ["END, of"], ["no no"], ["no", "film"], ["strasse"], ["straße"], ["istanbul"], ["İSTANBUL"], ["σίσυφοσ"],
             ["漢字"], ["(great)"], ["... ("], ["a_b"], ["a"], ["C++"], ["😀 end"], ["..."], ["missing"], [None], ["", "of"], ["so so"], ["end  of"]]
    for wanted in terms:
        same(index.search(reviews, wanted), browse.browse_view(reviews, terms=wanted))


def test_postings_equal_a_scan_of_each_text(spark):
    """Positions count code points; the same word in other letters shares a row only if its lower case is equal."""
    want = {}
    for r in browse.browse_view(made_up(spark)).collect():
        start = None
        for at, char in enumerate(r.review + " ", 1):
            inside = char.isalnum() or char == "_"
            if inside and start is None:
                start = at
            elif not inside and start is not None:
                want.setdefault((r.review[start - 1 : at - 1], r.review_id), []).append(start)
                start = None
    got = search_index.postings(browse.browse_view(made_up(spark))).collect()
    lowered = {}
    for (text, review_id), starts in want.items():
        key = (spark.range(1).selectExpr(f"lower('{text}') AS w").first().w, review_id)
        lowered[key] = sorted(lowered.get(key, []) + starts)
    assert {(r.word, r.review_id): r.positions for r in got} == lowered


def test_word_starts_with_letters_outside_the_basic_plane(spark):
    """Such letters continue a word like any others, and count as one character."""
    view = spark.createDataFrame([(1, "𠀀𠀁 x𝒳𝒴z 😀𠀀𠀁, x"), (2, None), (3, "")], "review_id long, review string")
    got = {(r.review_id, r.word): r.positions for r in search_index.postings(view).collect()}
    assert got == {(1, "𠀀𠀁"): [1, 10], (1, "x𝒳𝒴z"): [4], (1, "x"): [14]}


def test_saved_searches_and_a_narrow_read(spark):
    folder = tables_dir("sf0.001")
    reviews = read_table(spark, folder, "reviews")
    index = SearchIndex(spark, new_work_path(spark, "words"))
    index.refresh(reviews, 3)
    for row in read_table(spark, folder, "search_terms").collect():
        same(index.search(reviews, [row.term]), browse.browse_view(reviews, terms=[row.term]))
    plan = plan_text(search_index.candidates(index.postings(), "rare word"))
    assert "PushedFilters: [In(key, [rare,word])" in plan
