"""Browse operators: label, spoiler and search filters, length order,
pages and counts over the review view.

All filters are plain column predicates, so Catalyst fuses them into one
``Filter`` above the scan, and every page is a top-k rather than a full
sort. Counting queries derive their flags before deduplication and shuffle
only ``(review_id, flags)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import (
    matches_all_terms,
    matches_regex,
    review_length,
    spoiler_score,
    view_text,
)
from reelscope.operators.numbering import number_rows, number_top
from reelscope.operators.view import dedupe_reviews, review_view

PER_PAGE = 6
SENTIMENTS = ("positive", "negative")
SPOILER_FILTERS = ("with", "without")
ORDERS = ("longest", "shortest")


def is_label(sentiment: Column | str, label: str) -> Column:
    col = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return F.coalesce(col == F.lit(label), F.lit(False))


def filter_label(view: DataFrame, label: str) -> DataFrame:
    """Rows labelled exactly ``label`` (case and spaces matter)."""
    return view.filter(F.col("sentiment") == F.lit(label))


def with_spoiler_score(view: DataFrame) -> DataFrame:
    return view.withColumn("spoiler_score", spoiler_score("review"))


def filter_spoilers(view: DataFrame, with_spoilers: bool = True) -> DataFrame:
    """Score above 0 (``with_spoilers``) or 0 and below; the two partition the view."""
    scored = with_spoiler_score(view)
    cond = F.col("spoiler_score") > 0
    return scored.filter(cond if with_spoilers else ~cond)


def search_reviews(view: DataFrame, term: str | None) -> DataFrame:
    """Reviews containing ``term`` literally as a whole word or phrase."""
    return view.filter(matches_all_terms("review", [term]))


def refine_search(view: DataFrame, terms: Sequence[str | None]) -> DataFrame:
    """Reviews matching every non-empty term; term order does not matter."""
    return view.filter(matches_all_terms("review", terms))


def search_reviews_regex(view: DataFrame, pattern: str | None) -> DataFrame:
    """Reviews matching a user-written Java regex between word boundaries."""
    return view.filter(matches_regex("review", pattern))


def browse_predicate(text: Column | str = "review", sentiment_col: Column | str = "sentiment",
                     sentiment: str | None = None, spoilers: str | None = None,
                     terms: Sequence[str | None] | None = None) -> Column:
    """One predicate for any combination of browse filters."""
    if sentiment is not None and sentiment not in SENTIMENTS:
        raise ValueError(f"sentiment must be one of {SENTIMENTS} or None")
    if spoilers is not None and spoilers not in SPOILER_FILTERS:
        raise ValueError(f"spoilers must be one of {SPOILER_FILTERS} or None")
    cond = F.lit(True)
    if sentiment is not None:
        cond = cond & is_label(sentiment_col, sentiment)
    if spoilers is not None:
        positive_score = spoiler_score(text) > 0
        cond = cond & (positive_score if spoilers == "with" else ~positive_score)
    if terms:
        cond = cond & matches_all_terms(text, terms)
    return cond


def browse_view(reviews: DataFrame, sentiment: str | None = None, spoilers: str | None = None,
                terms: Sequence[str | None] | None = None) -> DataFrame:
    """The filtered view (unordered): review_id, review, sentiment."""
    return review_view(
        reviews, where=browse_predicate("review", "sentiment", sentiment, spoilers, terms))


def browse_reviews(reviews: DataFrame, sentiment: str | None = None,
                   spoilers: str | None = None, terms: Sequence[str | None] | None = None,
                   order: str | None = None) -> DataFrame:
    """Every qualifying review with its 1-based position in the chosen order.

    Only ids and lengths are sorted and numbered; the texts join their positions afterwards.
    """
    positions = browse_positions(reviews, sentiment, spoilers, terms, order)
    view = browse_view(reviews, sentiment, spoilers, terms)
    return view.join(positions.select("review_id", "position"), "review_id").select(
        "review_id", "review", "sentiment", "position")


def browse_positions(reviews: DataFrame, sentiment: str | None = None,
                     spoilers: str | None = None, terms: Sequence[str | None] | None = None,
                     order: str | None = None) -> DataFrame:
    """review_id, review_length and 1-based position of every review in a browse view."""
    keys = _length_keys(reviews, _filters(sentiment, spoilers, terms))
    return number_rows(keys, _length_order(order)).select("review_id", "review_length", "position")


def _filters(sentiment: str | None, spoilers: str | None,
             terms: Sequence[str | None] | None) -> Column | None:
    """The browse predicate over rows of the log, or None without any filter."""
    if sentiment is None and spoilers is None and not terms:
        return None
    return browse_predicate(view_text("review"), "sentiment", sentiment, spoilers, terms)


def _length_keys(reviews: DataFrame, where: Column | None) -> DataFrame:
    """``(review_id, review_length)`` once per qualifying review.

    The length is computed before deduplication, so the shuffle carries
    two numbers per review instead of its text.
    """
    text = view_text("review")
    rows = reviews if where is None else reviews.filter(where)
    return dedupe_reviews(rows.select("review_id", review_length(text).alias("review_length")))


def _length_order(order: str | None) -> list[Column]:
    if order is None:
        return [F.col("review_id").asc()]
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS} or None")
    first = F.col("review_length").desc() if order == "longest" else F.col("review_length").asc()
    return [first, F.col("review_id").asc()]


def order_by_length(reviews: DataFrame, longest: bool = True) -> DataFrame:
    """review_id, review_length and position (1 = longest or shortest)."""
    return browse_positions(reviews, order="longest" if longest else "shortest")


def with_texts(reviews: DataFrame, page: DataFrame) -> DataFrame:
    """Attach cleaned text and label to the ids of a page.

    A page has a row limit, so Spark knows its size: it broadcasts an ordinary
    page, and the log is only scanned, and shuffles for a page that is too large.
    """
    joined = reviews.join(page, "review_id").select(
        *page.columns, view_text("review").alias("review"), "sentiment")
    return dedupe_reviews(joined)


def paginate(reviews: DataFrame, page: int, per_page: int = PER_PAGE,
             order: str | None = "longest", sentiment: str | None = None,
             spoilers: str | None = None,
             terms: Sequence[str | None] | None = None) -> DataFrame:
    """One page of a browse view, numbered from 1, with overall positions.

    Output: review_id, review, sentiment, review_length, position. A page is a
    top-k over ids and lengths that keeps ``page * per_page`` candidates per
    partition; to go deep into a large view, follow :func:`seek_next_page`,
    whose cost doesn't grow, or number it once with :func:`browse_positions`.
    A page past the end is empty.
    """
    if page < 1:
        raise ValueError("page numbers start at 1")
    if per_page < 1:
        raise ValueError("per_page must be positive")
    keys = _length_keys(reviews, _filters(sentiment, spoilers, terms))
    top = number_top(keys, _length_order(order), per_page, (page - 1) * per_page)
    top = top.withColumn("position", F.col("position").cast("long"))
    return with_texts(reviews, top).select(
        "review_id", "review", "sentiment", "review_length", "position")


def seek_next_page(reviews: DataFrame, last_length: int, last_review_id: int,
                   per_page: int = PER_PAGE) -> DataFrame:
    """The page after ``(last_length, last_review_id)`` in longest-first order.

    Keyset paging: a filter past the last row seen, then a top-k of
    ``per_page``. Cost does not grow with the page depth.
    """
    length = review_length(view_text("review"))
    after = (length < F.lit(last_length)) | (
        (length == F.lit(last_length)) & (F.col("review_id") > F.lit(last_review_id)))
    ranked = number_top(_length_keys(reviews, after), _length_order("longest"), per_page,
                        name="rank")
    return ranked.select("review_id", "review_length", F.col("rank").cast("long"))


def pages_for(n: Column, per_page: int = PER_PAGE) -> Column:
    """Pages needed for ``n`` rows, rounded up; 0 for none."""
    return F.floor((n + F.lit(per_page - 1)) / F.lit(per_page)).cast("long")


def browse_flags(reviews: DataFrame, sentiment: str | None = None, spoilers: str | None = None,
                 terms: Sequence[str | None] | None = None) -> DataFrame:
    """``(review_id, qualifies, is_positive, is_negative)`` once per review.

    Computed on the raw log and deduplicated afterwards, so the shuffle
    carries a key and three booleans instead of the review text.
    """
    text = view_text("review")
    flags = reviews.select(
        "review_id",
        browse_predicate(text, "sentiment", sentiment, spoilers, terms).alias("qualifies"),
        is_label("sentiment", "positive").alias("is_positive"),
        is_label("sentiment", "negative").alias("is_negative"),
    )
    return dedupe_reviews(flags)


def sentiment_counts(reviews: DataFrame, sentiment: str | None = None,
                     spoilers: str | None = None,
                     terms: Sequence[str | None] | None = None) -> DataFrame:
    """One row: total, positive and negative counts of a browse view."""
    flags = browse_flags(reviews, sentiment, spoilers, terms).filter("qualifies")
    return flags.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("is_positive").alias("positive"),
        F.count_if("is_negative").alias("negative"),
    )


def page_count(reviews: DataFrame, per_page: int = PER_PAGE, sentiment: str | None = None,
               spoilers: str | None = None,
               terms: Sequence[str | None] | None = None) -> DataFrame:
    """One row: n_reviews in the view and the pages they fill."""
    counts = sentiment_counts(reviews, sentiment, spoilers, terms)
    return counts.select(F.col("total").alias("n_reviews"),
                         pages_for(F.col("total"), per_page).alias("pages"))


def view_summary(reviews: DataFrame, sentiment: str | None = None,
                 spoilers: str | None = "with", terms: Sequence[str | None] | None = None,
                 per_page: int = PER_PAGE) -> DataFrame:
    """One row: total, positive, negative and pages of a browse view."""
    counts = sentiment_counts(reviews, sentiment, spoilers, terms)
    return counts.withColumn("pages", pages_for(F.col("total"), per_page))


def view_counts_grid(reviews: DataFrame, per_page: int = PER_PAGE) -> DataFrame:
    """Counts and pages for all nine sentiment x spoiler filter pairs.

    One pass: each review adds to the cells it belongs to, computed as
    conditional counts of a single aggregate, then unpivoted to nine rows.
    """
    text = view_text("review")
    flags = dedupe_reviews(reviews.select(
        "review_id",
        is_label("sentiment", "positive").alias("pos"),
        is_label("sentiment", "negative").alias("neg"),
        (spoiler_score(text) > 0).alias("spo"),
    ))
    sentiment_cells = {"all": F.lit(True), "positive": F.col("pos"), "negative": F.col("neg")}
    spoiler_cells = {"all": F.lit(True), "with": F.col("spo"), "without": ~F.col("spo")}
    aggs = []
    names = []
    for s_name, s_cond in sentiment_cells.items():
        for p_name, p_cond in spoiler_cells.items():
            alias = f"{s_name}__{p_name}"
            aggs.append(F.count_if(s_cond & p_cond).alias(alias))
            names.append((s_name, p_name, alias))
    wide = flags.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("sentiment_filter"), F.lit(p).alias("spoiler_filter"),
                 F.col(a).alias("n_reviews"))
        for s, p, a in names
    ])).alias("cell")).select("cell.*")
    return stacked.withColumn("pages", pages_for(F.col("n_reviews"), per_page))


def export_view_pages(reviews: DataFrame, sentiment: str | None = None,
                      spoilers: str | None = None, terms: Sequence[str | None] | None = None,
                      order: str | None = "longest", per_page: int = PER_PAGE) -> DataFrame:
    """Every review of a view with its page and slot for a static export."""
    numbered = browse_positions(reviews, sentiment, spoilers, terms, order)
    page = F.floor((F.col("position") - 1) / F.lit(per_page)).cast("long") + 1
    return numbered.select(
        "review_id",
        page.alias("page"),
        (F.col("position") - (page - 1) * per_page).cast("int").alias("slot"),
    )


def length_profile(reviews: DataFrame, percents: Sequence[int], k: int = 1000) -> DataFrame:
    """scope, percent, length_est: lengths that ``percent`` % of a scope's reviews don't exceed.

    One pass of quantile sketches over lengths; at k = 1000 their error in rank is
    about 0.3 %. Scopes are ``all``, ``positive`` and ``negative``; one without
    reviews has no rows.
    """
    lengths = dedupe_reviews(reviews.select("review_id", "sentiment", F.length(view_text("review")).cast("long").alias("length")))
    scopes = F.array_compact(F.array(F.lit("all"), *[F.when(is_label("sentiment", s), F.lit(s)) for s in ("positive", "negative")]))
    sketches = lengths.select(F.explode(scopes).alias("scope"), "length").groupBy("scope").agg(
        F.kll_sketch_agg_bigint("length", k).alias("sketch"))
    return sketches.select("scope", F.explode(F.array(*[
        F.struct(F.lit(p).alias("percent"), F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias("length_est"))
        for p in percents
    ])).alias("q")).select("scope", "q.percent", "q.length_est")
