"""Column expressions for review text.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage code generation on the JVM and
never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The double line-break tag that review sites put between paragraphs.
DOUBLE_BREAK = "<br /><br />"

# A "word character" for search boundaries: a Unicode letter, a Unicode
# digit or numeral, or the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"

# A complete run of word characters, or of other characters.
RUNS = WORD_CHAR + "+|[^" + WORD_CHAR[1:-1] + "]+"

# Separators for word statistics: Unicode White_Space plus the four ASCII
# information separators U+001C..U+001F, which plain-text splitters also
# treat as whitespace.
_WHITESPACE_CLASS = r"\s\x{1c}-\x{1f}"
WHITESPACE_RUN = r"(?U)[" + _WHITESPACE_CLASS + r"]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_breaks(review: Column | str) -> Column:
    """Replace every exact ``<br /><br />`` with one space; null stays null.

    Occurrences are replaced left to right without overlap. A lone
    ``<br />`` and other spellings are left alone.
    """
    return F.replace(_col(review), F.lit(DOUBLE_BREAK), F.lit(" "))


def view_text(review: Column | str) -> Column:
    """The text every browse, word and model operator works on.

    Double breaks become a space and a missing review becomes ''.
    """
    return F.coalesce(clean_breaks(review), F.lit(""))


def review_length(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(text))


def spoiler_score(text: Column | str) -> Column:
    """Spoiler mentions minus "no spoiler" promises, ignoring case.

    Both are plain substring counts without word boundaries, so
    ``spoiler-free`` scores 1 and ``casino spoiler`` scores 0.
    """
    upper = F.upper(_col(text))
    return (
        F.regexp_count(upper, F.lit("SPOILER"))
        - F.regexp_count(upper, F.lit("NO SPOILER"))
    ).cast("int")


def _is_word_char(ch: Column) -> Column:
    return ch.rlike("^" + WORD_CHAR + "$")


def literal_term_regex(term: Column | str) -> Column:
    """Java regex that finds ``term`` literally between word boundaries.

    A boundary sits where exactly one side is a word character and text
    edges count as non-word. Whether the boundary wants a word or a
    non-word neighbour therefore depends on the term's own first and last
    character; lookarounds spell that out. The one for the left side comes
    after the term, so that it runs where the term occurs and not at every
    character. Matching ignores case with
    Unicode case folding. Works for a literal term and for a column of
    terms (then the pattern is built per row).
    """
    term = _col(term)
    first = F.substring(term, 1, 1)
    last = F.substring(term, -1, 1)
    before = F.when(_is_word_char(first), F.lit("(?<!" + WORD_CHAR)).otherwise(
        F.lit("(?<=" + WORD_CHAR)
    )
    after = F.when(_is_word_char(last), F.lit("(?!" + WORD_CHAR + ")")).otherwise(
        F.lit("(?=" + WORD_CHAR + ")")
    )
    quoted = F.concat(
        F.lit(r"\Q"), F.replace(term, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")
    )
    return F.concat(F.lit("(?iu)"), quoted, before, quoted, F.lit(")"), after)


def matches_term(text: Column | str, term: str | None) -> Column:
    """True where ``text`` contains ``term`` as a whole word or phrase.

    The term is literal: ``|``, ``(`` and ``.`` are plain characters. An
    empty or missing term matches everything. For a literal term Catalyst
    folds the pattern into a constant, so it is compiled once.
    """
    if term is None or term == "":
        return F.lit(True)
    return F.regexp_like(_col(text), literal_term_regex(F.lit(term)))


def matches_all_terms(text: Column | str, terms) -> Column:
    """Conjunction of :func:`matches_term`; empty or null terms are ignored."""
    cond = F.lit(True)
    for term in terms or []:
        if term:
            cond = cond & matches_term(text, term)
    return cond


def matches_regex(text: Column | str, pattern: str | None) -> Column:
    """User regex between ``\\b`` boundaries, ignoring case, Unicode-aware.

    The pattern is inserted unescaped and ungrouped, so ``cat|dog`` also
    matches ``catalog``. An empty or missing pattern matches everything.
    """
    if pattern is None or pattern == "":
        return F.lit(True)
    return _col(text).rlike(r"(?iU)\b" + pattern + r"\b")


def word_pieces(text: Column | str) -> Column:
    """Whitespace-separated pieces of the text, empty pieces dropped."""
    return F.filter(F.split(_col(text), WHITESPACE_RUN), lambda p: p != "")


def normalize_word(piece: Column | str) -> Column:
    """Lower-case a piece and delete every character but a-z and 0-9."""
    return F.regexp_replace(F.lower(_col(piece)), "[^a-z0-9]+", "")


def word_tokens(text: Column | str) -> Column:
    """Normalized words of a text, in order, repeats kept.

    Equivalent to splitting at whitespace runs, normalizing each piece
    with :func:`normalize_word` and dropping empty results, but done as
    one delete and one split over the whole text: deleting all characters
    that are neither a-z, 0-9 nor whitespace leaves only word characters
    and separators behind.
    """
    kept = F.regexp_replace(
        F.lower(_col(text)), "(?U)[^a-z0-9" + _WHITESPACE_CLASS + "]+", ""
    )
    return F.filter(F.split(kept, "[^a-z0-9]+"), lambda w: w != "")


def model_tokens(text: Column | str) -> Column:
    """Lower-cased maximal runs of ASCII letters, digits and underscore.

    Column form of the sentiment model's tokenizer (split at ``\\W`` after
    lower-casing), for use outside a fitted pipeline.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit("[a-z0-9_]+"), 0)


def search_fold(text: Column | str) -> Column:
    """Case-folded form used to compare search tokens.

    Upper- then lower-casing maps every character that case-insensitive
    matching treats as equal (such as the long s and ``s``, or final and
    medial sigma) to one form; the dotted capital I is mapped first
    because its lower case is two characters. Lower-casing a capital sigma gives
    its final form at the end of a word only, so that is mapped last.
    """
    one_letter = F.replace(_col(text), F.lit("İ"), F.lit("I"))
    return F.replace(F.lower(F.upper(one_letter)), F.lit("ς"), F.lit("σ"))


def search_tokens(text: Column | str) -> Column:
    """Distinct runs of word characters in the case-folded text."""
    return F.array_distinct(
        F.regexp_extract_all(search_fold(text), F.lit(WORD_CHAR + "+"), 0)
    )


def word_starts(text: Column | str) -> Column:
    """Where each run of word characters starts, in code points from 1.

    Every word character becomes a ``w``, and all but the first of a word are
    then blanked out; the places of those left are read off in one pass. Java
    looks back by half a character outside the basic plane, so the second
    step needs the plain letters of the first.
    """
    firsts = F.regexp_replace(F.regexp_replace(_col(text), WORD_CHAR, "w"), "(?<=w)w", " ")
    return F.array_compact(F.transform(F.split(firsts, ""), lambda char, at: F.when(char == "w", at + 1)))
