"""Raw CSV export lines: parse, drop headers, quarantine bad lines.

Export files are ``text,label`` per line with the label after the *last*
comma; texts may contain commas and quotes and are not CSV-unquoted (a
CSV reader would split unquoted commas and keep repeated headers). Lines
arrive as a table with one row per physical line, so parsing is a
projection and every file is processed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.functions.text import clean_breaks
from reelscope.operators.numbering import number_rows
from reelscope.session import written

HEADER = "review,sentiment"
LABELS = ("positive", "negative")


def strip_cr(value: Column | str) -> Column:
    """Remove one trailing carriage return (CRLF exports)."""
    col = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(col, "\r\\z", "")


def split_at_last_comma(value: Column | str) -> tuple[Column, Column]:
    """``(text, label)``: text before the last comma and label after it.

    Without a comma the whole value is the text and the label is null.
    """
    col = F.col(value) if isinstance(value, str) else value
    has_comma = F.instr(col, ",") > 0
    text = F.when(has_comma, F.regexp_replace(col, ",[^,]*\\z", "")).otherwise(col)
    label = F.when(has_comma, F.substring_index(col, ",", -1))
    return text, label


def _lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("stored_value", F.col("value")).withColumn("value", strip_cr("value"))


def read_reviews(lines: DataFrame) -> DataFrame:
    """line_id, review, sentiment for every line, headers included."""
    text, label = split_at_last_comma("value")
    return _lines(lines).select("line_id", text.alias("review"), label.alias("sentiment"))


def apply_header(lines: DataFrame) -> DataFrame:
    """Lines without any ``review,sentiment`` header, wherever it occurs."""
    return _lines(lines).where(F.col("value") != F.lit(HEADER)).select(
        "line_id", "file_name", "line_no", "value")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines split into review and sentiment, breaks cleaned.

    Keeps line_id, file_name, line_no and the cleaned value for callers
    that assign ids or quarantine.
    """
    body = _lines(lines).where(F.col("value") != F.lit(HEADER))
    text, label = split_at_last_comma("value")
    return body.select(
        "line_id", "file_name", "line_no", "value", "stored_value",
        clean_breaks(text).alias("review"), label.alias("sentiment"),
        (F.instr("value", ",") > 0).alias("has_comma"),
    )


# review_id = file ordinal in the upper bits, line number in the lower 32.
LINE_BITS = 32


def line_review_id(file_ordinal: Column, line_no: Column) -> Column:
    """A unique, stable id from the file's ordinal and the line number."""
    return F.shiftleft(file_ordinal.cast("long"), LINE_BITS) + line_no


def file_ordinals(file_names: DataFrame, start: int = 0) -> DataFrame:
    """file_name -> ordinal (start + 1, start + 2, ... in name order)."""
    names = file_names.select("file_name").distinct()
    numbered = number_rows(names, [F.col("file_name").asc()], "_n")
    return written(
        numbered.select("file_name", (F.col("_n") + F.lit(start)).cast("long").alias("file_ordinal")), "file_ordinals")


def with_review_ids(parsed: DataFrame, ordinals: DataFrame) -> DataFrame:
    """Attach review_id from the file ordinals (one row per file)."""
    joined = parsed.join(ordinals, "file_name")
    too_long = F.col("line_no") >= F.lit(1 << LINE_BITS)
    return joined.withColumn(
        "review_id",
        F.when(too_long, F.raise_error(F.lit("line number does not fit the review id")))
        .otherwise(line_review_id(F.col("file_ordinal"), F.col("line_no"))),
    )


def ingest_review_files(lines: DataFrame) -> DataFrame:
    """review_id, file_name, line_no, review, sentiment for every non-header line."""
    parsed = parse_lines(lines)
    ordinals = file_ordinals(parsed)
    return with_review_ids(parsed, ordinals).select(
        "review_id", "file_name", "line_no", "review", "sentiment")


def line_problems() -> Column:
    """Reason a parsed line is quarantined, or null if it is accepted."""
    return (
        F.when(~F.col("has_comma"), F.lit("no_comma"))
        .when(~F.coalesce(F.col("sentiment").isin(*LABELS), F.lit(False)), F.lit("bad_label"))
    )


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """line_id, file_name, line_no, value (as stored), reason of failing lines."""
    parsed = parse_lines(lines).withColumn("reason", line_problems())
    return parsed.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", F.col("stored_value").alias("value"), "reason")


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Parsed non-header lines that pass every check."""
    return parse_lines(lines).withColumn("reason", line_problems()).where(F.col("reason").isNull())


def merge_repeated_lines(lines: DataFrame) -> DataFrame:
    """Each distinct (review, sentiment) of the non-header lines once, at its first line, with n_lines.

    First is the smallest file name, then line number, then line id. Exports
    that overlap thus give each review once. Repeats combine map-side, so a line
    found in every export meets in one task as a few rows.
    """
    first = F.min(F.struct("file_name", "line_no", "line_id")).alias("first")
    merged = parse_lines(lines).groupBy("review", "sentiment").agg(first, F.count(F.lit(1)).alias("n_lines"))
    return merged.select("first.line_id", "first.file_name", "first.line_no", "review", "sentiment", "n_lines")
