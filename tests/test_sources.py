"""Export-line parsing, header removal, quarantine and file ingest
(all lines are made up for the tests)."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelscope.operators import words
from reelscope.plans import storage
from reelscope.plans.ingest import IncrementalFileIngest
from reelscope.session import new_work_path
from reelscope.sources import export_files, export_lines

LINE_SCHEMA = "line_id long, file_name string, line_no long, value string"


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def parsed(spark, values):
    rows = [(i, "f.csv", i, v) for i, v in enumerate(values, 1)]
    out = export_lines.read_reviews(lines_df(spark, rows)).orderBy("line_id").collect()
    return [(r.review, r.sentiment) for r in out]


def test_split_at_last_comma(spark):
    assert parsed(spark, [
        "plain,positive",
        "one, two,negative",
        '"a, b ""c""",positive',
        ",negative",
        "x,",
        "nocomma",
        "crlf,positive\r",
        "two crs,negative\r\r",
    ]) == [
        ("plain", "positive"),
        ("one, two", "negative"),
        ('"a, b ""c"""', "positive"),
        ("", "negative"),
        ("x", ""),
        ("nocomma", None),
        ("crlf", "positive"),
        ("two crs", "negative\r"),
    ]


def test_headers_are_dropped_wherever_they_occur(spark):
    rows = [(1, "a.csv", 1, "review,sentiment"), (2, "a.csv", 2, "good,positive"),
            (3, "a.csv", 3, "review,sentiment\r"), (4, "a.csv", 4, "Review,Sentiment"),
            (5, "a.csv", 5, "")]
    kept = export_lines.apply_header(lines_df(spark, rows)).orderBy("line_id").collect()
    assert [(r.line_id, r.value) for r in kept] == [(2, "good,positive"), (4, "Review,Sentiment"), (5, "")]


def test_quarantine_reasons_and_stored_values(spark):
    rows = [(1, "a.csv", 1, "review,sentiment"), (2, "a.csv", 2, "fine,positive\r"),
            (3, "a.csv", 3, "no comma here"), (4, "a.csv", 4, "odd label, Positive"),
            (5, "a.csv", 5, "empty label,"), (6, "a.csv", 6, "Review,Sentiment")]
    bad = export_lines.quarantine_bad_lines(lines_df(spark, rows)).orderBy("line_id").collect()
    assert [(r.line_id, r.reason, r.value) for r in bad] == [
        (3, "no_comma", "no comma here"), (4, "bad_label", "odd label, Positive"),
        (5, "bad_label", "empty label,"), (6, "bad_label", "Review,Sentiment")]
    good = export_lines.accepted_lines(lines_df(spark, rows)).collect()
    assert [(r.review, r.sentiment) for r in good] == [("fine", "positive")]


def test_ingest_assigns_unique_stable_ids_and_cleans_breaks(spark):
    rows = [(1, "b.csv", 1, "review,sentiment"), (2, "b.csv", 2, "x<br /><br />y,positive"),
            (3, "a.csv", 1, "same,negative"), (4, "b.csv", 3, "same,negative")]
    out = export_lines.ingest_review_files(lines_df(spark, rows)).collect()
    assert len(out) == 3 and len({r.review_id for r in out}) == 3
    by_key = {(r.file_name, r.line_no): r for r in out}
    assert by_key[("b.csv", 2)].review == "x y"
    assert by_key[("a.csv", 1)].review_id == (1 << 32) + 1
    assert by_key[("b.csv", 3)].review_id == (2 << 32) + 3


def test_incremental_ingest_loads_each_file_once(spark):
    rows = [(i, f"f{i % 3}.csv", i, f"text {i},positive") for i in range(1, 31)]
    rows += [(100 + i, f"f{i}.csv", 0, "review,sentiment") for i in range(3)]
    lines = lines_df(spark, rows)
    loader = IncrementalFileIngest(spark, new_work_path(spark, "ingest_test"))
    assert loader.run(lines.where(F.col("file_name") == "f1.csv")) == 1
    first_ids = {(r.file_name, r.line_no): r.review_id for r in loader.table().collect()}
    assert loader.run(lines) == 2
    assert loader.run(lines) == 0
    table = loader.table().collect()
    assert len(table) == 30
    assert len({(r.file_name, r.line_no) for r in table}) == 30
    assert len({r.review_id for r in table}) == 30
    for r in table:
        if (r.file_name, r.line_no) in first_ids:
            assert first_ids[(r.file_name, r.line_no)] == r.review_id


def test_incremental_ingest_loads_a_half_written_file_again(spark):
    """A run that stopped while copying its files leaves no trace in the table."""
    lines = lines_df(spark, [(i, f"g{i % 2}.csv", i, f"t{i},negative") for i in range(1, 11)])
    loader = IncrementalFileIngest(spark, new_work_path(spark, "ingest_partial"))
    assert loader.run(lines.where("file_name = 'g0.csv'")) == 1
    before = {(r.file_name, r.line_no): r.review_id for r in loader.table().collect()}
    # Made up for the test: some rows of g1.csv arrived, the success marker did not.
    version = storage.new_version()
    files = spark.createDataFrame([("g1.csv", 2)], "file_name string, file_ordinal long")
    storage.publish(files, f"{loader.target}/files", version=version)
    part = storage.publish(loader.table().limit(2).withColumn("file_name", F.lit("g1.csv")),
                           f"{loader.target}/reviews", version=version)
    os.remove(part.replace("file:", "") + "/_SUCCESS")
    assert len(loader.table().collect()) == 5
    assert loader.run(lines) == 1
    after = {(r.file_name, r.line_no): r.review_id for r in loader.table().collect()}
    assert len(after) == loader.table().count() == len(set(after.values())) == 10
    assert all(after[k] == v for k, v in before.items())


@pytest.mark.parametrize("value, want", [("a,b,c", ("a,b", "c")), (",", ("", ""))])
def test_split_helper(spark, value, want):
    text, label = export_lines.split_at_last_comma(F.lit(value))
    row = spark.range(1).select(text.alias("t"), label.alias("l")).first()
    assert (row.t, row.l) == want


def test_text_files_become_numbered_lines_also_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {"a 1+2.csv": ["review,sentiment"] + [f"text {i},positive" for i in range(500)],
             "b.csv": ["review,sentiment\r", "crlf,negative\r", ""], "empty.csv": []}
    for name, values in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("".join(v + "\n" for v in values))
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = export_files.read_export_lines(spark, folder)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    got = lines.collect()
    assert len({r.line_id for r in got}) == len(got) == 504
    assert {(r.file_name, r.line_no): r.value for r in got} == {
        (name, i): v for name, values in files.items() for i, v in enumerate(values, 1)}
    reviews = export_lines.ingest_review_files(lines)
    assert reviews.where("sentiment = 'positive'").count() == 500


def test_stop_list_file(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "stops.txt")
    with open(path, "w") as f:
        f.write("the\n\n of\r\nthe\n")
    entries = export_files.read_stop_words(spark, path)
    assert [r.word for r in entries.collect()] == ["the", "", " of\r", "the"]
    assert {r.word for r in words.stop_set(entries).collect()} == {"the", "", " of\r"}
