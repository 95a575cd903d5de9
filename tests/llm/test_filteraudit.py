"""Word numbers and the audit of filters against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelscope.llm import filteraudit, wordids

SCHEMA = "doc_id long, text string, lang string, source string, failed string, digest string, part string, A string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    pick = random.Random(5)
    some = [" ".join(pick.choice(["the", "The", "a", "film", "über", "漢字", *map(str, range(vocabulary))]) for _ in range(size))
            for size, vocabulary in [(250, 400), (250, 20), (199, 900), (200, 900), (900, 2000)] * 4]
    odd = [None, "", " \n", "A B C", "one | two", "word " * 60_000, "X" * 5000, some[0], some[0], some[0].upper(), some[3] + " $"]
    return [*some, *odd, *some[:3]]


def table(spark):
    rows = [(k, t, ["en", "de", None][k % 3], "web", *["own"] * 4) for k, t in enumerate(texts())]
    return spark.createDataFrame([*rows, (None, texts()[0], "en", "web", *["own"] * 4)], SCHEMA)


def plain_failed(text: str | None, seen_before: bool) -> str:
    text = text or ""
    found = WORD.findall(text)
    fails = {"A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": seen_before}
    return "".join(f for f, bad in fails.items() if bad)


def test_failed_filters_equal_plain_python(spark):
    want, seen = {}, set()
    for k, text in enumerate(texts()):
        want[k] = plain_failed(text, (text or "") in seen)
        seen.add(text or "")
    got = {r.doc_id: r.failed for r in filteraudit.failed_filters(table(spark)).collect()}
    assert got == {**want, None: plain_failed(texts()[0], False)}
    assert set("".join(want.values())) == set("ABCDE")


def test_every_order_is_worked_through(spark):
    labels = spark.createDataFrame([(k, k % 2 if k % 5 else None, int(k % 3 == 0)) for k in range(30)],
                                   "doc_id long, quality int, toxic int")
    got = filteraudit.audit_filters(table(spark), labels).collect()
    docs = [(r.lang or "", r.doc_id, r.failed) for r in filteraudit.failed_filters(table(spark)).collect()]
    marks = {r.doc_id: r for r in labels.collect()}
    want = {}
    for part in {d[0] for d in docs}:
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            gone: list = []
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[2]]
                left = [d for d in left if f not in d[2]]
                lost = [marks[d[1]] for d in out if d[1] in marks]
                want[part, "".join(order), step] = [
                    len(left), len(out), sum(f in d[2] for d in gone), sum(d[0] == part and d[2] == f for d in docs),
                    sum(m.quality == 1 for m in lost), sum(m.toxic == 1 for m in lost)]
                gone += out
                removed_by[f] += len(out)
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                want[part, "".join(order), step].append(removed_by[f])
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == want and len(got) == len(want)


def test_no_documents(spark):
    empty = table(spark).limit(0)
    assert filteraudit.audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_word_numbers_follow_words(spark, monkeypatch):
    """Equal words share a number over all blocks, others don't; counts are those of the counted documents."""
    monkeypatch.setattr(wordids, "BLOCK_WORDS", 300)
    docs = table(spark).where("doc_id is not null").repartition(3)

    def numbers(block, dictionary):
        ends = block.bounds[1:-1]
        return pa.table({"doc": block.docs, "ids": pa.array([list(x) for x in np.split(block.ids, ends)], pa.list_(pa.int64())),
                         "counts": pa.array([list(x) for x in np.split(block.counts, ends)], pa.list_(pa.int64()))})

    found, dictionary = wordids.with_word_ids(
        docs, numbers, "doc struct<doc_id:bigint>, ids array<long>, counts array<long>", keep=F.struct("doc_id"), counted=F.col("doc_id") % 2 == 0, ends=True)
    rows = {r.doc.doc_id: r for r in found.collect()}
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    words = {k: [*WORD.findall((t or "").translate(lower)), None] for k, t in enumerate(texts())}
    total = Counter(w for k, ws in words.items() if k % 2 == 0 for w in ws)
    number: dict = {}
    for k, ws in words.items():
        assert len(rows[k].ids) == len(ws) and rows[k].counts == [total[w] for w in ws]
        assert all(number.setdefault(w, i) == i for w, i in zip(ws, rows[k].ids, strict=True))
    assert len(set(number.values())) == len(number)
    assert dictionary.tokens.sum() == total.total() and dictionary.distinct.sum() == len(total)
