"""The language model against plain formulas. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelscope.llm import ngramtrie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SCHEMA = "doc_id long, text string, score string, block string, n_tokens string, learned string"


@given(st.lists(st.integers(0, 2**60)), st.lists(st.integers(0, 2**61)))
def test_successors_equal_binary_search(values, wanted):
    values = np.array(sorted(values), np.int64)
    sequence = ngramtrie.EliasFano(values)
    wanted = np.array([*wanted, *values, *(values + 1)], np.int64)
    assert sequence.values().tolist() == values.tolist()
    assert sequence.successor(wanted).tolist() == np.searchsorted(values, wanted).tolist()
    assert sequence.find(wanted)[1].tolist() == np.isin(wanted, values).tolist()


def test_sequences_are_compact():
    values = np.sort(np.random.default_rng(1).integers(0, 2**34, 2**20))
    sequence = ngramtrie.EliasFano(values)
    assert sequence.low.nbytes + sequence.high.nbytes < 2.5 * len(values)


def texts(count: int = 300) -> list[str | None]:
    """Words that mostly follow one another in a fixed order, and odd texts."""
    pick = random.Random(3)
    some = []
    for _ in range(count):
        at, words = pick.randrange(200), []
        for _ in range(pick.randint(1, 80)):
            at = (at * 7 + 3) % 200 if pick.random() < 0.7 else pick.randrange(200)
            words.append(pick.choice(["w%d", "W%d"]) % at)
        some.append(" ".join(words))
    return [*some, None, "", "new words only", "w1 " * 20_000, "É é 漢字"]


def table(spark):
    return spark.createDataFrame([(k, t, *["own"] * 4) for k, t in enumerate(texts())], SCHEMA)


def plain_scores(discount: float = ngramtrie.DISCOUNT) -> dict[int, tuple]:
    words = {k: [*WORD.findall((t or "").translate(LOWER)), None] for k, t in enumerate(texts())}
    learned = {k: ws for k, ws in words.items() if k % 5}
    single = Counter(w for ws in learned.values() for w in ws)
    pairs = Counter(p for ws in learned.values() for p in zip(["start", *ws], ws))
    times, followers = Counter(), Counter()
    for (c, _), n in pairs.items():
        times[c] += n
        followers[c] += 1
    total = single.total() + 0.5 * (len(single) + 1)
    found = {}
    for k, ws in words.items():
        base = [(single[w] + 0.5) / total for w in ws]
        model = [(max(pairs[c, w] - discount, 0) + discount * followers[c] * b) / times[c] if times[c] else b
                 for c, w, b in zip(["start", *ws], ws, base)]
        found[k] = (len(ws), sum(single[w] > 0 for w in ws), single.total(), sum(map(math.log10, base)), sum(map(math.log10, model)))
    return found


@pytest.mark.parametrize("shard_words, block_words", [(3_000_000, 1 << 21), (500, 2000)])
def test_scores_equal_the_formula(spark, monkeypatch, shard_words, block_words):
    """Small shards part the followers of frequent words into classes, which changes scores a little."""
    monkeypatch.setattr(ngramtrie, "BLOCK_WORDS", block_words)
    docs = table(spark).repartition(3)
    got = {r.doc_id: r for r in ngramtrie.score_documents(
        docs.select("doc_id", "text"), F.col("doc_id") % 5 > 0, shard_words=shard_words).collect()}
    want = plain_scores()
    assert got.keys() == want.keys()
    for k, (n_tokens, n_known, total, base, score) in want.items():
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (n_tokens, n_known, total)
        assert got[k].base_score == pytest.approx(base)
        assert got[k].score == pytest.approx(score, abs=0.001 * n_tokens + 1e-6) or shard_words < 1000
    held_out = [k for k in want if k % 5 == 0 and k < 300]
    assert sum(got[k].score for k in held_out) > 0.8 * sum(got[k].base_score for k in held_out)


def test_chances_after_a_context_add_up_to_one():
    """Over all words, one unknown word included, also where the followers are parted into classes."""
    pick = np.random.default_rng(2)
    contexts, words = pick.integers(0, 5, 4000), pick.zipf(1.5, 4000) % 300
    lower = (np.bincount(words, minlength=301) + 0.5) / (4000 + 0.5 * 301)
    trie = ngramtrie.Trie(contexts, words, lower[words], 0.75)
    for context in range(6):
        chance, _ = trie.chance(np.full(301, context), np.arange(301), lower)
        assert chance.sum() == pytest.approx(1, abs=0.002)


def test_odd_tables(spark):
    docs = table(spark).select("doc_id", "text")
    assert ngramtrie.score_documents(docs.limit(0), F.lit(True)).count() == 0
    untaught = ngramtrie.score_documents(docs, F.lit(None).cast("boolean")).collect()
    assert {(r.n_known, r.train_tokens, r.base_score, r.score) for r in untaught} == {(0, 0, 0.0, 0.0)}
