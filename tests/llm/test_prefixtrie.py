"""The tree of shared beginnings against a plain Python tree. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from reelscope.llm import prefixtrie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in children for n in below),
                     sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


def table(spark, conversations):
    rows = [(c, k, role or None, text or None, "own", "own") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def made_up(count: int, longest: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    pick = random.Random(seed)
    found: dict[int, list[tuple[str, str]]] = {}
    for c in range(count):
        start = list(pick.choice(list(found.values()))) if found and pick.random() < 0.8 else []
        turns = start[: pick.randint(0, len(start))] + [
            (pick.choice(["user", "assistant", ""]), pick.choice(["yes", "no it is", "", " tell\tme more "])) for _ in range(pick.randint(0, longest))]
        found[c * 7 - 20] = turns
    return found


@pytest.mark.parametrize("band, longest", [(2, 7), (3, 12), (16, 5), (4, 40)])
def test_trie_equals_a_plain_one(spark, monkeypatch, band, longest):
    monkeypatch.setattr(prefixtrie, "LISTED_IDS", 30)
    conversations = made_up(40, longest, band)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = prefixtrie.prefix_trie(table(spark, conversations), ids, band)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_trie(conversations)


def test_odd_rows(spark):
    """Null turns come first, rows without an id are left out, and equal rows are turns of their own."""
    rows = [(1, None, "user", "first", "", ""), (1, 0, "user", "then", "", ""), (1, 0, "user", "then", "", ""),
            (None, 0, "user", "lost", "", ""), (2, 5, "user", "first", "", "")]
    got = prefixtrie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {1: [("user", "first"), ("user", "then"), ("user", "then")], 2: [("user", "first")]}
    assert sorted(map(tuple, got), key=repr) == plain_trie(want)


def test_no_conversation_gives_no_node(spark):
    assert prefixtrie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_very_long_texts_and_many_copies(spark):
    text = "word " * 200_000
    conversations = {c: [("user", text), ("assistant", "ok")] for c in range(30)}
    got = prefixtrie.prefix_trie(table(spark, conversations)).collect()
    assert sorted(map(tuple, got), key=repr) == plain_trie(conversations)
