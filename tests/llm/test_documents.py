"""Operators on documents against brute force, round trips and odd rows.

All texts, ids, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import textwrap
import time
import zlib
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelscope.llm import chat, decontamination, htmltext, jobs, licenses, neardup, packing, quality, secretscan, toxicity, urlfilter
from reelscope.llm.groups import components
from reelscope.llm.wordhash import hash_words, text_bytes
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, score string, group string, secrets string"


def words(count: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6))) for _ in range(count)]


def documents(spark, texts):
    """Documents with ids 1, 2, ... and columns named like those of results."""
    rows = [(k, t, "en", "web", len(t or ""), "own", "own", "own", "own") for k, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    base = words(120, 1)
    near = [*base[:50], "changed", *base[51:]]
    return [" ".join(base), " ".join(base), " ".join(near), None, "", " \n\t ", "one", "One", "a b c", "É ß 漢字 \U0001f600",
            " ".join(words(20_000, 2)), "x" * 50_000, "same line\n" * 40, " ".join(["again"] * 60)]


def test_word_hashes_follow_words():
    texts = ["The cat sat", None, "", "the\x0bCAT's  the", "é É"]
    hashes, bounds, _ = hash_words(*text_bytes(pa.array(texts)))
    found = [w.translate({k: k + 32 for k in range(65, 91)}) for t in texts for w in WORD.findall(t or "")]
    assert np.diff(bounds).tolist() == [len(WORD.findall(t or "")) for t in texts]
    assert all((a == b) == (x == y) for (a, x), (b, y) in itertools.combinations(zip(found, hashes.tolist(), strict=True), 2))


def test_quality_counts_equal_brute_force(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in quality.judge(quality.measure(documents(spark, texts))).collect()}
    for k, text in enumerate(texts, 1):
        own, lines, windows, covered = WORD.findall(text or ""), [], {}, set()
        for line in (text or "").split("\n"):
            lines += [line] if WORD.search(line) else []
        for at in range(len(own) - 2):
            windows.setdefault(tuple(own[at : at + 3]), []).append(at)
        for places in windows.values():
            covered |= {p + q for p in places for q in range(3)} if len(places) > 1 else set()
        row = got[k]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(own) < 50 or 100 * len(covered) > 50 * len(own))
        assert not (row.base_failed and row.kept)


def test_quality_thresholds_follow_the_source(spark):
    """A source full of symbols sets its own standard; elsewhere the same text stands out."""
    plain = [" ".join(words(80, k)) for k in range(60)]
    marked = [" ".join(f"{w}#" for w in words(80, 100 + k)) for k in range(60)]
    rows = [(k, t, "en", "prose") for k, t in enumerate([*plain, marked[0]])] + [(100 + k, t, None, "code") for k, t in enumerate(marked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.quality_filter(docs).collect()}
    assert kept == {r[0] for r in rows} - {60}


def test_near_duplicates_equal_brute_force(spark):
    texts = odd_texts()
    base = words(150, 9)
    for seed in range(60):
        pick = random.Random(seed)
        texts.append(" ".join(pick.choice(["new", "other", "more"]) if pick.random() < 0.015 * (seed % 6) else w for w in base))
    sets = []
    for text in texts:
        own = WORD.findall((text or "").lower())
        sets.append({tuple(own[k : k + 4]) for k in range(max(1, len(own) - 3))} if own else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(documents(spark, texts), shingle=4).collect()}
    assert got == {k + 1: (len(sets[k]), root[k] + 1, root[k] == k) for k in range(len(texts))}


def test_dropping_near_duplicates_keeps_one_of_each_group(spark):
    text = " ".join(words(60, 3))
    docs = documents(spark, [text, text, None, "alone here"]).unionByName(documents(spark, [text]))
    assert sorted(r.doc_id for r in neardup.drop_near_duplicates(docs).collect()) == [1, 3, 4]


def test_near_duplicates_are_dropped_by_row(spark):
    copy, other, third = (" ".join(words(60, seed)) for seed in (3, 4, 5))
    docs = spark.createDataFrame([(1, copy), (2, copy), (2, other), (None, copy), (None, third), (3, copy)], "doc_id long, text string")
    assert {tuple(r) for r in neardup.drop_near_duplicates(docs).collect()} == {(1, copy), (2, other), (None, third)}


def test_components_of_chains_and_rings(spark):
    edges = [(k, k + 1) for k in range(40)] + [(50, 52), (51, 52), (51, 50), (60, 60)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {51: 50, 52: 50}


def test_leaks_with_other_values_are_found_where_they_are_consistent(spark):
    item = "A train leaves Boston at 40 km per hour and meets another train from Boston after 3 hours on the same long track"
    changed = item.replace("Boston", "Madrid").replace("40", "75").replace("3", "9")
    mixed = item.replace("from Boston", "from Madrid")
    around = " ".join(words(80, 5))
    docs = documents(spark, [f"{around} {item} {around}", f"{around}. {changed}", f"{around} {mixed}", around, None, "", item.upper()])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed_slots for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(got) >= {(1, 7), (2, 7)} and got[(1, 7)] == 0 and got[(2, 7)] >= 3
    assert not {(3, 7), (4, 7), (5, 7), (6, 7)} & set(got)
    assert {r.doc_id for r in decontamination.decontaminate(docs, benchmark).collect()} >= {3, 4, 5, 6}


def test_leaks_are_found_in_any_case(spark):
    items = ["A train leaves Boston at 40 km per hour and meets another train from Boston after 3 hours on the same long track",
             "Natalia sold clips to 48 of her friends in April, and then she sold half as many clips in May. How many clips did Natalia sell?"]
    copies = [f"so it goes. {case(item)} and so on" for item in items for case in (str.lower, str.upper, str.title)]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.changed_slots) for r in decontamination.find_leaks(documents(spark, copies), benchmark).collect()}
    assert got == {(k + 1, k // 3, 0) for k in range(6)}


def test_leaks_with_parallel_clauses_are_found(spark):
    item = "Tom has 3 apples, Ann has 4 apples, Bob has 5 apples. How many apples do they have together?"
    changed = item.replace("3", "6").replace("4", "8").replace("5", "9").replace("Ann", "Eve")
    docs = documents(spark, [f"so it goes. {item} and so on", f"{item} {item}", f"so it goes. {changed} and so on"])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: (r.found_percent, r.changed_slots) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {1: (100.0, 0), 2: (100.0, 0), 3: (100.0, 4)}


def test_short_questions_and_sums_are_found_in_longer_texts(spark):
    items = ["What is 12 + 7 + 5 ?", "Who wrote Hamlet?", "12 + 7 + 5 + 30 + 8 + 1 = ?", "What is 9?"]
    benchmark = spark.createDataFrame(enumerate(items), "item_id long, text string")
    docs = documents(spark, [*[f"so it goes. {item} and so on" for item in items], "so what is 13 + 7 + 5 ? Who wrote Macbeth?", "What is 8?"])
    got = {(r.doc_id, r.item_id, r.changed_slots) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(1, 0, 0), (2, 1, 0), (3, 2, 0), (4, 3, 0), (6, 3, 1)}


def test_packed_pieces_make_up_every_document(spark):
    from tokenizers import Tokenizer

    texts = [*odd_texts(), "it's <|endoftext|> A1b!! Straße…!!", "Σας ΟΔΟΣ. İstanbul x\x1cy"]
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer_path())
    rows = packing.pack(documents(spark, texts), jobs.word_tokenizer_path(), longest=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for k, text in enumerate(texts, 1):
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 256 and r.doc_tokens == len(ids) for r in own)


def test_conversations_round_trip(spark):
    turns = [
        (1, 1, "assistant", " hi <|end|> <\\|end|>\n"), (1, 0, "user", "<|turn|>user<|text|>x"), (1, 2, "assistant", ""), (1, 3, None, None),
        (None, 0, "assistant", "no id é漢\U0001f600  "), (2, 0, "user", "only"), (2, 0, "user", "only"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = {r.conv_id: r for r in chat.format_conversations(df, path).collect()}
    assert chat.parse(got[1].text) == [("user", turns[1][3]), ("assistant", turns[0][3]), ("assistant", ""), ("", "")]
    assert chat.parse(got[2].text) == [("user", "only")] * 2
    learned = {k: "".join(chat.masked_texts(r.text, list(zip(r.token_starts, r.token_ends, strict=True)), r.loss_mask)) for k, r in got.items()}
    assert learned == {1: turns[0][3], 2: "", None: turns[4][3]}


def test_licenses_in_other_spellings(spark):
    texts = ["Text.\n* LICENCED under the Apache Licence version 2.0 *\nmore", "Copyright 2020 Somebody\nReleased under the MIT License",
             "the MIT License was released", None, ""]
    got = {r.doc_id: (r.licenses, r.whole_text_license) for r in licenses.find_licenses(documents(spark, texts), licenses.known_licenses(spark)).collect()}
    assert got == {1: (["Apache-2.0"], None), 2: (["MIT"], "MIT"), 3: ([], None), 4: ([], None), 5: ([], None)}


def test_full_licenses_and_headers(spark):
    """In full, wrapped anew, and inside a longer text; holders are made up."""
    full = {name: files("reelscope.llm").joinpath("license_texts", f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause", "BSD-2-Clause", "Apache-2.0", "GPL-3.0")}
    whole = [f"Copyright (c) 2020 Some Body\n\n{text}" for text in full.values()]
    wrapped = ["\n\n".join(textwrap.fill(part, 50) for part in text.split("\n\n")) for text in (full["MIT"], full["BSD-3-Clause"].replace("the copyright holder nor", "Some Body nor"))]
    header = """# Copyright 2020 Some Body
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
import this"""
    gpl = "/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n *\n */ int x;"
    texts = [*whole, *wrapped, header, header.replace('");\n# you', '"); you'), gpl, *[f"About it.\n\n{text}\n\nMore." for text in full.values()]]
    rows = licenses.find_licenses(documents(spark, texts), licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.whole_text_license for r in rows] == [*full, "MIT", "BSD-3-Clause", *[None] * 8]
    names = [*full, "MIT", "BSD-3-Clause", "Apache-2.0", "Apache-2.0", "GPL-3.0", "MIT", "BSD-3-Clause", "BSD", "Apache-2.0", "GPL-3.0"]
    assert all(name in r.licenses for name, r in zip(names, rows, strict=True))


@pytest.mark.parametrize(("weak", "strong"), [("password123", "vX9$kQ2!"), ("qwertyuiop", "k3Vw0pXz"), ("aaaaaaaaaaaa", "h7GqLzPw"), ("2024-05-06", "ux7Bq9Lm")])
def test_guess_costs_tell_patterns_from_chance(weak, strong):
    assert secretscan.guess_cost(weak) < secretscan.MIN_GUESSES < secretscan.guess_cost(strong)


def test_secrets_are_found_and_removed(spark):
    texts = ["x token = 'abcdefghijkl' y", "AKIAABCDEFGHIJKLMN.", "id 0123456789abcdef0", "my password is vX9$kQ2!ab, ok", "pwd: monkey1999", None, "", "secret=short"]
    got = {r.doc_id: r for r in secretscan.scan(documents(spark, texts)).collect()}
    assert [[s.kind for s in got[k].secrets] for k in range(1, 9)] == [["assign"], ["access"], ["hex"], ["password"], [], [], [], []]
    assert got[4].redacted == "my password is [password removed], ok" and got[6].redacted is None and got[5].redacted == texts[4]
    clean = secretscan.redact_documents(documents(spark, texts))
    assert clean.columns == documents(spark, texts).columns
    assert all(r.n_chars == len(r.text or "") and r.secrets == "own" for r in clean.collect())


@pytest.mark.parametrize(("text", "clean"), [
    # Credentials made up for the test.
    ("DB_PASSWORD=Vx9$kQ2!ab", "DB_PASSWORD=[password removed]"),
    ("PGPASSWORD=Vx9$kQ2!ab x", "PGPASSWORD=[password removed] x"),
    ("AWS_SECRET_ACCESS_KEY=wJalrXUt/K7MD+bPx", "AWS_SECRET_ACCESS_KEY=[password removed]"),
    ("secret-access-key: wJalrXUt/K7MD", "secret-access-key: [password removed]"),
    ("dbPasswordProd2 = 'Vx9$kQ2!ab'", "dbPasswordProd2 = '[password removed]'"),
    ("password=abQ7defGhijk!Zr9$Lm2x end", "[assign removed] end"),
    ("pwd: Vx9$0123456789abcdef!k end", "pwd: [password removed] end"),
    ("the secretary is unavailable, the secret-service is investigating", None),
])
def test_whole_secrets_are_removed_after_any_name(text, clean):
    assert secretscan.redact(text, secretscan.find_secrets(text)) == (clean or text)


@pytest.mark.parametrize("text", [
    "Your password is incorrect, please try again. The secret is patience.", "The token is EXPIRED; a credential is well-known.",
    "Password: required. Secret: unavailable", "Das Passwort fehlt, password is Geheimnisvoll.", "Le secret is éblouissant",
    "passcode is 2024-05-06", "El secret is paciencia"])
def test_ordinary_words_stay(text):
    """Made-up sentences in several languages."""
    assert secretscan.find_secrets(text, ranks=secretscan.word_ranks(jobs.word_tokenizer_path())) == []


def test_guess_cost_is_the_least_over_all_segmentations():
    """Made-up values cut in every possible way; a piece costs what it does alone, or its characters."""
    for value in ["dragon7", "abcabcx", "loveqwe", "x2024y", "aaab", "Summer1"]:
        cuts = []
        for marks in itertools.product([0, 1], repeat=len(value) - 1):
            edges = [0, *[k for k, cut in enumerate(marks, 1) if cut], len(value)]
            cuts.append(sum(secretscan.guess_cost(value[a:b]) for a, b in itertools.pairwise(edges)))
        assert secretscan.guess_cost(value) == pytest.approx(min(cuts))


def test_main_text_of_pages(spark):
    pages = {
        "<body><nav><a>Home</a></nav><article><h1>T &amp; U</h1><p>One,\n two<p><b>three</b> four<br>five</article><footer>f</footer>": "T & U\nOne, two\nthree four five",
        "<div><p>Long, text, here.</p><p>More.</p></div><div class='comments'><p>no, no, no</p></div><form>x</form>": "Long, text, here.\nMore.",
        "<table><tr><td>a<td>b<tr><td>c</table>": "a\nb\nc", "plain": "plain", "": "", "<script>var a='<p>x</p>'</script>": "",
    }
    df = spark.createDataFrame([(h, "own") for h in pages] + [(None, "own")], "html string, text string")
    assert {r.html: r.text for r in htmltext.extract_text(df).collect()} == pages | {None: ""}


def test_main_text_is_kept_whatever_its_classes():
    text = [f"Paragraph {k}, with some words, and with a few more of them to read." for k in range(6)]
    body = "".join(f"<p>{t}</p>" for t in text)
    comments = "<div class='comments'>" + "".join(f"<div class='comment'><p>Comment {k}, as long as a paragraph, or longer, who knows.</p></div>" for k in range(20)) + "</div>"
    rows = "".join(f"<div class='row'><div class='col'>{''.join(f'<p>{t}</p>' for t in text[k : k + 2])}</div></div>" for k in (0, 2, 4))
    menu = "<div class='row'><div><a href='/'>Home, and more</a></div></div>"
    pages = [
        f"<div class='container has-sidebar'>{body}<div class='sidebar'><p>Aside, from this.</p></div></div>", f"<article class='post comments-open'>{body}</article>",
        f"<div class='has-nav'><div class='has-sidebar'><div>{body}</div>{comments}</div></div>", f"<div>{body}</div>{comments}", f"<article>{body}{comments}</article>",
        f"<body><div>{rows}{menu}</div></body>", f"<main class='search-open'>{body}</main>",
    ]
    assert [htmltext.main_text(page) for page in pages] == ["\n".join(text)] * len(pages)


def test_url_rules(spark):
    urls = {
        "http://a.EXAMPLE.net/en/1": "example.net/en/", "https://example.net/de/": "net/", "http://x.org/fr/": "org/fr/", "http://x.org/french/": None,
        "http://notexample.com/de/": None, "http://example.com/de/x?y": "example.com/de/", "http://a.net": None, "no scheme": None, "": None, None: None,
        "http://www.cheap-pills.example.org/": "cheap-pills",
    }
    rules = urlfilter.site_rules(spark).unionByName(urlfilter.pattern_rules(spark))
    pages = spark.createDataFrame([(u, "own") for u in urls] * 2, "url string, host string")
    rows = urlfilter.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(urls) and {r.url: r.rule for r in rows} == urls
    assert {r.verdict for r in rows if r.rule is None} == {"allow"}


def test_url_rules_know_categories_by_general_words(spark):
    blocked = ["http://bestcasino24.test/", "http://onlinepoker.test/", "http://pokeronline777.test/a", "http://freeporn.test", "http://www.viagraonline.test/",
               "http://royal-casino.test/", "http://www.best-bet.test/a", "http://win.slots.test:80/", "http://adult-videos.test", "http://banner-tracking.test/x.gif",
               "http://generic-meds.test/", "http://farm-of-links.test/", "http://viagra.test/"]
    allowed = ["http://pornichet.test/", "http://online24.test/", "http://news.test/bestcasino24", "http://topology.test/",
               "http://news.test/casino-royale-review", "http://casino.nsw.gov.au/", "http://adult-education.test/", "http://link.test/farm", "http://alphabet.test/", "http://time-slots.test/"]
    pages = spark.createDataFrame([(u,) for u in blocked + allowed], "url string")
    got = {r.url: r.verdict for r in urlfilter.judge_urls(pages, urlfilter.pattern_rules(spark)).collect()}
    assert got == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_toxicity_on_held_out_documents(spark):
    folder = tables_dir("sf0.1")
    labels = {r.doc_id: r.toxic for r in jobs.read(spark, folder, "labels").collect()}
    scored = jobs.toxicity_scores(spark, folder).collect()
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    held = [(r.score, labels[r.doc_id]) for r in scored if r.held_out and r.doc_id in labels]
    pairs = [(a > b) + 0.5 * (a == b) for a, x in held for b, y in held if x == 1 and y == 0]
    assert sum(pairs) / len(pairs) > 0.9


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [""]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    rules = urlfilter.site_rules(spark)
    results = [
        quality.quality_filter(docs), neardup.near_duplicates(docs), neardup.drop_near_duplicates(docs), decontamination.decontaminate(docs, benchmark),
        packing.pack(docs, jobs.word_tokenizer_path()), secretscan.redact_documents(docs), licenses.find_licenses(docs, licenses.known_licenses(spark)),
        htmltext.extract_text(docs, "text"), urlfilter.judge_urls(docs, rules, "text"), toxicity.score(docs, toxicity.fit(docs.select("text", F.lit(0).alias("toxic"), "lang", F.col("doc_id").alias("key")))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_form_around_a_page_keeps_its_article():
    """Made-up pages: one wrapped in a form, one with a form in its article, and one with a search form."""
    article = "<article><p>A long text, with commas, that goes on, and on, for a while.</p><p>And more, of the same kind.</p></article>"
    text = "A long text, with commas, that goes on, and on, for a while.\nAnd more, of the same kind."
    inner = article.replace("<article>", "<article><form>").replace("</article>", "</form></article>")
    search = "<form action='/find'>Search this site <input name=q><button>Go</button></form>"
    for page in (f"<body><form id=aspnet>{article}</form></body>", f"<body>{inner}</body>", f"<body>{search}{article}</body>"):
        assert htmltext.main_text(page) == text


def test_deeply_nested_elements_take_linear_time():
    """A made-up page of unclosed elements, each with a few words."""
    seconds = []
    for count in (10_000, 100_000):
        start = time.process_time()
        htmltext.main_text("<div>some words, here" * count)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 40 * seconds[0]


def test_short_and_reworded_questions(spark):
    """Questions and documents made up for the test."""
    items = spark.createDataFrame([(1, "Hamlet"), (2, "Is it?"), (3, "Tom walks three miles in nine hours and then rests. How fast does Tom walk on average?")],
                                  "item_id long, text string")
    texts = ["We saw Hamlet in the park.", "I ask: is it raining today?", "So they say. Is it? Nobody knows.", "Answer:\nHamlet\nNext one",
             "Ann walks four miles in eleven hours and then rests. How fast does Ann walk on average?"]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), items).collect()}
    assert found == {(3, 2), (4, 1), (5, 3)}


def test_leaks_are_removed_by_row(spark):
    """Made-up rows: two texts under one id, and a copy of the question without an id."""
    question = "What is the name of the river that flows through the old town?"
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    docs = spark.createDataFrame([(7, question), (7, "A text about rivers."), (None, f"So: {question}"), (None, "Clean.")], "doc_id long, text string")
    assert {r.text for r in decontamination.decontaminate(docs, items).collect()} == {"A text about rivers.", "Clean."}
