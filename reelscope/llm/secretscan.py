"""Secrets in texts: known forms, and passwords that would be hard to guess.

Three patterns find keys and tokens by their form. Any other value in a place
where a password stands, such as ``pwd: ...``, is judged by how many guesses an
attacker would need: dynamic programming cuts it into words, dates, repeats,
keyboard walks and random characters so that the product of their costs is least.
Words cost as much as their rank in a list of usual passwords and, if its path is
given, in the vocabulary of a tokenizer, which is ordered by how frequent words are.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "password")

# Where credentials stand; the value may hold any characters but white space. The
# keyword may be part of a longer name: PGPASSWORD, AWS_SECRET_ACCESS_KEY, tokenValue.
# Parts after a hyphen count only before a sign, as prose has "secret-service is".
_PART = r"_[a-z0-9]{0,40}+|(?-i:(?<=[a-z0-9])[A-Z][a-z0-9]{0,40}+)|[0-9]{1,40}+"
CONTEXT = re.compile(
    rf"""(?:password|passwd|passphrase|passcode|pwd|secret|token|api[_-]?key|credentials?)
    (?:(?:{_PART}|-[a-z0-9]{{1,40}}+){{0,8}}+["']?\x20*[:=]|(?:{_PART}){{0,8}}+["']?\x20*\x20is\x20)\x20*["']?([^\s"'<>]+)""",
    re.I | re.A | re.X,
)

# Values that take at least 10**8 guesses are secrets.
MIN_GUESSES = 8.0

# Words that people use in passwords, most usual first.
WORDS = """
password love admin welcome secret dragon monkey master shadow sunshine princess football baseball
login hello freedom whatever trust summer winter spring autumn ninja pepper ginger cookie cheese
banana orange silver golden purple flower soccer hockey hunter killer batman superman pokemon star
wars computer internet server access test user guest root letmein changeme default example none null
money lucky happy angel tiger eagle maggie buster jordan michael daniel jessica charlie thomas
""".split()
_RANKS = {word: rank for rank, word in enumerate(WORDS, 1)}
_LONGEST_WORD = 24

# After "is", as in "the secret is patience", a word of letters alone is prose.
_PROSE = re.compile(r"[^\W\d_]?[^\W\d_A-Z]*(?:[-'’][^\W\d_]?[^\W\d_A-Z]*)*|[A-Z]+")
_LEET = str.maketrans("0134578@$!", "oleastbasi")

_KEYBOARD = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "yxcvbnm", "azertyuiop", "abcdefghijklmnopqrstuvwxyz"]
_WALKS = [row for keys in _KEYBOARD for row in (keys, keys[::-1])]
_DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0?[1-9]|[12]\d|3[01])[-./]?(?:0?[1-9]|1[0-2])[-./]?(?:19|20)\d\d")


@lru_cache(maxsize=2)
def word_ranks(vocabulary: str | None) -> dict[str, int]:
    """Ranks of words from three letters on: usual passwords, then the whole words of a tokenizer file."""
    ranks = dict(_RANKS)
    if vocabulary:
        with open(vocabulary, encoding="utf-8") as file:
            pieces = json.load(file)["model"]["vocab"]
        for piece in sorted(pieces, key=pieces.get):
            word = piece.removesuffix("</w>")
            if word != piece and len(word) >= 3 and word.isalpha():
                ranks.setdefault(word.lower(), len(ranks) + 1)
    return ranks


def _random_cost(character: str) -> float:
    """log10 of the characters that an attacker tries in this place."""
    if character.isdigit():
        return 1.0
    if character.isascii() and character.isalpha():
        return math.log10(26)
    return math.log10(33) if character.isascii() else 2.0


def guess_cost(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """log10 of the guesses for ``value`` under its cheapest segmentation."""
    lower = value.lower()
    plain = lower.translate(_LEET) if len(lower.translate(_LEET)) == len(value) == len(lower) else value
    lower = lower if len(lower) == len(value) else value
    best = [0.0] + [math.inf] * len(value)

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for at, character in enumerate(value):
        here = best[at]
        reach(at + 1, here + _random_cost(character))
        for end in range(at + 3, min(at + _LONGEST_WORD, len(value)) + 1):
            for text, extra in ((lower, 0.0), (plain, 0.5)):
                if rank := ranks.get(text[at:end]):
                    capital = 0.3 if value[at:end] != value[at:end].lower() else 0.0
                    reach(end, here + math.log10(rank + 1) + extra + capital)
        if date := _DATE.match(value, at):
            reach(date.end(), here + (math.log10(365 * 100) if date.end() - at > 4 else 2.0))
        for size in range(1, 9):
            # Whole repeats only, from where they begin: aaaa, abcabcabc.
            if at and value[at - 1 : at] == value[at - 1 + size : at + size]:
                continue
            end = at + size
            while end < len(value) and value[end] == value[end - size]:
                end += 1
            times = (end - at) // size
            if times >= (3 if size == 1 else 2):
                reach(at + times * size, here + sum(map(_random_cost, value[at : at + size])) + math.log10(times))
        for row in _WALKS:
            place = row.find(lower[at])
            if place >= 0:
                end = at + 1
                while end < len(value) and place + end - at < len(row) and lower[end] == row[place + end - at]:
                    end += 1
                    if end - at >= 3:
                        reach(end, here + math.log10(len(row)) + math.log10(len(_WALKS)) + math.log10(end - at))
    return best[-1]


class Secret(NamedTuple):
    start: int
    end: int
    kind: str
    guesses: float | None  # log10, for values in the place of a password


def find_secrets(text: str, least: float = MIN_GUESSES, ranks: dict[str, int] = _RANKS) -> list[Secret]:
    """All secrets of a text by start, then kind, in code points; ends are exclusive.

    A value that lies within one found by its form isn't reported as a password
    again. One that runs past it is judged as a whole.
    """
    found = [Secret(*m.span(), "assign", round(guess_cost(m[2], ranks), 2)) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [Secret(*m.span(), "access", None) for m in ACCESS.finditer(text)]
    found += [Secret(*m.span(), "hex", None) for m in HEX.finditer(text)]
    found.sort(key=lambda s: s.start)
    starts, furthest = [s.start for s in found], list(accumulate((s.end for s in found), max))
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        end -= len(m[1]) - len(m[1].rstrip(".,;:)]}"))
        before = bisect_right(starts, start)
        prose = not re.search("[:=]", text[m.start() : start]) and _PROSE.fullmatch(text, start, end)
        if end > start and not prose and not (before and furthest[before - 1] >= end):
            cost = guess_cost(text[start:end], ranks)
            if cost >= least:
                found.append(Secret(start, end, "password", round(cost, 2)))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def redact(text: str, secrets: list[Secret]) -> str:
    """``text`` with a placeholder for each secret; overlapping ones share one."""
    parts, at = [], 0
    for secret in secrets:
        if secret.start >= at:
            parts += [text[at : secret.start], f"[{secret.kind} removed]"]
        at = max(at, secret.end)
    return "".join([*parts, text[at:]])


FOUND = "array<struct<start: int, end: int, kind: string, guesses: double>>"
_ITEM = pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string(), "guesses": pa.float64()})


def scan(docs: DataFrame, text: str = "text", least: float = MIN_GUESSES, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``secrets``, the spans found in the text, and ``redacted``, the text without them.

    ``redacted`` is the text itself where there is nothing to remove, and null for
    a null text, which has no secrets. Columns of these names are replaced.
    ``vocabulary`` is the path of a tokenizer file that every executor can read.
    """

    @F.arrow_udf(f"struct<secrets: {FOUND}, redacted: string>")
    def search(texts: pa.Array) -> pa.Array:
        secrets, redacted = [], []
        for value in texts.to_pylist():
            found = find_secrets(value or "", least, word_ranks(vocabulary))
            secrets.append([s._asdict() for s in found])
            redacted.append(redact(value, found) if found else None)
        return pa.StructArray.from_arrays([pa.array(secrets, pa.list_(_ITEM)), pa.array(redacted, pa.string())], ["secrets", "redacted"])

    found = docs.withColumn("_found", search(F.col(text)))
    return found.withColumns({
        "secrets": F.col("_found.secrets"), "redacted": F.coalesce("_found.redacted", text),
    }).drop("_found")


def redact_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Documents with secrets replaced in ``text``, and ``n_chars`` counted anew where that changed it."""
    found = scan(docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns])), vocabulary=vocabulary)
    changed = F.size("secrets") > 0
    return found.select(*[
        F.col("redacted").alias("text") if c == "text"
        else F.when(changed, F.length("redacted").cast(docs.schema[c].dataType)).otherwise(F.col(f"_row.{c}")).alias(c) if c == "n_chars"
        else F.col(f"_row.`{c}`").alias(c)
        for c in docs.columns
    ])
