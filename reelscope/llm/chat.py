"""Conversations as training text, with a loss mask over the assistant's tokens.

A whole conversation is rendered first and encoded once, with the place of each
token in the text. The turns lie in the text in order, and so do the tokens: a
binary search finds the tokens of each turn.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.groups import whole_groups

# A turn is <|turn|> role <|text|> text <|end|>. In roles and texts, a backslash
# more follows the "<" of anything that looks like a marker.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

_LOOKALIKE = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_RENDERED = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    return _LOOKALIKE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class Rendered(NamedTuple):
    text: str
    spans: list[tuple[int, int]]  # of each turn's text


def render(turns: list[tuple[str, str]]) -> Rendered:
    """The text of a conversation given as roles and texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return Rendered("".join(parts), spans)


def parse(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(body)) for role, body in _RENDERED.findall(text)]


@cache
def chat_tokenizer(path: str):
    """The tokenizer of ``path``, to which the markers are added as tokens of their own.

    No token then reaches from a marker into a text. Other special tokens are
    ordinary text here, and tokens keep the white space they begin with.
    """
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_tokens([TURN, TEXT, END])
    tokenizer.encode_special_tokens = True
    return tokenizer


def mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[bool]:
    """Whether each token lies in one of the spans; both are sorted by place."""
    starts, inside = [start for start, _ in offsets], [False] * len(offsets)
    for start, end in spans:
        first, last = bisect_left(starts, start), bisect_left(starts, end)
        inside[first:last] = [True] * (last - first)
    return inside


def masked_texts(text: str, offsets: list[tuple[int, int]], loss: list[bool]) -> list[str]:
    """The texts under the mask: one for each run of masked tokens, without escapes."""
    runs: list[list[int]] = []
    open_run = False
    for (start, end), inside in zip(offsets, loss, strict=True):
        if inside and open_run:
            runs[-1][1] = end
        elif inside:
            runs.append([start, end])
        open_run = inside
    return [unescape(text[start:end]) for start, end in runs]


FORMATTED = "conv_id long, text string, ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"


def format_conversations(
    turns: DataFrame, tokenizer: str, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
    text: str = "text", learned: str = "assistant",
) -> DataFrame:
    """One row for each conversation: its text, tokens, their places and the loss mask.

    Turns are ordered by ``turn``, then role and text; repeated rows are turns of
    their own. A null role or text is empty. Rows without an id make up one
    conversation, whose id is null. ``loss_mask`` marks the tokens of all texts
    of the role ``learned``. ``tokenizer`` is the path of a byte-level tokenizer
    file that every executor can read.

    A conversation is a single text, so one task holds the longest one.
    """
    none = -(2**63)
    rows = turns.select(
        F.coalesce(F.col(conv_id).cast("long"), F.lit(none)).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_tokenizer(tokenizer)
        for table, starts in whole_groups(batches, "conv_id"):
            roles, texts, ids = table["role"].to_pylist(), table["text"].to_pylist(), table["conv_id"].to_pylist()
            for a, b in zip(starts, [*starts[1:], table.num_rows], strict=True):
                rendered = render(list(zip(roles[a:b], texts[a:b], strict=True)))
                encoded = encoder.encode(rendered.text, add_special_tokens=False)
                spans = [span for span, who in zip(rendered.spans, roles[a:b], strict=True) if who == learned]
                yield pa.RecordBatch.from_pylist([{
                    "conv_id": ids[a] if ids[a] != none else None, "text": rendered.text, "ids": encoded.ids,
                    "token_starts": [s for s, _ in encoded.offsets], "token_ends": [e for _, e in encoded.offsets],
                    "loss_mask": mask(encoded.offsets, spans),
                }], _SCHEMA)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, FORMATTED)


_INTS = pa.list_(pa.int32())
_SCHEMA = pa.schema({
    "conv_id": pa.int64(), "text": pa.string(), "ids": _INTS, "token_starts": _INTS, "token_ends": _INTS,
    "loss_mask": pa.list_(pa.bool_()),
})


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from them: digests of all turns and of the learned text."""
    import hashlib

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = parse(row["text"])
                spans = list(zip(row["token_starts"], row["token_ends"], strict=True))
                learned = "".join(masked_texts(row["text"], spans, row["loss_mask"]))
                rows.append({
                    "conv_id": row["conv_id"], "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                    "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(),
                    "formatted_chars": len(row["text"]), "n_tokens": len(row["ids"]),
                })
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long"
    )
