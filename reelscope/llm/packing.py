"""Training sequences by power-of-two decomposition.

Each document is tokenized and cut into pieces whose lengths are powers of two:
as many of the greatest length as fit, then the binary digits of the rest. Each
piece is a sequence of its own, so no sequence crosses documents and none needs
padding. Batches are drawn from sequences of one length at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.llm.wordhash import hash_words, slices

# Words whose token ids a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000


def _kinds() -> np.ndarray:
    """1 for ASCII letters and digits, 2 for ASCII punctuation, 0 for the rest and apostrophes."""
    kinds = np.zeros(256, np.uint8)
    kinds[33:127] = 2
    for first, last in ("09", "AZ", "az"):
        kinds[ord(first) : ord(last) + 1] = 1
    kinds[ord("'")] = 0
    return kinds


_KINDS = _kinds()


class WordTokenizer:
    """Token ids of many texts, for a tokenizer that never joins words and ignores case.

    Such a tokenizer gives a word the same ids wherever it stands, so each word is
    encoded once and remembered. It must part words at white space and between
    ASCII letters and ASCII punctuation other than the apostrophe. The ids are
    those of encoding the whole text, special tokens in it included.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(REMEMBERED_WORDS + 1, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self._forget()
            self.starts = np.zeros(max(REMEMBERED_WORDS, len(words)) + 1, np.int64)
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        first = len(self.known)
        ends = self.starts[first] + np.cumsum([len(ids) for ids in encoded])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.starts[first] : ends[-1]] = [i for ids in encoded for i in ids]
        self.starts[first + 1 : first + 1 + len(words)] = ends
        self.known.update(zip(hashes, range(first, first + len(words)), strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the first id of each text (one more entry)."""
        hashes, bounds, starts = hash_words(data, offsets, _KINDS)
        if not len(hashes):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = list(range(len(keys)))
        if new:
            ends = np.append(starts[1:], len(data))
            borders = offsets[np.searchsorted(offsets, starts, side="right")]
            raw, ends = data.tobytes(), np.minimum(ends, borders)
            self._learn([keys[k] for k in new], [raw[starts[at[k]] : ends[at[k]]].decode() for k in new])
        slots = np.array([self.known[key] for key in keys])[which]
        lengths = self.starts[slots + 1] - self.starts[slots]
        firsts = np.append(0, np.cumsum(lengths))
        places = np.arange(firsts[-1]) - np.repeat(firsts[:-1] - self.starts[slots], lengths)
        return self.ids[places], firsts[bounds]

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """The row and the ids of each text. A null text has none."""
        odd = np.zeros(len(texts), bool)
        for token in self.special:
            odd |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        for row, end, data, offsets in slices(texts):
            ids, firsts = self.encode(data, offsets)
            for k in range(row, end):
                if odd[k]:
                    yield k, np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32)
                else:
                    yield k, ids[firsts[k - row] : firsts[k - row + 1]]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, so that tasks profit from each other's words."""
    return WordTokenizer(path)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``tokens`` as powers of two up to ``longest``, a power of two itself, from the greatest down."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", longest: int = 2048, end_token: int = 1) -> DataFrame:
    """All ``docs`` as sequences whose lengths are powers of two.

    One row for each piece: ``doc_id``, ``start`` (the document's ids before the
    piece), ``length``, ``ids`` (unsigned 32-bit little-endian numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0: a piece fills its
    sequence). Each document ends with ``end_token``; a null or empty text has
    nothing else. Repeated rows are packed each. ``tokenizer`` is the path of a
    tokenizer file that every executor can read, fit for :class:`WordTokenizer`.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        names = ["doc_id", "start", "length", "ids", "doc_tokens"]
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            rows: list[tuple] = []
            held = 0
            for k, ids in words.encode_texts(batch.column(1)):
                raw, start = np.append(ids, np.uint32(end_token)).astype("<u4").tobytes(), 0
                for length in piece_lengths(len(ids) + 1, longest):
                    rows.append((doc_ids[k], start, length, raw[4 * start : 4 * (start + length)], len(ids) + 1))
                    start += length
                held += len(raw)
                if held > 8_000_000:
                    yield _batch(rows, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    pieces = docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences with a folder for each length, from which batches are drawn."""
    packed.write.partitionBy("length").parquet(path)
