"""Word hashes of a whole column of texts in a few numpy passes.

A word is a run of characters other than the six ASCII white-space
characters (space, tab, line feed, vertical tab, form feed, carriage return);
A-Z count as a-z. Since those characters are single bytes in UTF-8, words are
found and hashed on the bytes, without building a Python string for each.

Two different words get the same 64-bit hash with a chance of about 2**-64 a
pair; everything built on these hashes shares that chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, so the numpy arrays stay
# small however many texts a batch holds. A longer single text is one slice.
SLICE_BYTES = 2_000_000

_SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)


def _byte_values(fold_case: bool = True) -> np.ndarray:
    """A random 64-bit number for each byte; 0 for white space; equal for A-Z and a-z if case is folded."""
    values = np.random.default_rng(20240607).integers(1, 2**63, 256).astype(np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
_CASE_VALUES = _byte_values(fold_case=False)
_IS_WORD = _VALUES != 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all bits (one-to-one)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; a null is an empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None) -> np.ndarray:
    """The byte at which each word starts, in order; texts are divided at ``offsets``.

    ``kinds`` gives each byte a kind. Words are then also parted between two bytes
    of different kinds, unless one of them is of kind 0.
    """
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    if kinds is not None:
        kind = kinds[data]
        first[1:] |= (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
    borders = offsets[:-1][offsets[:-1] < len(data)]
    first[borders] = inside[borders]
    return np.flatnonzero(first)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray | None = None, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the first word of each text (one more entry than texts), start bytes.

    Without ``fold_case``, words that differ in the case of A-Z differ.
    """
    starts = word_starts(data, offsets, kinds)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds, starts
    runs = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, runs)
    powers = np.full(int(runs.max()), _BASE)
    powers[0] = 1
    with np.errstate(over="ignore"):
        values = (_VALUES if fold_case else _CASE_VALUES)[data[starts[0]:]] * np.cumprod(powers)[place]
        return mix(np.add.reduceat(values, starts - starts[0])), bounds, starts


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Whole texts in slices of about ``size`` bytes: first row, row after the last, bytes, offsets."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; none if there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total = total * _BASE + hashes[k : k + count]
        return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct runs of ``size`` words; of fewer words, all of them as one run."""
    return np.unique(windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes
