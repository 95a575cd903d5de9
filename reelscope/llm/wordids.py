"""Numbers for the words of a corpus: one dictionary for all documents, however many words it has.

Tasks cut their documents into blocks and list each block's distinct words. The
lists are dealt out by word hash, so each task numbers its own share of the
dictionary and counts its words, and the numbers go back to the blocks. No task
ever holds the dictionary, and a word that every document holds moves once per
block. Frequent words get small numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.wordhash import hash_words, slices
from reelscope.session import written

# A block has about this many words, or those of one longer document.
BLOCK_WORDS = 1 << 21

# Stands for the end of a document; no word's hash in practice.
END = np.uint64(0x5851F42D4C957F2D)


class Block(NamedTuple):
    """Some documents with their words as numbers."""

    number: int
    docs: pa.Array  # what came with each text
    bounds: np.ndarray  # where each document's words begin, and the end of the last
    ids: np.ndarray  # the number of each word
    counts: np.ndarray  # how often that word occurs in all counted documents


class Dictionary(NamedTuple):
    """Sums over a dictionary's parts; a word of number n is in part n % len(tokens)."""

    tokens: np.ndarray  # words in counted documents
    distinct: np.ndarray  # different ones among them


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: all lowest bytes, then all second ones and so on, compressed."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def with_word_ids(
    docs: DataFrame, use: Callable[[Block, Dictionary], pa.Table], schema: str, *, keep: Column, counted: Column | None = None,
    fold_case: bool = True, ends: bool = False, block_words: int | None = None,
) -> tuple[DataFrame, Dictionary]:
    """What ``use`` makes of each block of documents, and the dictionary's sums.

    ``docs`` has a column text; a null is an empty text. ``keep`` is a struct of
    what ``use`` needs to know of each document. Words are counted over the
    documents for which ``counted`` is true. ``ends`` adds a word for the end of
    each document. ``block_words`` bounds a block instead of ``BLOCK_WORDS``.
    """
    spark = docs.sparkSession
    parts, most = int(spark.conf.get("spark.sql.shuffle.partitions")), block_words or BLOCK_WORDS
    texts = docs.select("text", keep.alias("doc"), (F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))).alias("counted"))
    kept = texts.schema["doc"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            start, hashes, sizes = 0, [], []
            for _, after, data, offsets in slices(batch.column(0)):
                found, bounds, _ = hash_words(data, offsets, fold_case=fold_case)
                hashes.append(np.insert(found, bounds[1:], END) if ends else found)
                sizes.append(np.diff(bounds) + ends)
                if after == batch.num_rows or sum(map(len, hashes)) >= most:
                    yield _block_rows(number, batch.slice(start, after - start), np.concatenate(hashes), np.concatenate(sizes), parts)
                    number, start, hashes, sizes = number + 1, after, [], []

    columns = f"block long, part int, docs array<{kept}>, first binary, second binary"
    rows = written(texts.mapInArrow(cut, columns), "word_blocks")
    numbered = written(rows.where("part >= 0").select("block", "part", "first", "second").groupBy("part").applyInArrow(
        lambda table: _number_words(table, parts), "block long, part int, first binary, second binary, tokens long, distinct long"), "word_numbers")
    sums = {r.part: r for r in numbered.groupBy("part").agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).collect()}
    dictionary = Dictionary(*(np.array([sums[p][name] if p in sums else 0 for p in range(parts)]) for name in ("tokens", "distinct")))

    def finish(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        first, second = (table[name].to_pylist() for name in ("first", "second"))
        lengths, places = unpack(first[0]).astype(np.int64), unpack(second[0]).astype(np.int64)
        ids, counts = (np.concatenate([np.zeros(0, np.uint64), *map(unpack, side[1:])]).astype(np.int64) for side in (first, second))
        times, local = np.split(places, [len(ids)])
        local = _most_frequent_first(times)[local]
        docs = table["docs"].combine_chunks().slice(0, 1).flatten()
        return use(Block(table["block"][0].as_py(), docs, np.append(0, np.cumsum(lengths)), ids[local], counts[local]), dictionary)

    answers = numbered.select("block", "part", F.lit(None).cast(f"array<{kept}>").alias("docs"), "first", "second")
    return rows.where("part < 0").unionByName(answers).groupBy("block").applyInArrow(finish, schema), dictionary


def _most_frequent_first(times: np.ndarray) -> np.ndarray:
    return np.argsort(-times, kind="stable")


def _block_rows(block: int, batch: pa.RecordBatch, hashes: np.ndarray, lengths: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row for the documents, with their words as places in the block's own list, and a row per part of that list.

    Places count from the block's most frequent word on, as small numbers take
    less space. How often each word occurs goes with them, in the list's order.
    """
    words, local, times = np.unique(hashes, return_inverse=True, return_counts=True)
    place = np.empty(len(words), np.int64)
    place[_most_frequent_first(times)] = np.arange(len(words))
    counted = np.repeat(batch.column(2).to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(local[counted], minlength=len(words))
    edges = np.searchsorted(words, np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)) if parts > 1 else np.zeros(0, int)
    lists = [(p, keys, n) for p, (keys, n) in enumerate(zip(np.split(words, edges), np.split(counts, edges), strict=True)) if len(keys)]
    docs = pa.ListArray.from_arrays(pa.array([0, *[batch.num_rows] * (len(lists) + 1)], pa.int32()), batch.column(1))
    return pa.RecordBatch.from_arrays([
        pa.array([block] * (len(lists) + 1), pa.int64()), pa.array([-1, *[p for p, _, _ in lists]], pa.int32()), docs,
        pa.array([pack(lengths), *[pack(np.diff(keys, prepend=np.uint64(0))) for _, keys, _ in lists]], pa.binary()),
        pa.array([pack(np.append(times, place[local])), *[pack(n) for _, _, n in lists]], pa.binary()),
    ], names=["block", "part", "docs", "first", "second"])


def _number_words(table: pa.Table, parts: int) -> pa.Table:
    """One part of the dictionary: the numbers and counts of each block's words, and sums in the first row."""
    part = table["part"][0].as_py()
    lists = [np.cumsum(unpack(keys), dtype=np.uint64) for keys in table["first"].to_pylist()]
    words, places = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.bincount(places, np.concatenate([unpack(n) for n in table["second"].to_pylist()]), len(words)).astype(np.int64)
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(-total, kind="stable")] = np.arange(len(words))
    borders = np.cumsum([len(keys) for keys in lists])[:-1]
    once = np.zeros(len(lists), np.int64)
    once[0] = 1
    return pa.table({
        "block": table["block"], "part": table["part"],
        "first": pa.array([pack(ids) for ids in np.split((rank * parts + part)[places], borders)], pa.binary()),
        "second": pa.array([pack(n) for n in np.split(total[places], borders)], pa.binary()),
        "tokens": once * total.sum(), "distinct": once * np.count_nonzero(total),
    })
