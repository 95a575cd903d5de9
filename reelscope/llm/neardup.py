"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Each text becomes a set of word shingles. Of the smallest value that each of
   128 hash functions takes on the set, only the low four bits are kept, packed
   into 64 bytes. Equal sets form one class and are handled once from here on.
2. Classes that agree in the full minima of one of 32 bands are candidates. In
   each band's bucket, their similarity is estimated by counting equal bits of the
   packed signatures, corrected for chance agreement. What is similar enough, with
   a margin for the error of the estimate, makes up loose groups.
3. In each loose group, the true similarity is computed on the whole sets.

At a similarity of 0.8, two sets miss each other in all bands with a chance of 5
in 100 million, and lie below the margin with one of about 1 in a million.

Buckets and groups with very many members are cut into blocks, and each pair of
blocks is a task's group of its own. A block gives back one link for each member
that is connected, never its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.groups import components, connect, whole_groups
from reelscope.llm.wordhash import hash_words, mix, shingle_set, slices

BITS = 4
HASHES = 128
ROWS_PER_BAND = 4

# Five standard errors of the estimate at 0.8: sqrt(0.8 * 0.2 / 128) is 0.035.
MARGIN = 0.18

# Rows of a bucket, and words of a loose group, that one block holds.
BUCKET_BLOCK = 4096
GROUP_BLOCK = 1_000_000

_RANDOM = np.random.default_rng(7)
_FACTORS = (_RANDOM.integers(0, 2**32, HASHES) | 1).astype(np.uint32)[:, None]
_TERMS = _RANDOM.integers(0, 2**32, HASHES).astype(np.uint32)[:, None]
_LOW_BITS = np.uint64(0x1111111111111111)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function on a set that isn't empty."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(low, (short[k : k + 2048] * _FACTORS + _TERMS).min(axis=1), out=low)
    return low


def pack(low: np.ndarray) -> np.ndarray:
    """The low bits of (mixed) minima, 16 to a 64-bit number; one row for each row of ``low``."""
    bits = mix(low.astype(np.uint64)) & np.uint64(2**BITS - 1)
    shifts = np.arange(0, 64, BITS, dtype=np.uint64)
    return (bits.reshape(len(low), -1, len(shifts)) << shifts).sum(axis=2, dtype=np.uint64)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature with others: the share of equal minima, less chance."""
    differ = one ^ others
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    equal = 1 - np.bitwise_count(differ & _LOW_BITS).sum(axis=1) / HASHES
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


_SIGNED = "doc_id long, text_key long, n_shingles long, class binary, bands array<long>, signature binary"


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    hashes, bounds, _ = hash_words(data, offsets)
    return [shingle_set(hashes[a:b], size) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _classes(sets: list[np.ndarray]) -> pa.Array:
    """A digest of each set; null for an empty one."""
    return pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary())


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(2)):
                sets = _sets(data, offsets, size)
                low = np.stack([minima(s) for s in sets])
                bands = mix(low.astype(np.uint64)).reshape(len(sets), -1, ROWS_PER_BAND)
                keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
                for k in range(ROWS_PER_BAND):
                    keys = mix(keys ^ bands[:, :, k])
                filled = np.array([len(s) > 0 for s in sets])
                packed = pack(low)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row),
                    batch.column(1).slice(row, end - row),
                    pa.array([len(s) for s in sets], pa.int64()),
                    _classes(sets),
                    pa.array([k if full else None for k, full in zip(keys.astype(np.int64), filled, strict=True)], pa.list_(pa.int64())),
                    pa.array([p.tobytes() for p in packed], pa.binary()),
                ], ["doc_id", "text_key", "n_shingles", "class", "bands", "signature"])

    return run


def _blocks(df: DataFrame, size: Column, *key: str) -> DataFrame:
    """``df`` once for each pair of blocks that a row takes part in, with that pair's ``group``.

    ``size`` is the number of blocks of the row's group; one block pairs with itself.
    """
    own = F.pmod(F.xxhash64("class"), size)
    other = F.explode(F.sequence(F.lit(0), size.cast("long") - 1)).alias("_other")
    spread = df.select("*", own.alias("_own"), other)
    return spread.withColumn("group", F.xxhash64(*key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_own", "_other")


def _links(classes: pa.Array, first: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(first != np.arange(len(first)))
    return pa.RecordBatch.from_arrays([classes.take(pa.array(linked)), classes.take(pa.array(first[linked]))], ["a", "b"])


def _array(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def _estimated(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "group"):
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
            first = np.arange(table.num_rows)
            for a, b in zip(starts, np.append(starts[1:], table.num_rows), strict=True):
                if b - a > 1:
                    own = signatures[a:b]
                    first[a:b] = a + connect(b - a, lambda i, rest, own=own: estimate(own[i], own[rest]) >= least)
            yield _links(_array(table["class"]), first)

    return run


class SetGroup:
    """Sets of numbers, to find those that share enough of all they have."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.codes, self.starts = codes.astype(np.int32), np.append(0, np.cumsum(self.sizes))
        self.marks = np.zeros(int(codes.max()) + 1, bool)
        self.percent = percent
        self.rows, self.flat, self.flat_starts = np.arange(len(sets)), self.codes, self.starts[:-1]

    def similar(self, i: int, rest: np.ndarray) -> np.ndarray:
        """Which of ``rest`` (fewer at each call) share ``percent`` of their union with set ``i``."""
        if 2 * len(rest) < len(self.rows):
            self.rows = rest
            self.flat = np.concatenate([self.codes[self.starts[k] : self.starts[k + 1]] for k in rest])
            self.flat_starts = np.append(0, np.cumsum(self.sizes[rest]))[:-1]
        own = self.codes[self.starts[i] : self.starts[i + 1]]
        self.marks[own] = True
        shared = np.add.reduceat(self.marks[self.flat], self.flat_starts, dtype=np.int64)
        self.marks[own] = False
        shared = shared[np.searchsorted(self.rows, rest)]
        return 100 * shared >= self.percent * (self.sizes[i] + self.sizes[rest] - shared)


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "group"):
            first = np.arange(table.num_rows)
            sets = [s for _, _, data, offsets in slices(_array(table["text"])) for s in _sets(data, offsets, size)]
            for a, b in zip(starts, np.append(starts[1:], table.num_rows), strict=True):
                if b - a > 1:
                    first[a:b] = a + connect(b - a, SetGroup(sets[a:b], percent).similar)
            yield _links(_classes(sets), first)

    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked if their sets of ``shingle``-word shingles share at
    least ``percent`` % of their union. A shorter text is one shingle as a whole.
    ``component_id`` is the smallest id that links lead to, and the document
    with that id is ``kept``. A text that is null or has no words is linked with
    nothing. Rows without an id take part; where all of a component lack one, its
    id is null and they are kept. Repeated ids are judged by row.
    """
    return _judge(docs, doc_id, text, shingle, percent).drop("text_key")


def _judge(docs: DataFrame, doc_id: str, text: str, shingle: int, percent: int) -> DataFrame:
    """The result of :func:`near_duplicates` with ``text_key``, which tells rows of one id apart."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    signed = docs.mapInArrow(_sign(shingle), _SIGNED).persist(StorageLevel.MEMORY_AND_DISK)
    classes = signed.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.min(F.struct("doc_id", "text_key")).alias("one")
    )

    # Loose groups: estimates within the buckets of each band.
    banded = signed.filter("class is not null").select("class", F.explode("bands").alias("bucket")).distinct()
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    signatures = signed.filter("class is not null").groupBy("class").agg(F.min("signature").alias("signature"))
    members = banded.join(shared, "bucket").join(signatures, "class")
    grouped = _blocks(members, F.ceil(F.col("members") / BUCKET_BLOCK), "bucket").select("group", "class", "signature")
    loose = components(
        grouped.repartition("group").sortWithinPartitions("group", "class")
        .mapInArrow(_estimated(percent / 100 - MARGIN), "a binary, b binary")
    )
    roots = loose.select(F.col("root").alias("class"), "root").distinct()
    grouped_classes = loose.select(F.col("node").alias("class"), "root").unionByName(roots).join(classes, "class")

    # True links: whole sets within the loose groups.
    sizes = grouped_classes.groupBy("root").agg(F.sum("n_shingles").alias("words"))
    wanted = _blocks(grouped_classes.join(sizes, "root"), F.ceil(F.col("words") / GROUP_BLOCK), "root").select(
        "group", F.col("one.doc_id").alias("_doc_id"), F.col("one.text_key").alias("_text_key")
    )
    links = (
        docs.join(wanted, (F.col("text_key") == F.col("_text_key")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")))
        .select("group", "text").repartition("group").sortWithinPartitions("group")
        .mapInArrow(_confirmed(shingle, percent), "a binary, b binary")
    )
    linked = components(links)

    found = classes.join(linked, classes["class"] == linked["node"], "left").select("class", F.coalesce("root", "class").alias("root"), "doc_id")
    ids = found.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labels = found.select("class", "root").join(ids, "root").select("class", "component_id")
    return signed.select("doc_id", "text_key", "n_shingles", "class").join(labels, "class", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps; of rows repeated with id and text, one.

    Only ids travel to the join; texts are moved for repeated ids alone. Rows with
    a repeated id, or without one, are told apart by their text.
    """
    columns = docs.columns
    dropped = _judge(docs, "doc_id", "text", shingle, percent).filter("not kept").select("doc_id", "text_key")
    named = docs.filter("doc_id is not null")
    repeated = named.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("doc_id")
    once = named.join(dropped.select("doc_id").unionByName(repeated.select(F.col("doc_id").cast("long"))), "doc_id", "left_anti").select(columns)

    keys = dropped.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")).distinct()
    own = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_key"))
    several = named.join(repeated, "doc_id", "left_semi").select(columns).dropDuplicates(["doc_id", "text"])
    return once.unionByName(several.unionByName(docs.filter("doc_id is null")).join(keys, own, "left_anti"))
