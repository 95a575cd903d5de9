"""Word-pair language model: how likely each document is, by a trie that grows with the corpus.

The trie has a level of contexts (single words) and one of the words that follow
them. It is cut into shards by context; a shard is built from the pairs of the
documents to learn from, and then asked for the pairs of all documents, which are
dealt out in the same way. Levels are Elias-Fano sequences: contexts in ascending
order, where each context's followers begin, and the followers, counted on from one
context to the next so that they ascend throughout. A pair is found by a successor
search among the followers of its context.

Probabilities are smoothed by absolute discounting: of each pair's count, a part
(``DISCOUNT``) is given to all words by their own frequency. They are stored as
16-bit logarithms, about 0.0003 apart in log10.

A context with very many followers would make one large shard. Its followers are
parted into classes by word number, as many as keep each class small; the word's
probability is then that of its class in this context, times its own within the class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.wordhash import mix
from reelscope.llm.wordids import Block, Dictionary, pack, unpack, with_word_ids

DISCOUNT = 0.75
# A shard has about this many words to learn from, a class of followers at most about a sixteenth.
SHARD_WORDS = 1_500_000
# Blocks are smaller than for other uses, as each word takes part in more columns.
BLOCK_WORDS = 1 << 20

_STEPS = 1024  # stored logarithms are multiples of 1 / 1024, to base 2
_SUM_STEPS = 1 << 14  # a document's sum within a shard, to base 10, is a multiple of 1 / 16384
_CLASS_BITS = 40  # a context's number lies below these bits, its class above


class EliasFano:
    """Ascending whole numbers: low bits as they are, high bits as gaps in a bit string."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        bits = (int(values[-1]) // self.size).bit_length() if self.size else 0
        kind = next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(k).bits >= min(bits, 63))
        self.shift = np.uint64(min(np.iinfo(kind).bits, 63))
        self.low = (values.astype(np.uint64) & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(kind)
        high = (values.astype(np.uint64) >> self.shift).astype(np.int64)
        marks = np.zeros(int(high[-1]) + self.size + 1 if self.size else 1, np.uint8)
        marks[high + np.arange(self.size)] = 1
        self.length, self.high = len(marks), np.packbits(marks)

    def _gaps(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.high, count=self.length) == 0)

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, count=self.length))
        return ((ones - np.arange(self.size)).astype(np.uint64) << self.shift) | self.low

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """For each wanted number the place of the first one that isn't smaller."""
        gaps = self._gaps()
        edges = np.append(0, gaps - np.arange(len(gaps)))
        wanted = wanted.astype(np.uint64)
        bucket = np.minimum(wanted >> self.shift, np.uint64(len(edges) - 1)).astype(np.int64)
        low, high = edges[bucket], edges[np.minimum(bucket + 1, len(edges) - 1)]
        rest = wanted & ((np.uint64(1) << self.shift) - np.uint64(1))
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            smaller = self.low[middle] < rest[open_]
            low[open_[smaller]] = middle[smaller] + 1
            high[open_[~smaller]] = middle[~smaller]
            open_ = open_[low[open_] < high[open_]]
        return low

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each wanted number, and whether it is there."""
        places = self.successor(wanted)
        inside = np.minimum(places, max(self.size - 1, 0))
        return inside, (places < self.size) & (self.values()[inside] == wanted.astype(np.uint64)) if self.size else np.zeros(len(wanted), bool)


def _quantised(chance: np.ndarray) -> np.ndarray:
    return np.minimum(np.round(-np.log2(chance) * _STEPS), 65535).astype(np.uint16)


def _chance(stored: np.ndarray) -> np.ndarray:
    return np.exp2(stored / -float(_STEPS))


class Trie:
    """Contexts and their followers in one shard, with smoothed probabilities."""

    def __init__(self, contexts: np.ndarray, words: np.ndarray, lower: np.ndarray, discount: float):
        """From one entry per occurrence; ``lower`` is the follower's probability without the context."""
        known, context = np.unique(contexts, return_inverse=True)
        self.width = int(words.max(initial=0)) + 1
        pairs, first, counts = np.unique(context * self.width + words, return_index=True, return_counts=True)
        starts = np.searchsorted(pairs, np.arange(len(known) + 1) * self.width)
        self.totals = np.bincount(context, minlength=len(known))
        spared = discount * np.diff(starts) / np.maximum(self.totals, 1)
        owner = pairs // self.width
        self.contexts, self.starts, self.followers = EliasFano(known), EliasFano(starts), EliasFano(pairs)
        self.chances = _quantised((counts - discount) / self.totals[owner] + spared[owner] * lower[first])
        self.spared = _quantised(spared)

    def chance(self, contexts: np.ndarray, words: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability after its context, and how often the context was seen."""
        if not self.contexts.size:
            return lower, np.zeros(len(lower), np.int64)
        context, seen = self.contexts.find(contexts)
        pair, found = self.followers.find(context * self.width + np.minimum(words, self.width - 1))
        found &= seen & (words < self.width)
        unseen = np.where(seen, _chance(self.spared[context]), 1.0) * lower
        return np.where(found, _chance(self.chances[pair]), unseen), np.where(seen, self.totals[context], 0)


def _classes(counts: np.ndarray, parts: int, shard_words: int) -> np.ndarray:
    """Into how many classes the followers of contexts with these counts are parted: powers of 2, ``parts`` at most."""
    needed = np.ceil(np.log2(np.maximum(counts / (shard_words / 16), 1))).astype(np.int64)
    return 1 << np.minimum(needed, parts.bit_length() - 1)


def _shards(dictionary: Dictionary, shard_words: int) -> int:
    return int(dictionary.tokens.sum()) // shard_words + 1


def _shift(own: np.ndarray, shards: int) -> np.ndarray:
    """How many shards after its context's first class each class lies."""
    return (mix(own.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)


def _lower(counts: np.ndarray, own: np.ndarray, classes: np.ndarray, dictionary: Dictionary) -> np.ndarray:
    """The probability of words with these counts within their class, without a context."""
    weight = dictionary.tokens + 0.5 * dictionary.distinct
    lower = np.empty(len(counts))
    for n in np.unique(classes):
        of_class = np.array([weight[k::n].sum() + 0.5 for k in range(n)])
        lower[classes == n] = (counts[classes == n] + 0.5) / of_class[own[classes == n]]
    return lower


def _deal_out(block: Block, dictionary: Dictionary, shard_words: int) -> pa.Table:
    """A row with each document's sums, and a row per shard with the pairs to look up there.

    Contexts go to the shards in turn, so that a shard can tell them by smaller
    numbers. What belongs to a word or a context is sent once a row.
    """
    parts, shards = len(dictionary.tokens), _shards(dictionary, shard_words)
    lengths = np.diff(block.bounds)
    place = np.repeat(np.arange(len(lengths)), lengths)
    base = np.log10((block.counts + 0.5) / (dictionary.tokens.sum() + 0.5 * dictionary.distinct.sum() + 0.5))
    # The context of a first word is the start of a document: number 0, and as frequent as the end.
    context, seen = np.append(0, block.ids[:-1] + 1), np.append(0, block.counts[:-1])
    context[block.bounds[:-1]], seen[block.bounds[:-1]] = 0, block.counts[block.bounds[1:] - 1]
    classes = _classes(seen, parts, shard_words)
    own = block.ids % parts % classes
    shard = (context + _shift(own, shards)) % shards
    context = np.where(classes > 1, own + 1, 0) << _CLASS_BITS | context // shards
    order = np.lexsort((block.ids, shard))  # equal words side by side take less space
    borders = np.searchsorted(shard[order], np.arange(1, shards))
    learned = block.docs.field("learned").to_numpy(zero_copy_only=False)
    columns = [np.split(column[order], borders) for column in (place * 2 + learned[place], context, block.ids, block.counts, seen)]
    known = np.bincount(place, block.counts > 0, len(lengths))
    rows = [(-1 - block.number % shards, pack(lengths), pack(known), None, None, None, np.bincount(place, base, len(lengths)))]
    for k, (places, contexts, words, counts, times) in enumerate(zip(*columns, strict=True)):
        if len(places):
            steps = np.diff(words, prepend=-1)
            parted = contexts >> _CLASS_BITS > 0
            _, first = np.unique(contexts[parted], return_index=True)
            rows.append((k, pack(places), pack(contexts), pack(steps), pack(counts[steps > 0]), pack(times[parted][first]), None))
    docs = pa.ListArray.from_arrays(pa.array([0, *[len(lengths)] * len(rows)], pa.int32()), block.docs)
    shard, *moved, sums = zip(*rows, strict=True)
    return pa.table([pa.array([block.number] * len(rows)), docs, pa.array(shard, pa.int64()), *[pa.array(m, pa.binary()) for m in moved],
                     pa.array(sums, pa.list_(pa.float64()))], ["block", "docs", "shard", "first", "second", "third", "fourth", "fifth", "sums"])


def _pairs(row: dict, dictionary: Dictionary, shard_words: int) -> tuple[np.ndarray, ...]:
    """Of each pair in a row: its document's place, whether to learn from it, its context's class, word and both counts."""
    parts, shards = len(dictionary.tokens), _shards(dictionary, shard_words)
    place, context, steps, counts, times = (unpack(row[name]).astype(np.int64) for name in ("first", "second", "third", "fourth", "fifth"))
    seen, parted = np.zeros(len(place), np.int64), context >> _CLASS_BITS > 0
    seen[parted] = times[np.unique(context[parted], return_inverse=True)[1]]
    own = np.maximum((context >> _CLASS_BITS) - 1, 0)
    context = (context & (1 << _CLASS_BITS) - 1) * shards + (row["shard"] - _shift(own, shards)) % shards
    return place // 2, place % 2 == 1, context * parts + own, np.cumsum(steps) - 1, counts[np.cumsum(steps > 0) - 1], seen


def _score_shard(table: pa.Table, dictionary: Dictionary, discount: float, shard_words: int) -> pa.Table:
    """For each block the sums of log10 probabilities of its documents' pairs in this shard."""
    if table["shard"][0].as_py() < 0:  # the documents' own sums only pass through
        return table.drop_columns(["shard", "third", "fourth", "fifth"])
    rows = table.select(["shard", "first", "second", "third", "fourth", "fifth"]).to_pylist()
    place, *columns = zip(*[_pairs(row, dictionary, shard_words) for row in rows], strict=True)
    learned, group, word, counts, seen = map(np.concatenate, columns)
    parts = len(dictionary.tokens)
    classes = _classes(seen, parts, shard_words)
    lower = _lower(counts, group % parts, classes, dictionary)
    trie = Trie(group[learned], word[learned], lower[learned], discount)
    chance, times = trie.chance(group, word, lower)
    # Of a parted context, first comes the class: how often it was seen here, of all times.
    of_class = np.where(seen > 0, (times + 1 / classes) / (seen + 1), 1.0)
    logs = np.split(np.log10(chance * of_class), np.cumsum([len(p) for p in place])[:-1])
    held = [np.flatnonzero(np.bincount(p)) for p in place]
    sums = [np.round(np.maximum(-np.bincount(p, x)[h], 0) * _SUM_STEPS) for p, x, h in zip(place, logs, held, strict=True)]
    return pa.table({"block": table["block"], "docs": pa.nulls(len(table), table["docs"].type), "first": pa.array([pack(h) for h in held], pa.binary()),
                     "second": pa.array([pack(s.astype(np.int64)) for s in sums], pa.binary()), "sums": pa.nulls(len(table), table["sums"].type)})


def _add_up(table: pa.Table) -> pa.Table:
    """The documents of a block with their sums over all shards."""
    own = table["docs"].combine_chunks().value_lengths().fill_null(0).to_numpy().argmax()
    first, second, sums = (table[name].to_pylist() for name in ("first", "second", "sums"))
    score = np.zeros(len(sums[own]))
    for k, (places, values) in enumerate(zip(first, second, strict=True)):
        if k != own:
            score[unpack(places).astype(np.int64)] -= unpack(values) / _SUM_STEPS
    return pa.table({"doc": table["docs"].combine_chunks().slice(own, 1).flatten(), "n_tokens": unpack(first[own]).astype(np.int64),
                     "n_known": unpack(second[own]).astype(np.int64), "base_score": pa.array(sums[own], pa.float64()), "score": score})


def score_documents(docs: DataFrame, learn: Column, discount: float = DISCOUNT, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The columns of ``docs`` but its text, and how likely each text is to a model of the rows where ``learn`` holds.

    Words are parted by ASCII white space; A-Z count as a-z. The end of a text
    counts as one more word, also of an empty one; a null text is empty. Returns
    n_tokens, n_known (words that occur in what was learned from), train_tokens
    (words learned from), base_score (log10 probability by single words, each
    counted half a time more) and score (by the model). Without anything to learn
    from, every word has probability 1. Every row is scored on its own, also
    those of equal ids. ``shard_words`` is how many words to learn from a task's shard has.
    """
    given = [c for c in docs.columns if c != "text"]
    learned = F.coalesce(learn, F.lit(False))
    keep = F.struct(F.struct(*given).alias("row"), learned.alias("learned"))
    kept = docs.select(keep.alias("doc")).schema["doc"].dataType.simpleString()
    moved = ", ".join(f"{name} binary" for name in ("first", "second", "third", "fourth", "fifth"))
    pairs, dictionary = with_word_ids(
        docs, lambda block, dictionary: _deal_out(block, dictionary, shard_words), f"block long, docs array<{kept}>, shard long, {moved}, sums array<double>", keep=keep, counted=learned, ends=True,
        block_words=BLOCK_WORDS)
    scored = pairs.groupBy("shard").applyInArrow(
        lambda table: _score_shard(table, dictionary, discount, shard_words), f"block long, docs array<{kept}>, first binary, second binary, sums array<double>")
    summed = scored.groupBy("block").applyInArrow(
        _add_up, f"doc {kept}, n_tokens long, n_known long, base_score double, score double")
    return summed.select("doc.row.*", "n_tokens", "n_known", F.lit(int(dictionary.tokens.sum())).cast("long").alias("train_tokens"),
                         "base_score", "score")
