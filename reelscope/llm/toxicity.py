"""A small convolutional text classifier for toxic documents.

A word's vector is the sum of three rows of one hashed table: those of the word,
of its first four and of its first six bytes, so that unseen forms of a known
stem score too. Filters over one, two and three words slide along the text, each
filter's highest response counts, and a logistic layer weighs them. The network
is trained in numpy, inside one task, on a bounded sample of labelled documents;
scoring runs wherever the documents are.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.wordhash import hash_words, slices

# The most labelled documents of each class that training uses.
MAX_PER_CLASS = 6000

ROWS = 2**17
SIZE = 8
WIDTHS = {1: 12, 2: 6, 3: 6}
STEMS = (4, 6)
BATCH = 64
# Passes over the sample; a small sample is passed until so many steps are made.
EPOCHS = 8
STEPS = 1200
RATE = 0.05


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the table for each word (one column for the word and one for each stem), first word of each text.

    Punctuation is no part of a word.
    """
    kept = np.flatnonzero(_KEPT[data])
    short, borders = data[kept], np.searchsorted(kept, offsets)
    hashes, bounds, starts = hash_words(short, borders)
    columns = [hashes % np.uint64(ROWS)]
    place = np.arange(len(short)) - np.repeat(np.append(0, starts), np.diff(np.append(np.append(0, starts), len(short))))
    for k, size in enumerate(STEMS, 1):
        stem = np.where(place < size, short, 32)
        own, _, own_starts = hash_words(stem, borders)
        columns.append((own[np.searchsorted(own_starts, starts)] + np.uint64(k)) % np.uint64(ROWS))
    return np.stack(columns, axis=1).astype(np.int32), bounds


_KEPT = np.array([chr(b).isalnum() or b > 127 or chr(b) in " \t\n\v\f\r" for b in range(256)])


class Network:
    """The classifier: a table of word vectors, filters by width, and the weights of their maxima."""

    def __init__(self, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.table = random.normal(0, 0.1, (ROWS, SIZE)).astype(np.float32)
        self.filters = {w: random.normal(0, 0.5, (w * SIZE, n)).astype(np.float32) for w, n in WIDTHS.items()}
        self.weights = random.normal(0, 0.3, sum(WIDTHS.values())).astype(np.float32)
        self.bias = 0.0
        self.shift = 0.0  # moves the best threshold to a score of 0.5
        self.thresholds: dict[str, float] = {}

    def _respond(self, rows: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """The highest response of each filter in each text (0 at least), and the word where it is."""
        vectors = self.table[rows].sum(axis=1)
        vectors = np.concatenate([vectors, np.zeros((max(WIDTHS), SIZE), np.float32)])
        highest, places = [], {}
        for width, filters in self.filters.items():
            count = len(rows)
            response = sum(vectors[k : k + count] @ filters[k * SIZE : (k + 1) * SIZE] for k in range(width))
            best = np.zeros((len(bounds) - 1, filters.shape[1]), np.int64)
            top = np.zeros(best.shape, np.float32)
            for text in range(len(bounds) - 1):
                # Windows end within the text; one that is shorter counts with what it has.
                first, last = bounds[text], max(bounds[text] + 1, bounds[text + 1] - width + 1)
                if bounds[text + 1] > first:
                    own = response[first:last]
                    best[text] = own.argmax(axis=0)
                    top[text] = own[best[text], np.arange(own.shape[1])]
                    best[text] += first
            highest.append(top)
            places[width] = best
        return np.maximum(np.concatenate(highest, axis=1), 0), places

    def logits(self, rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self._respond(rows, bounds)[0] @ self.weights + self.bias + self.shift

    def train(self, texts: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> None:
        """Adagrad on the logistic loss; a step changes only the words at the maxima."""
        random = np.random.default_rng(seed)
        seen = {"table": np.full((ROWS, 1), 1e-6, np.float32), "weights": np.full_like(self.weights, 1e-6), "bias": 1e-6}
        seen |= {w: np.full_like(f, 1e-6) for w, f in self.filters.items()}
        balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
        for _ in range(max(EPOCHS, STEPS * BATCH // len(texts))):
            order = random.permutation(len(texts))
            for at in range(0, len(order), BATCH):
                chosen = order[at : at + BATCH]
                rows = np.concatenate([texts[k] for k in chosen])
                bounds = np.append(0, np.cumsum([len(texts[k]) for k in chosen]))
                if not len(rows):
                    continue
                highest, places = self._respond(rows, bounds)
                score = 1 / (1 + np.exp(-(highest @ self.weights + self.bias)))
                error = ((score - labels[chosen]) * balance[chosen] / len(chosen)).astype(np.float32)
                back = error[:, None] * self.weights * (highest > 0)
                step = highest.T @ error
                seen["weights"] += step**2
                self.weights -= RATE * step / np.sqrt(seen["weights"])
                seen["bias"] += error.sum() ** 2
                self.bias -= RATE * error.sum() / np.sqrt(seen["bias"])
                column = 0
                changed, steps = [], []
                for width, filters in self.filters.items():
                    own = back[:, column : column + filters.shape[1]]
                    column += filters.shape[1]
                    change = np.zeros_like(filters)
                    for k in range(width):
                        part = filters[k * SIZE : (k + 1) * SIZE]
                        word = places[width] + k
                        inside = word < bounds[1:, None]
                        word = np.minimum(word, len(rows) - 1)
                        pull = own * inside
                        change[k * SIZE : (k + 1) * SIZE] = np.einsum("tfs,tf->sf", self.table[rows[word]].sum(axis=2), pull)
                        live = np.nonzero(pull)
                        changed.append(rows[word[live]])
                        steps.append(pull[live][:, None] * part.T[live[1]])
                    seen[width] += change**2
                    filters -= RATE * change / np.sqrt(seen[width])
                touched, which = np.unique(np.concatenate(changed), return_inverse=True)
                total = np.zeros((len(touched), SIZE), np.float32)
                np.add.at(total, which.reshape(-1), np.repeat(np.concatenate(steps), len(STEMS) + 1, axis=0))
                seen["table"][touched, 0] += (total**2).mean(axis=1)
                self.table[touched] -= RATE * total / np.sqrt(seen["table"][touched])

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, langs: list[str | None]) -> None:
        """Put the best threshold of all documents at a score of 0.5, and find that of each language."""
        self.shift = -best_threshold(logits, labels)
        for lang in {x for x in langs if x is not None}:
            own = np.array([x == lang for x in langs])
            if labels[own].sum() >= 20:
                self.thresholds[lang] = float(_sigmoid(best_threshold(logits[own], labels[own]) + self.shift))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def best_threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the widest gap among the thresholds with the best F1 of the positive class."""
    order = np.argsort(-logits, kind="stable")
    values, hits = logits[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(labels.sum(), 1))
    best = int(f1.argmax())
    return float(values[best] if best + 1 == len(values) else (values[best] + values[best + 1]) / 2)


def fit(examples: DataFrame, max_per_class: int = MAX_PER_CLASS) -> bytes:
    """Train on ``text``, ``toxic`` (0 or 1), ``lang`` and ``key``; the network, as bytes of 4 MB.

    Of each class, the ``max_per_class`` rows with the smallest hash of ``key``
    are used, with their whole texts. A fifth of them calibrates the thresholds.
    The sample is drawn before texts are read, and one task holds it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels, langs = [], [], []
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                rows, bounds = word_rows(data, offsets)
                texts += [rows[a:b].copy() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            labels += batch.column(1).to_pylist()
            langs += batch.column(2).to_pylist()
        network, known = Network(), np.array(labels, np.float32)
        held = np.arange(len(texts)) % 5 == 0
        if 0 < known.sum() < len(known):
            network.train([t for t, h in zip(texts, held, strict=True) if not h], known[~held])
            check = np.flatnonzero(held)
            logits = np.array([network.logits(texts[k], np.array([0, len(texts[k])]))[0] for k in check])
            if 0 < known[check].sum() < len(check):
                network.calibrate(logits, known[check], [langs[k] for k in check])
        yield pa.RecordBatch.from_pydict({"network": pa.array([pickle.dumps(network)], pa.binary())})

    sample = examples.select("text", F.col("toxic").cast("int"), "lang", "key")
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("key"), "key").drop("key")
    rows = ordered.mapInArrow(run, "network binary").collect()
    return rows[0]["network"] if rows else pickle.dumps(Network())


def sample_labels(labels: DataFrame, key: str, max_per_class: int = MAX_PER_CLASS) -> DataFrame:
    """At most ``max_per_class`` labelled rows of each class, those with the smallest hash of their key."""
    order = [F.xxhash64(key), F.col(key)]
    return labels.filter("toxic = 1").orderBy(*order).limit(max_per_class).unionByName(
        labels.filter("toxic = 0").orderBy(*order).limit(max_per_class)
    )


def score(docs: DataFrame, network: bytes, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; higher means toxic likelier. Null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        model: Network = pickle.loads(shared.value)
        scores = [np.zeros(0)]
        for _, _, data, offsets in slices(texts):
            scores.append(_sigmoid(model.logits(*word_rows(data, offsets)).astype(float)))
        return pa.array(np.concatenate(scores))

    return docs.withColumn("score", judge(F.col(text)))


def lang_threshold(network: bytes, lang: Column) -> Column:
    """The score from which a document of ``lang`` counts as toxic; 0.5 for languages without one of their own."""
    found = F.lit(0.5)
    for name, value in sorted(pickle.loads(network).thresholds.items()):
        found = F.when(lang == name, F.lit(value)).otherwise(found)
    return found
