"""Benchmark questions in documents, also with other numbers, names and units.

Texts are compared as templates: numbers, names and units of measurement become
placeholders of their kind. Windows of five template words are hash-joined. Where
enough windows of a question lie in one place of a document, the values in its
placeholders are checked: a question whose numbers were changed has each old value
replaced by one new value throughout.

Names are told by their capitals, which a copy may have lost or gained. So every
text is read twice, with names as placeholders and with names as plain words; the
second reading is the same in any case.

Questions of fewer words than a window, and those that are little but numbers, have
no template that tells them from other texts. They are found word for word.

Documents are searched for windows of the benchmark by a bitmap of fixed size, so
what they send to the join are almost only true matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.wordhash import hash_words, mix, slices, windows

WINDOW = 5
PERCENT = 80

UNITS = """
mm cm m km mi ft yd inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers kilometre
kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes ml l liter liters
litre litres gallon gallons s sec secs second seconds min mins minute minutes h hr hrs hour hours day days week weeks month
months year years usd eur gbp dollar dollars euro euros cent cents mph kmh kph w kw kwh j kj v volt volts watt watts
""".split()

# "One" mostly isn't a number.
NUMBERS = """
zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# The bitmap has 2**22 bits, 512 KB, however many questions there are. A fuller
# bitmap lets more foreign windows into the join, which drops them.
BITS = 22

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_KEPT = np.array([chr(b).isalnum() or b > 127 for b in range(256)]) | _SPACE
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_SENTENCE_END = np.isin(np.arange(256), list(b".!?:;\"\n"))
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (11, 12, 13))


def _hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]))[0]


_UNIT_HASHES, _NUMBER_HASHES = np.sort(_hashes(UNITS)), np.sort(_hashes(NUMBERS))


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words, the same with names as plain words, hashes of all words, first word of each text, which words open a sentence.

    Punctuation is left out. A word that begins with a digit, or says a number, is one. One with
    a capital inside a sentence is a name, unless its second letter is a capital
    too: such words are only emphasised. A unit counts after a number.
    """
    kept = np.flatnonzero(_KEPT[data])
    short = data[kept]
    hashes, bounds, starts = hash_words(short, np.searchsorted(kept, offsets))
    if not len(hashes):
        return hashes, hashes, hashes, bounds, np.zeros(0, bool)
    at = kept[starts]
    # The last character before each word that is no space; line ends count as characters.
    solid = np.where(_SPACE[data] & (data != 10), -1, np.arange(len(data)))
    before = np.append(-1, np.maximum.accumulate(solid))[at]
    opens = (before < 0) | _SENTENCE_END[data[before]]
    opens[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    second = np.append(short, 32)[starts + 1]
    number = _DIGIT[short[starts]] | _among(hashes, _NUMBER_HASHES)
    name = _CAPITAL[short[starts]] & ~_CAPITAL[second] & ~opens
    unit = _among(hashes, _UNIT_HASHES) & np.append(False, number[:-1])
    unnamed = np.select([number, unit], [_NUMBER, _UNIT], hashes)
    return np.where(name & ~number, _NAME, unnamed), unnamed, hashes, bounds, opens


_WINDOWS = "doc_id long, place int, window long, slots array<long>"


def _text_windows(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The window that begins at each word; a text shorter than a window is one as a whole."""
    hashes, full = np.zeros(len(words), np.uint64), windows(words, WINDOW)
    hashes[: len(full)] = full
    for k in np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < WINDOW)):
        hashes[bounds[k]] = windows(words[bounds[k] : bounds[k + 1]], bounds[k + 1] - bounds[k])[0]
    return hashes


def _find_windows(bitmap: bytes | None):
    """Windows of both readings: of questions without a bitmap, of documents with that of the questions.

    ``slots`` has the words of a window; for questions, only those in placeholders, else 0.
    """
    marks = None if bitmap is None else np.frombuffer(bitmap, np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in slices(batch.column(1)):
                named, unnamed, plain, bounds, opens = template(data, offsets)
                opens = np.append(opens, True)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                counts = np.diff(bounds)[owner]
                place = np.arange(len(plain)) - bounds[owner]
                ends = np.minimum(np.arange(len(plain)) + WINDOW, bounds[owner + 1])
                whole = place + np.minimum(counts, WINDOW) <= counts

                def loose(words: np.ndarray) -> np.ndarray:
                    """Windows of little but placeholders would match anywhere."""
                    filled = np.append(0, np.cumsum(words != plain))
                    return whole & (2 * (filled[ends] - filled[:-1]) <= WINDOW)

                first, second, exact = (_text_windows(words, bounds) for words in (named, unnamed, plain))
                counted = loose(named)
                if marks is None:
                    # A question is measured by the places that its template has. If names
                    # leave it none, those of the other reading count, and then its own words.
                    has = np.bincount(owner[counted], minlength=len(bounds)) > 0
                    other = np.where(has[owner], counted, loose(unnamed))
                    has = np.bincount(owner[other], minlength=len(bounds)) > 0
                    verbatim = [(exact, whole & (~has[owner] | (counts < WINDOW)))]
                else:
                    other = loose(unnamed)
                    verbatim = [(exact, whole & (exact != second))]
                    for size in range(1, WINDOW):
                        # So few words say little: they must be a sentence or line of their own.
                        short = windows(plain, size)
                        alone = opens[:-1] & opens[np.minimum(np.arange(len(plain)) + size, len(plain))]
                        verbatim.append((np.append(short, np.zeros(len(plain) - len(short), np.uint64)), alone & (place + size <= counts)))
                kinds = [(first, counted), (second, other & ~(counted & (first == second))), *verbatim]
                values = plain if marks is not None else np.where(named != plain, plain, np.uint64(0))
                for hashes, valid in kinds:
                    if marks is not None:
                        bit = hashes >> np.uint64(64 - BITS)
                        valid = valid & (marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    chosen = np.flatnonzero(valid)
                    at = chosen[:, None] + np.arange(WINDOW)
                    slots = np.where(at < ends[chosen, None], np.append(values, np.zeros(WINDOW, np.uint64))[at], np.uint64(0)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(row + owner[chosen])),
                        pa.array(place[chosen].astype(np.int32)),
                        pa.array(hashes[chosen].astype(np.int64)), pa.FixedSizeListArray.from_arrays(slots.ravel(), WINDOW).cast(pa.list_(pa.int64())),
                    ], ["doc_id", "place", "window", "slots"])

    return run


def _bitmap(found: DataFrame) -> bytes:
    """One bit for each value that the first bits of a window can have; built by Spark in parts of 4 KB."""
    high = F.shiftrightunsigned("window", 64 - BITS) + 1
    parts = found.groupBy(F.bitmap_bucket_number(high).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(high)).alias("bits"))
    marks = bytearray(2**BITS // 8)
    for part in parts.collect():
        start = (part["part"] - 1) * len(part["bits"])
        marks[start : start + len(part["bits"])] = part["bits"]
    return bytes(marks)


def _one_to_one(values: Column) -> Column:
    """Whether each value of a question stands for one value."""
    return F.size(values) == F.size(F.array_distinct(F.transform(values, lambda v: v["item_slots"])))


def _changed(values: Column) -> Column:
    return F.size(F.filter(values, lambda v: v["item_slots"] != v["slots"]))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    item_text: str = "text", percent: int = PERCENT,
) -> DataFrame:
    """Pairs of a document and a question it holds: ``doc_id``, ``item_id``, ``found_percent``, ``changed_slots``.

    A question is found where one place of the document has at least ``percent``
    % of its template windows and each value in its placeholders stands for one
    value there. ``changed_slots`` counts values that differ: 0 for a plain copy.
    A question of fewer than five words is found only as a sentence or line of its own.
    Texts without words, and nulls, hold nothing and are held by nothing.
    Repeated rows give one pair. Rows without an id can't be named and are left out.
    """
    items = benchmark.select(F.col(item_id).cast("long"), F.col(item_text)).filter(F.col(item_id).isNotNull()).mapInArrow(
        _find_windows(None), _WINDOWS
    ).withColumnsRenamed({"doc_id": "item_id", "place": "item_place", "slots": "item_slots"}).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    found = docs.select(F.col(doc_id).cast("long"), F.col(text)).filter(F.col(doc_id).isNotNull()).mapInArrow(
        _find_windows(_bitmap(items)), _WINDOWS
    )
    totals = items.groupBy("item_id").agg(F.count_distinct("item_place").alias("item_windows"))
    matches = found.join(items, "window").withColumn("shift", F.col("place") - F.col("item_place"))

    # A copy with a word more or less continues at a shift nearby: one place still.
    near = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    values = F.filter(F.arrays_zip("item_slots", "slots"), lambda v: v["item_slots"] != 0)
    by_shift = (
        matches.groupBy("doc_id", "item_id", "shift")
        .agg(F.collect_set(F.struct("item_place", values.alias("values"))).alias("found"))
        .withColumn("opens", (F.col("shift") - F.lag("shift").over(near) > WINDOW).cast("int"))
        .withColumn("copy", F.sum(F.coalesce("opens", F.lit(0))).over(near))
    )
    # Parallel clauses of a question also match each other, a few words off. So each
    # place of it counts where it lies nearest to the shift at which most are found;
    # of equal shifts, to one at which each value stands for one value.
    own = F.array_distinct(F.flatten("found.values"))
    order = F.struct(F.size(F.array_distinct("found.item_place")), _one_to_one(own), -_changed(own), -F.col("shift"))
    main = F.max_by("shift", order).over(Window.partitionBy("doc_id", "item_id", "copy"))
    places = (
        by_shift.withColumn("main", main)
        .select("doc_id", "item_id", "copy", F.struct(F.abs(F.col("shift") - F.col("main")), "shift").alias("distance"), F.inline("found"))
        .groupBy("doc_id", "item_id", "copy", "item_place").agg(F.min_by("values", "distance").alias("values"))
    )
    copies = places.groupBy("doc_id", "item_id", "copy").agg(
        F.count(F.lit(1)).alias("windows"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")
    )
    return (
        copies.join(totals, "item_id")
        .filter((100 * F.col("windows") >= percent * F.col("item_windows")) & _one_to_one(F.col("values")))
        .select(
            "doc_id", "item_id", (100 * F.col("windows") / F.col("item_windows")).alias("found_percent"),
            _changed(F.col("values")).alias("changed_slots"),
        )
        .groupBy("doc_id", "item_id").agg(F.max("found_percent").alias("found_percent"), F.min("changed_slots").alias("changed_slots"))
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no question of ``benchmark`` is found.

    Each row is judged by its own text, also without an id and where ids repeat.
    """
    key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, key == F.col("_leak"), "left_anti").select(docs.columns)
