"""Groups of rows in tasks, and connected components across tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import cut_lineage


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups of equal ``key``, and the row each group begins at.

    The rows must arrive sorted by ``key``, a column of longs. Groups are cut
    out of the stream, so a task holds about one batch, or its largest group.
    """
    held: list[pa.RecordBatch] = []

    def ready() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        return table, np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1].column(batch.schema.get_field_index(key))[-1].as_py() != keys[0]):
            held.append(batch.slice(0, last))
            yield ready()
            held = []
        elif last:
            held = [batch.slice(0, last)]
            yield ready()
            held = []
        held.append(batch.slice(last))
    if held:
        yield ready()


def connect(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` rows the first row it is connected with.

    ``similar(i, rest)`` tells which of the rows ``rest`` are linked with row
    ``i``. Rows already connected are not compared again, so a group of copies
    takes about one comparison a row.
    """
    first, rest = np.arange(count), np.arange(count)
    while len(rest) > 1:
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = similar(queue.pop(), rest)
            found, rest = rest[near], rest[~near]
            first[found] = root
            queue.extend(found.tolist())
    return first


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all but the roots.

    ``edges`` has pairs ``a``, ``b``. In turns each node links its larger
    neighbours, then its smaller ones, to the smallest of them, until only stars
    are left: a few rounds, even for long chains. All of it stays in Spark; each
    round is written to the checkpoint folder.
    """
    star = cut_lineage(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        ends = star.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            star.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        open_ends = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 1 or up = 1 and down = 1")
        if open_ends.isEmpty():
            return star.select(F.col("a").alias("node"), F.col("b").alias("root"))
        around = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = around.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        star = cut_lineage(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
