"""How far conversations begin alike, as a tree of their shared beginnings.

A node stands for a sequence of first turns, the root for none. Its members are
the conversations that begin so. Training or serving can reuse the work done on
a shared beginning; ``saved_tokens`` says how much that is.

A beginning is known by two 64-bit numbers, running XORs over hashes of its
turns and their places: two different ones are mixed up with a chance of about
2**-128 a pair. Texts are hashed where they are read and move no further.

Sums over subtrees take a few rounds however deep the tree is. Depths are cut
into bands of ``BAND``. First each node adds its value to its ancestors in its own
band. Band roots then hold what their band has below them, and are themselves
the nodes of a tree that is ``BAND`` times less deep, summed up in the same way.
Last, finished totals of band roots go to the nodes of the band above. No node
ever gives more than ``BAND`` rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import written

BAND = 16
# Conversations that end at one node are listed in pieces of this many ids.
LISTED_IDS = 1 << 16

_WORD = r"[^\x20\x09-\x0D]+"
_SUMS = ("n_leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the tree of conversations.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    conversation's turns are ordered by ``turn``, null first, and those of the same
    number in a fixed order. A null role or text is empty. Rows without a conv_id
    belong to nothing. ``conversations`` may name further conv_ids, of
    conversations without any turn: they are members of the root. Without any
    conversation there is no node.

    Returns conv_id (smallest member), depth, parent_conv_id (the parent's
    conv_id, null for the root), n_convs, n_children, n_leaves (nodes without
    children in the subtree, the node included), saved_tokens (over the subtree,
    the words of a node's last turn times its members but one) and ends_sha256
    (of the ascending, comma-joined ids of the conversations that end here).
    """
    members = written(_members(turns, conversations, band), "beginnings")
    kept = written(members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "parent", "words", "chain")]), "nodes")
    children = kept.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = written(kept.join(children, "node", "left").select(
        *[kept[c] for c in ("node", "conv_id", "n_convs", "depth", "parent", "chain")],
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "tree")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _end_digests(members.where("is_end"))
    return nodes.drop(*_SUMS, "chain").join(_subtree_sums(nodes, members, band), "node").join(ends, "node", "left").join(
        parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", *_SUMS,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))


def _members(turns: DataFrame, conversations: DataFrame | None, band: int) -> DataFrame:
    """A row for each beginning of each conversation, the empty one included.

    conv_id, depth, node, parent, words (of the last turn), is_end, and chain: the
    node after its ``band`` nearest ancestors, the farthest first.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.regexp_count(said[1], F.lit(_WORD)).cast("long").alias("words"),
        *[F.xxhash64(F.lit(lane), *said).alias(f"h{lane}") for lane in (1, 2)])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "h1", "h2")
    placed = hashed.withColumn("depth", F.row_number().over(order)).select(
        "*", *[F.xxhash64("depth", f"h{lane}").alias(f"s{lane}") for lane in (1, 2)])
    run = order.rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", *[F.bit_xor(f"s{lane}").over(run).alias(f"x{lane}") for lane in (1, 2)],
                           F.lead("depth").over(order).isNull().alias("is_end"))
    node = F.struct(*[F.col(f"x{lane}").alias(f"x{lane}") for lane in (1, 2)])
    parent = F.struct(*[F.col(f"x{lane}").bitwiseXOR(F.col(f"s{lane}")).alias(f"x{lane}") for lane in (1, 2)])
    root = F.struct(*[F.lit(0).cast("long").alias(f"x{lane}") for lane in (1, 2)])
    near = order.rowsBetween(-band, 0)
    beginnings = summed.withColumns({"node": node, "parent": parent}).withColumn("chain", F.collect_list("node").over(near))
    # The root is the first ancestor of the first ``band`` turns.
    chain = F.when(F.col("depth") <= band, F.concat(F.array(root), "chain")).otherwise(F.col("chain"))
    columns = ["conv_id", "depth", "node", "parent", "words", "is_end", "chain"]
    below = beginnings.withColumn("chain", chain).select(columns)
    no_turns = turns.select("conv_id").limit(0) if conversations is None else conversations.select("conv_id").where(
        "conv_id is not null").join(turns.select("conv_id"), "conv_id", "left_anti").distinct()
    # A conversation with a turn begins at the root, too, but doesn't end there.
    roots = below.where("depth = 1").select("conv_id", F.lit(False).alias("is_end")).unionByName(
        no_turns.withColumn("is_end", F.lit(True)))
    return below.unionByName(roots.select(
        "conv_id", F.lit(0).alias("depth"), root.alias("node"), F.lit(None).cast(below.schema["parent"].dataType).alias("parent"),
        F.lit(0).cast("long").alias("words"), "is_end", F.array(root).alias("chain")))


def _subtree_sums(nodes: DataFrame, members: DataFrame, band: int) -> DataFrame:
    """node and the sums of its subtree, band by band."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    levels, step = [nodes.select("node", "depth", "chain")], band
    while step <= deepest:
        # Band roots of the level below, with the chain of band roots above them.
        rows = members.where(F.col("depth") % step == 0).select("conv_id", "node", "depth")
        near = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-band, 0)
        chains = rows.withColumn("chain", F.collect_list("node").over(near))
        levels.append(written(chains.groupBy("node").agg(*[F.first(c).alias(c) for c in ("depth", "chain")]), "band_roots"))
        step *= band

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(*[F.sum(c).alias(c) for c in _SUMS])

    own, in_band, step = nodes.select("node", *_SUMS), [], 1
    for level in levels:
        place = F.floor(F.col("depth") / step) % band
        inside = F.slice("chain", (-place - 1).cast("int"), (place + 1).cast("int"))
        own = added(level.join(own, "node").select(F.explode(inside).alias("node"), *_SUMS))
        own = written(own, "band_sums") if len(levels) > 1 else own
        in_band.append(own)
        step *= band
    total = in_band.pop()
    for level in reversed(levels[:-1]):
        step //= band
        roots = level.where((F.col("depth") % step == 0) & (F.col("depth") > 0)).join(total, "node")
        above = F.slice("chain", 1, band)
        total = added(in_band.pop().unionByName(roots.select(F.explode(above).alias("node"), *_SUMS)))
    return total


def _end_digests(ends: DataFrame) -> DataFrame:
    """node, ends_sha256: the digest of the ids of the conversations that end at each node.

    Ids are joined in pieces of bounded length; a piece list is hashed as it is
    read, so that a node where very many conversations end takes no more memory.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / LISTED_IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    rows = pieces.select("node.*", "piece", "ids").repartition("x1", "x2").sortWithinPartitions("x1", "x2", "piece")
    digests = rows.select("x1", "x2", "ids").mapInArrow(_digest_runs, "x1 long, x2 long, ends_sha256 string")
    return digests.select(F.struct("x1", "x2").alias("node"), "ends_sha256")


def _digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per run of rows with equal x1 and x2, over their texts joined by commas."""
    key, sha, done = None, hashlib.sha256(), []

    def rows() -> pa.RecordBatch:
        columns = list(zip(*done, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2])],
                                          names=["x1", "x2", "ends_sha256"])

    for batch in batches:
        for x1, x2, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (x1, x2) == key:
                sha.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append((*key, sha.hexdigest()))
            key, sha = (x1, x2), hashlib.sha256(ids.encode())
        if done:
            yield rows()
            done = []
    if key is not None:
        done.append((*key, sha.hexdigest()))
        yield rows()
