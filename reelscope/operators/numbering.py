"""Global 1-based row numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-sorted across many partitions, each row
gets its partition index and its index inside the partition, and a tiny
table of per-partition counts (one row per partition) yields the offset
that turns local indices into global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.session import cut_lineage

# monotonically_increasing_id() puts the partition index in the upper 31
# bits and the row index within the partition in the lower 33 bits.
_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a column ``name`` numbering rows 1..n in ``order``.

    ``order`` must be a total order (end it with a unique key) so the
    numbering is deterministic. The sorted, tagged rows are written to the
    shared checkpoint folder once, so the count pass and the numbering pass
    read identical partitions.
    """
    tagged = cut_lineage(
        df.orderBy(*order).withColumn("_rowtag", F.monotonically_increasing_id())
    )
    part = F.shiftright("_rowtag", _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a single-task window is fine.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return out.withColumn(
        name, F.col("_offset") + F.col("_rowtag").bitwiseAND(F.lit(_LOCAL_MASK)) + 1
    ).drop("_rowtag", "_part", "_offset")


def number_top(df: DataFrame, order: list[Column], k: int, skip: int = 0,
               name: str = "position") -> DataFrame:
    """Rows ``skip+1 .. skip+k`` of ``order`` with their global positions.

    Runs as a top-k (``TakeOrderedAndProject``): each partition keeps only
    ``skip + k`` candidates. The numbering window then covers at most ``k``
    rows.
    """
    page = df.orderBy(*order).offset(skip).limit(k) if skip else df.orderBy(*order).limit(k)
    return page.withColumn(name, F.row_number().over(Window.orderBy(*order)) + F.lit(skip))
