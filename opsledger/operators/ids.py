"""Consecutive new keys in source order.

A global ``row_number`` would pull every row into one task.  Instead rows are
cut into blocks of at most ``block_rows`` consecutive positions; the per-block
counts (a small table) get a running offset, and each block numbers its own
rows.  No task ever holds more than one block, however the input is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 20


def assign_consecutive_ids(df: DataFrame, order: list[str], start: Column,
                           id_col: str = "id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give each row ``start + position`` in the order ``order``.

    ``order`` is a list of columns, unique together; the last one must be
    integral (a line number or request number).  ``start`` may be a literal or
    a scalar subquery column.
    """
    *lead, seq = order
    blocked = df.withColumn("_blk", F.floor(F.col(seq) / F.lit(block_rows)))
    keys = lead + ["_blk"]
    counts = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0)))
               .drop("_n"))
    within = Window.partitionBy(*keys).orderBy(seq)
    numbered = (blocked.join(offsets, keys)
                .withColumn(id_col, (start + F.col("_off") + F.row_number().over(within) - 1)
                            .cast("bigint")))
    return numbered.drop("_blk", "_off")


def max_id(*frames: DataFrame, col: str = "id") -> Column:
    """Largest ``col`` over the frames as a scalar subquery column (null when empty)."""
    parts = [f.select(F.col(col).cast("bigint").alias("_k")) for f in frames]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.agg(F.max("_k")).scalar()


def next_id_after(*frames: DataFrame, col: str = "id") -> Column:
    """One above the largest ``col`` of the frames; 1 when they hold no key."""
    return F.coalesce(max_id(*frames, col=col), F.lit(0)) + F.lit(1)
