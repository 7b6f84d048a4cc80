"""Keep the first or last row per key in a given order.

Implemented as a grouped ``min``/``max`` over a struct whose leading fields
are the order columns, not as a window: the aggregation combines map-side, so a
key holding a third of all rows is reduced in every task before the shuffle
instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_per_key(df: DataFrame, key: list[str], order: list[str], keep: str = "first") -> DataFrame:
    """One row per distinct ``key``: the first (or last) by ``order``.

    ``order`` must be unique within a key for the choice to be deterministic.
    Null keys form one group, as in SQL grouping.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    pick = F.min if keep == "first" else F.max
    return (df.groupBy(*key).agg(pick(packed).alias("_row"))
              .select(*key, *[F.col(f"_row.{c}").alias(c) for c in order + rest])
              .select(*df.columns))


def first_of_equal_rows(df: DataFrame, fields: list[str], order: list[str]) -> DataFrame:
    """Drop rows equal in ``fields`` to an earlier row (by ``order``); null equals null."""
    return keep_per_key(df, fields, order, "first")


def first_row(df: DataFrame, order: list[str]) -> DataFrame:
    """The single first row by ``order`` (empty when ``df`` is empty)."""
    return df.orderBy(*order).limit(1)


def last_row(df: DataFrame, order: list[str]) -> DataFrame:
    """The single last row by ``order`` (empty when ``df`` is empty)."""
    return df.orderBy(*[F.col(c).desc() for c in order]).limit(1)


def all_but_last_row(df: DataFrame, order: list[str]) -> DataFrame:
    """The rows before the last one by ``order``, which must be unique."""
    last = last_row(df, order).select(*[F.col(c).alias(f"_last_{i}") for i, c in enumerate(order)])
    same = [F.col(c).eqNullSafe(F.col(f"_last_{i}")) for i, c in enumerate(order)]
    return df.join(F.broadcast(last), same, "left_anti")
