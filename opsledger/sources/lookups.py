"""Large tables stored so that looking up a few keys reads little of them.

Rows lie sorted by key, so the key ranges that Parquet keeps for each group of rows rule out
most groups.  Bloom filters rule out those whose range holds a key that none of their rows has.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: More keys than this are better joined with the table.
MAX_KEYS = 100
ROW_GROUP_BYTES = 16 << 20


def store_for_lookups(rows: DataFrame, folder: str, key: str, row_group_bytes: int = ROW_GROUP_BYTES,
                      files: int | None = None) -> None:
    """Write rows sorted by ``key``, in files of separate key ranges.

    Each file is sorted by one task; for a large table, ``files`` says how many there are."""
    ranges = rows.repartitionByRange(files, key) if files else rows.repartitionByRange(key)
    (ranges.sortWithinPartitions(key).write.mode("errorifexists")
     .option("parquet.block.size", row_group_bytes)
     .option(f"parquet.bloom.filter.enabled#{key}", "true")
     .option("parquet.bloom.filter.adaptive.enabled", "true")
     .parquet(folder))


def find_rows(spark: SparkSession, folder: str, key: str, values: Iterable) -> DataFrame:
    """All stored rows with one of the given keys; a null key finds nothing.

    Each key is compared by itself, as Spark hands a long ``IN`` list to Parquet only as a range."""
    wanted = {v for v in values if v is not None}
    if len(wanted) > MAX_KEYS:
        raise ValueError(f"{len(wanted)} keys; join more than {MAX_KEYS} with the table instead")
    return spark.read.parquet(folder).where(reduce(or_, [F.col(key) == F.lit(v) for v in wanted], F.lit(False)))
