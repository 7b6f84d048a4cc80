"""How the catalogue reads dataset rows, and its governance flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size classes: below 100 MB is Small, below 1000 MB Medium, otherwise Large.
SIZE_CLASSES = ("Small", "Medium", "Large")
MEDIUM_FROM_MB = 100.0
LARGE_FROM_MB = 1000.0
# Archive candidates: more than 1000 MB and fewer than 100000 rows.
ARCHIVE_ABOVE_MB = 1000.0
ARCHIVE_BELOW_ROWS = 100_000


def read_as_catalogue(datasets: DataFrame) -> DataFrame:
    """Null size reads as 0.0, null rows as 0, an empty name as null."""
    return (datasets
            .withColumn("size_mb", F.coalesce(F.col("size_mb"), F.lit(0.0)))
            .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0).cast("bigint")))
            .withColumn("dataset_name", F.nullif(F.col("dataset_name"), F.lit(""))))


def size_category(size_mb="size_mb") -> Column:
    size = F.col(size_mb) if isinstance(size_mb, str) else size_mb
    return (F.when(size < MEDIUM_FROM_MB, "Small")
            .when(size < LARGE_FROM_MB, "Medium")
            .otherwise("Large"))


def is_archive_candidate(size_mb="size_mb", rows="rows") -> Column:
    size = F.col(size_mb) if isinstance(size_mb, str) else size_mb
    count = F.col(rows) if isinstance(rows, str) else rows
    return (size > ARCHIVE_ABOVE_MB) & (count < ARCHIVE_BELOW_ROWS)
