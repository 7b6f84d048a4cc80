"""Dataset catalogue figures and governance flags.

The catalogue reads a stored row with a null size as 0.0 MB, null rows as 0
and an empty name as null; every figure below uses those values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.catalogue import is_archive_candidate, read_as_catalogue, size_category
from ..operators import metrics
from ..sources.tables import read_table

STORE_COLUMNS = ["id", "dataset_name", "source", "size_mb", "rows", "upload_date"]
UPLOAD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?\z"


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dataset_store")


def governance_flags(datasets: DataFrame) -> DataFrame:
    return (read_as_catalogue(datasets)
            .select("id", "dataset_name", "source", "size_mb", "rows",
                    size_category().alias("size_category"),
                    is_archive_candidate().alias("archive_candidate")))


def archive_list(datasets: DataFrame) -> DataFrame:
    return read_as_catalogue(datasets).where(is_archive_candidate()).select(*STORE_COLUMNS)


def size_per_source(datasets: DataFrame) -> DataFrame:
    return (read_as_catalogue(datasets).where(F.col("source").isNotNull())
            .groupBy("source").agg(F.sum("size_mb").alias("total_size_mb")))


def entries_per_source(datasets: DataFrame) -> DataFrame:
    return metrics.count_by(datasets, ["source"], "datasets", drop_null_keys=False)


def size_classes(datasets: DataFrame) -> DataFrame:
    """Exactly three rows, Small, Medium and Large, zero when a class is empty:
    one aggregate row unpivoted with ``stack``."""
    cls = size_category()
    row = read_as_catalogue(datasets).agg(
        *[F.count(F.when(cls == name, 1)).alias(name) for name in ("Small", "Medium", "Large")])
    return row.selectExpr("stack(3, 'Small', Small, 'Medium', Medium, 'Large', Large) "
                          "AS (size_category, datasets)")


def points(datasets: DataFrame) -> DataFrame:
    return read_as_catalogue(datasets).select("id", "rows", "size_mb", "source")


def of_source(datasets: DataFrame, source: str) -> DataFrame:
    return (read_as_catalogue(datasets).where(F.col("source") == F.lit(source))
            .select(*STORE_COLUMNS))


def uploads_monthly(datasets: DataFrame) -> DataFrame:
    rows = read_as_catalogue(datasets)
    uploaded = F.when(F.col("upload_date").rlike(UPLOAD_PATTERN),
                      F.col("upload_date").try_cast("timestamp_ntz"))
    return (rows.withColumn("_up", uploaded).where(F.col("_up").isNotNull())
            .groupBy(F.trunc(F.to_date("_up"), "month").alias("month"), "source")
            .agg(F.count(F.lit(1)).alias("datasets"), F.sum("size_mb").alias("total_size_mb")))


def source_summary(datasets: DataFrame) -> DataFrame:
    cls = size_category()
    return (read_as_catalogue(datasets).where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.sum("size_mb").alias("total_size_mb"),
        F.count(F.when(cls == "Small", 1)).alias("small"),
        F.count(F.when(cls == "Medium", 1)).alias("medium"),
        F.count(F.when(cls == "Large", 1)).alias("large"),
        F.count(F.when(is_archive_candidate(), 1)).alias("archive_candidates")))


# ---- jobs over the stored catalogue -------------------------------------------

def dataset_governance_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per entry: size class and archive-candidate flag."""
    return governance_flags(_store(spark, root))


def archive_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Entries over 1000 MB with fewer than 100000 rows."""
    return archive_list(_store(spark, root))


def size_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Total catalogued MB per non-null source."""
    return size_per_source(_store(spark, root))


def datasets_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Entries per source, null source kept as a group."""
    return entries_per_source(_store(spark, root))


def size_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Entries per size class (always three rows)."""
    return size_classes(_store(spark, root))


def size_vs_rows(spark: SparkSession, root: str) -> DataFrame:
    """One (rows, size_mb, source) point per entry."""
    return points(_store(spark, root))


def datasets_by_source(spark: SparkSession, root: str, source: str = "IT") -> DataFrame:
    """Entries of one source, exact match."""
    return of_source(_store(spark, root), source)


def dataset_uploads_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Entries and total MB per upload month and source."""
    return uploads_monthly(_store(spark, root))


def source_governance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source: entries, total size, size-class counts and archive candidates."""
    return source_summary(_store(spark, root))


# ---- reference SQL (DuckDB) ---------------------------------------------------

CATALOGUE_READ_SQL = """
c AS (SELECT id, nullif(dataset_name, '') AS dataset_name, source,
             coalesce(size_mb, 0.0) AS size_mb, coalesce("rows", 0) AS "rows", upload_date,
             CASE WHEN coalesce(size_mb, 0.0) < 100 THEN 'Small'
                  WHEN coalesce(size_mb, 0.0) < 1000 THEN 'Medium' ELSE 'Large' END AS size_category,
             coalesce(size_mb, 0.0) > 1000 AND coalesce("rows", 0) < 100000 AS archive_candidate
      FROM dataset_store)
"""

GOVERNANCE_FLAGS_SQL = "WITH " + CATALOGUE_READ_SQL + """
SELECT id, dataset_name, source, size_mb, "rows", size_category, archive_candidate FROM c
"""

ARCHIVE_LIST_SQL = "WITH " + CATALOGUE_READ_SQL + """
SELECT id, dataset_name, source, size_mb, "rows", upload_date FROM c WHERE archive_candidate
"""

SIZE_PER_SOURCE_SQL = "WITH " + CATALOGUE_READ_SQL + """
SELECT source, sum(size_mb) AS total_size_mb FROM c WHERE source IS NOT NULL GROUP BY 1
"""

ENTRIES_PER_SOURCE_SQL = """
SELECT source, count(*) AS datasets FROM dataset_store GROUP BY 1
"""

SIZE_CLASSES_SQL = "WITH " + CATALOGUE_READ_SQL + """
SELECT k.size_category, count(c.id) AS datasets
FROM (VALUES ('Small'), ('Medium'), ('Large')) k(size_category)
LEFT JOIN c ON c.size_category = k.size_category GROUP BY 1
"""

POINTS_SQL = "WITH " + CATALOGUE_READ_SQL + """
SELECT id, "rows", size_mb, source FROM c
"""

IT_ENTRIES_SQL = "WITH " + CATALOGUE_READ_SQL + """
SELECT id, dataset_name, source, size_mb, "rows", upload_date FROM c WHERE source = 'IT'
"""

UPLOADS_MONTHLY_SQL = "WITH " + CATALOGUE_READ_SQL + """
SELECT CAST(date_trunc('month', TRY_CAST(upload_date AS TIMESTAMP)) AS DATE) AS month, source,
       count(*) AS datasets, sum(size_mb) AS total_size_mb
FROM c WHERE regexp_full_match(upload_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
  AND TRY_CAST(upload_date AS TIMESTAMP) IS NOT NULL
GROUP BY 1, 2
"""

SOURCE_SUMMARY_SQL = "WITH " + CATALOGUE_READ_SQL + """
SELECT source, count(*) AS datasets, sum(size_mb) AS total_size_mb,
       count(*) FILTER (WHERE size_category = 'Small') AS small,
       count(*) FILTER (WHERE size_category = 'Medium') AS medium,
       count(*) FILTER (WHERE size_category = 'Large') AS large,
       count(*) FILTER (WHERE archive_candidate) AS archive_candidates
FROM c WHERE source IS NOT NULL GROUP BY 1
"""
