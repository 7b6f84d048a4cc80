"""Incident figures: trends, breakdowns, KPIs, top types and listings.

A dated incident is a stored incident whose ``reported_date`` is a calendar date
``yyyy-M-d`` with an optional time and an ignored zone suffix; every figure
counts dated incidents only, while listings show all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import dated_timestamp, iso_elapsed_days, month_start
from ..functions.text import equals_ignore_case
from ..operators import metrics
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table

STORE_COLUMNS = ["id", "type", "severity", "status", "reported_date", "resolved_date"]
TOP_TYPES = 5


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incident_store")


# ---- transforms over an incident table ------------------------------------

def dated(incidents: DataFrame) -> DataFrame:
    """Dated incidents with their parsed report time in ``reported_ts``."""
    return (incidents.withColumn("reported_ts", dated_timestamp("reported_date"))
            .where(F.col("reported_ts").isNotNull()))


def monthly_counts(incidents: DataFrame) -> DataFrame:
    return metrics.per_period(dated(incidents), "reported_ts", "month", "incident_count")


def daily_counts(incidents: DataFrame) -> DataFrame:
    return metrics.per_period(dated(incidents), "reported_ts", "day", "incident_count")


def trend(incidents: DataFrame) -> DataFrame:
    return metrics.grain_trend(dated(incidents), "reported_ts")


def severity_trend_of(incidents: DataFrame) -> DataFrame:
    return (metrics.grain_trend(dated(incidents), "reported_ts", ["severity"])
            .select("grain", "period", "severity", "incident_count"))


def top_types(incidents: DataFrame, k: int = TOP_TYPES) -> DataFrame:
    return metrics.top_k(dated(incidents), "type", k, "incident_count")


def top_type_incidents(incidents: DataFrame, k: int = TOP_TYPES) -> DataFrame:
    rows = dated(incidents)
    best = metrics.top_k(rows, "type", k, "incident_count")
    return metrics.keep_values(rows, best, "type").select(*STORE_COLUMNS)


def top_type_trend(incidents: DataFrame, k: int = TOP_TYPES) -> DataFrame:
    rows = dated(incidents)
    best = metrics.top_k(rows, "type", k, "incident_count")
    chosen = metrics.keep_values(rows, best, "type")
    return (metrics.grain_trend(chosen, "reported_ts", ["type"])
            .select("grain", "period", "type", "incident_count"))


def status_shares(incidents: DataFrame) -> DataFrame:
    counts = metrics.count_by(dated(incidents), ["status"], "incident_count")
    return metrics.with_share(counts, "incident_count")


def severity_counts(incidents: DataFrame) -> DataFrame:
    return metrics.count_by(dated(incidents), ["severity"], "incident_count")


def kpis(incidents: DataFrame) -> DataFrame:
    """Total, critical and open dated incidents; case ignored, no trimming."""
    rows = dated(incidents)
    return rows.agg(
        F.count(F.lit(1)).alias("total_incidents"),
        F.count(F.when(equals_ignore_case("severity", "critical"), 1)).alias("critical_incidents"),
        F.count(F.when(equals_ignore_case("status", "open"), 1)).alias("open_incidents"))


def month_count(incidents: DataFrame) -> DataFrame:
    return dated(incidents).agg(
        F.count_distinct(month_start("reported_ts")).cast("bigint").alias("distinct_months"))


def ordered(incidents: DataFrame) -> DataFrame:
    """Every incident with its 1-based position by report-date text (code-point
    order, nulls first), then id.

    The position is a global rank, so the rows are range-partitioned by the sort
    key and each partition counts its own rows; see :func:`_global_positions`.
    """
    return _global_positions(incidents, [F.asc_nulls_first("reported_date"), F.asc("id")],
                             ["reported_date", "id"]).select("position", *STORE_COLUMNS)


def _global_positions(df: DataFrame, sort_cols, key_cols: list[str]) -> DataFrame:
    """Gap-free 1-based positions in a total order without a single-task window.

    Rows are range-partitioned on the order (Spark samples the key to cut
    balanced ranges) and sorted within partitions.  ``monotonically_increasing_id``
    numbers rows consecutively inside a partition from ``partition_id << 33``, so
    a row's place in its partition is known; a per-partition count (one row per
    partition, safe to broadcast) gives each partition its starting offset.

    The sorted partitions are checkpointed to the shared checkpoint folder so
    that the count and the numbering read the very same partitions (two
    separate plans could be cut or coalesced differently), and so that a lost
    executor does not force the sort to run again.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .checkpoint(eager=True)
              .withColumn("_part", F.spark_partition_id().cast("bigint"))
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn("position", (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
            .drop("_part", "_idx", "_off"))


def of_type(incidents: DataFrame, incident_type: str) -> DataFrame:
    """Incidents whose type equals ``incident_type`` exactly, with their
    position among the matches in listing order."""
    matches = incidents.where(F.col("type") == F.lit(incident_type))
    return _global_positions(matches, [F.asc_nulls_first("reported_date"), F.asc("id")],
                             ["reported_date", "id"]).select("position", *STORE_COLUMNS)


def resolution_days(incidents: DataFrame) -> DataFrame:
    return incidents.select("id", iso_elapsed_days("reported_date", "resolved_date")
                            .alias("resolution_days"))


def resolution_by_severity_of(incidents: DataFrame) -> DataFrame:
    days = F.col("resolution_days")
    rows = incidents.withColumn("resolution_days",
                                iso_elapsed_days("reported_date", "resolved_date"))
    return (rows.where(F.col("severity").isNotNull()).groupBy("severity").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(days).alias("resolved_known"),
        F.avg(days).alias("avg_resolution_days"),
        *metrics.exact_percentiles(days, [0.5], ["p50_days"], empty_value=None)))


def type_severity_matrix_of(incidents: DataFrame) -> DataFrame:
    return metrics.count_by(dated(incidents), ["type", "severity"], "incident_count")


def open_by_severity_of(incidents: DataFrame) -> DataFrame:
    rows = dated(incidents).where(equals_ignore_case("status", "open")
                                  & F.col("severity").isNotNull())
    return rows.groupBy("severity").agg(F.count(F.lit(1)).alias("open_incidents"),
                                        F.min("reported_ts").alias("oldest_reported"))


# ---- jobs over the stored incident table -----------------------------------

def sla_by_type(incidents: DataFrame, sla_days: int = 7) -> DataFrame:
    """Per type, how many incidents were resolved within ``sla_days``, of those with a known duration."""
    if not 1 <= int(sla_days) <= 90:
        raise ValueError("sla_days must be between 1 and 90")
    days = iso_elapsed_days("reported_date", "resolved_date")
    return (incidents.where(F.col("type").isNotNull()).select("type", days.alias("days")).groupBy("type")
            .agg(F.count(F.lit(1)).alias("incidents"), *metrics.sla_counts(F.col("days"), int(sla_days))))


def rising_types(incidents: DataFrame) -> DataFrame:
    """Types with more incidents in the three months up to the latest report than in the three before."""
    days = dated(incidents).select("type", F.to_date("reported_ts").alias("day"))
    latest = days.select(F.max("day")).scalar()
    recent = F.col("day") > F.add_months(latest, -3)
    counts = (days.where(F.col("type").isNotNull() & (F.col("day") > F.add_months(latest, -6))).groupBy("type")
              .agg(F.count_if(~recent).alias("previous_count"), F.count_if(recent).alias("recent_count")))
    return (counts.withColumn("increase", F.col("recent_count") - F.col("previous_count"))
            .where(F.col("increase") > 0))


def incident_sla_by_type(spark: SparkSession, root: str, sla_days: int = 7) -> DataFrame:
    """Share of incidents per type resolved within a number of days."""
    return sla_by_type(_store(spark, root), sla_days)


def rising_incident_types(spark: SparkSession, root: str) -> DataFrame:
    """Incident types that increased in the last three months, to show where to look first."""
    return rising_types(_store(spark, root))


def incidents_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Dated incidents per calendar month."""
    return monthly_counts(_store(spark, root))


def incidents_daily(spark: SparkSession, root: str) -> DataFrame:
    """Dated incidents per calendar day."""
    return daily_counts(_store(spark, root))


def incident_trend(spark: SparkSession, root: str) -> DataFrame:
    """Incident counts at the data-chosen grain (month, or day within one month)."""
    return trend(_store(spark, root))


def severity_trend(spark: SparkSession, root: str) -> DataFrame:
    """The incident trend split by severity (exact text)."""
    return severity_trend_of(_store(spark, root))


def top_categories(spark: SparkSession, root: str, k: int = TOP_TYPES) -> DataFrame:
    """The k most frequent types among dated incidents, ranked."""
    return top_types(_store(spark, root), k)


def top_category_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Dated incidents of the five most frequent types."""
    return top_type_incidents(_store(spark, root))


def top_category_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trend of the five most frequent types, at the grain of their own rows."""
    return top_type_trend(_store(spark, root))


def status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Dated incidents per status with each status's share."""
    return status_shares(_store(spark, root))


def severity_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Dated incidents per severity."""
    return severity_counts(_store(spark, root))


def incident_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures: total, critical and open dated incidents."""
    return kpis(_store(spark, root))


def distinct_months(spark: SparkSession, root: str) -> DataFrame:
    """Distinct calendar months among dated incidents (decides the trend grain)."""
    return month_count(_store(spark, root))


def incidents_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The incident listing with positions."""
    return ordered(_store(spark, root))


def incidents_by_type(spark: SparkSession, root: str, incident_type: str = "Phishing") -> DataFrame:
    """Incidents of one type (exact match) in listing order."""
    return of_type(_store(spark, root), incident_type)


def incident_resolution_days(spark: SparkSession, root: str) -> DataFrame:
    """Per incident, floored days from report to resolution, or null."""
    return resolution_days(_store(spark, root))


def incident_resolution_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Per severity: incidents, computable resolution times, their mean and median."""
    return resolution_by_severity_of(_store(spark, root))


def incident_type_severity_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Dated incidents per observed (type, severity) pair."""
    return type_severity_matrix_of(_store(spark, root))


def open_incidents_by_severity(spark: SparkSession, root: str) -> DataFrame:
    """Open dated incidents per severity with the oldest report time."""
    return open_by_severity_of(_store(spark, root))


# ---- reference SQL (DuckDB) for the figures above -----------------------------

DATED_INCIDENTS_SQL = r"""
dated AS (
  SELECT *, TRY_CAST(regexp_replace(reported_date, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS reported_ts
  FROM incident_store
  WHERE regexp_full_match(reported_date,
    '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
), d AS (SELECT * FROM dated WHERE reported_ts IS NOT NULL)
"""

INCIDENTS_PER_MONTH_SQL = "WITH " + DATED_INCIDENTS_SQL + """
SELECT CAST(date_trunc('month', reported_ts) AS DATE) AS month, count(*) AS incident_count
FROM d GROUP BY 1
"""

INCIDENTS_PER_DAY_SQL = "WITH " + DATED_INCIDENTS_SQL + """
SELECT CAST(reported_ts AS DATE) AS day, count(*) AS incident_count FROM d GROUP BY 1
"""

INCIDENT_TREND_SQL = "WITH " + DATED_INCIDENTS_SQL + """,
g AS (SELECT count(DISTINCT date_trunc('month', reported_ts)) >= 2 AS monthly FROM d)
SELECT CASE WHEN g.monthly THEN 'month' ELSE 'day' END AS grain,
       CASE WHEN g.monthly THEN CAST(date_trunc('month', reported_ts) AS DATE)
            ELSE CAST(reported_ts AS DATE) END AS period,
       count(*) AS incident_count
FROM d, g GROUP BY 1, 2
"""

SEVERITY_TREND_SQL = "WITH " + DATED_INCIDENTS_SQL + """,
g AS (SELECT count(DISTINCT date_trunc('month', reported_ts)) >= 2 AS monthly FROM d)
SELECT CASE WHEN g.monthly THEN 'month' ELSE 'day' END AS grain,
       CASE WHEN g.monthly THEN CAST(date_trunc('month', reported_ts) AS DATE)
            ELSE CAST(reported_ts AS DATE) END AS period,
       severity, count(*) AS incident_count
FROM d, g WHERE severity IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_TYPES_SQL = "WITH " + DATED_INCIDENTS_SQL + """,
c AS (SELECT type, count(*) AS incident_count FROM d WHERE type IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY incident_count DESC, type) AS INTEGER) AS rank, type, incident_count
FROM c ORDER BY incident_count DESC, type LIMIT 5
"""

TOP_TYPE_INCIDENTS_SQL = "WITH " + DATED_INCIDENTS_SQL + """,
c AS (SELECT type, count(*) AS n FROM d WHERE type IS NOT NULL GROUP BY 1 ORDER BY n DESC, type LIMIT 5)
SELECT id, type, severity, status, reported_date, resolved_date FROM d WHERE type IN (SELECT type FROM c)
"""

TOP_TYPE_TREND_SQL = "WITH " + DATED_INCIDENTS_SQL + """,
c AS (SELECT type, count(*) AS n FROM d WHERE type IS NOT NULL GROUP BY 1 ORDER BY n DESC, type LIMIT 5),
t AS (SELECT * FROM d WHERE type IN (SELECT type FROM c)),
g AS (SELECT count(DISTINCT date_trunc('month', reported_ts)) >= 2 AS monthly FROM t)
SELECT CASE WHEN g.monthly THEN 'month' ELSE 'day' END AS grain,
       CASE WHEN g.monthly THEN CAST(date_trunc('month', reported_ts) AS DATE)
            ELSE CAST(reported_ts AS DATE) END AS period,
       type, count(*) AS incident_count
FROM t, g GROUP BY 1, 2, 3
"""

STATUS_SHARES_SQL = "WITH " + DATED_INCIDENTS_SQL + """,
c AS (SELECT status, count(*) AS incident_count FROM d WHERE status IS NOT NULL GROUP BY 1)
SELECT status, incident_count, incident_count / sum(incident_count) OVER () AS share FROM c
"""

SEVERITY_COUNTS_SQL = "WITH " + DATED_INCIDENTS_SQL + """
SELECT severity, count(*) AS incident_count FROM d WHERE severity IS NOT NULL GROUP BY 1
"""

INCIDENT_KPIS_SQL = "WITH " + DATED_INCIDENTS_SQL + """
SELECT count(*) AS total_incidents,
       count(*) FILTER (WHERE lower(severity) = 'critical') AS critical_incidents,
       count(*) FILTER (WHERE lower(status) = 'open') AS open_incidents
FROM d
"""

DISTINCT_MONTHS_SQL = "WITH " + DATED_INCIDENTS_SQL + """
SELECT count(DISTINCT date_trunc('month', reported_ts)) AS distinct_months FROM d
"""

INCIDENT_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY reported_date ASC NULLS FIRST, id) AS position,
       id, type, severity, status, reported_date, resolved_date
FROM incident_store
"""

PHISHING_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY reported_date ASC NULLS FIRST, id) AS position,
       id, type, severity, status, reported_date, resolved_date
FROM incident_store WHERE type = 'Phishing'
"""

TYPE_SEVERITY_COUNTS_SQL = "WITH " + DATED_INCIDENTS_SQL + """
SELECT type, severity, count(*) AS incident_count FROM d
WHERE type IS NOT NULL AND severity IS NOT NULL GROUP BY 1, 2
"""

OPEN_BY_SEVERITY_SQL = "WITH " + DATED_INCIDENTS_SQL + """
SELECT severity, count(*) AS open_incidents, min(reported_ts) AS oldest_reported
FROM d WHERE lower(status) = 'open' AND severity IS NOT NULL GROUP BY 1
"""

ISO_DAYS_SQL_TEMPLATE = r"""
SELECT id, CAST(CASE
    WHEN NOT (regexp_full_match({a}, '{iso}') AND regexp_full_match({b}, '{iso}')) THEN NULL
    WHEN regexp_matches({a}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') AND regexp_matches({b}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
      THEN floor((epoch_us(TRY_CAST({b} AS TIMESTAMPTZ)) - epoch_us(TRY_CAST({a} AS TIMESTAMPTZ))) / 86400000000.0)
    WHEN NOT regexp_matches({a}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') AND NOT regexp_matches({b}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
      THEN floor((epoch_us(TRY_CAST({b} AS TIMESTAMP)) - epoch_us(TRY_CAST({a} AS TIMESTAMP))) / 86400000000.0)
  END AS BIGINT) AS resolution_days
FROM {table}
"""
_ISO_SQL_PATTERN = r"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,6}})?)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?"

INCIDENT_DAYS_SQL = ISO_DAYS_SQL_TEMPLATE.format(
    a="reported_date", b="resolved_date", table="incident_store",
    iso=_ISO_SQL_PATTERN.replace("{{", "{").replace("}}", "}"))
