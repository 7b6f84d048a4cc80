"""Service-desk figures: resolution times, SLA compliance, percentiles,
volumes per staff, category and month, and date anomalies.

Two duration rules exist.  The dashboard figures use the strict rule (dates
``yyyy-M-d`` with an optional ``H:mm[:ss]``; a malformed stored date fails the
job, naming the ticket).  Per-record durations and anomaly checks use the
lenient rule (ISO 8601, then a date-only retry; null when not computable).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import (lenient_elapsed_days, month_start, strict_ticket_days,
                               strict_ticket_timestamp, with_valid_ticket_dates)
from ..operators import metrics
from ..sources.tables import read_table
from .incidents import ISO_DAYS_SQL_TEMPLATE, _ISO_SQL_PATTERN

SLA_DAYS = 7
PERCENTILES = [0.5, 0.75, 0.9]
PERCENTILE_NAMES = ["p50_days", "p75_days", "p90_days"]


def _store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticket_store")


def with_days(tickets: DataFrame) -> DataFrame:
    """Tickets with strict ``resolution_days`` (fails on a malformed date)."""
    return tickets.withColumn("resolution_days",
                              strict_ticket_days("opened_date", "closed_date", "id"))


def _having(tickets: DataFrame, column: str) -> DataFrame:
    """Tickets with a value in ``column``; a malformed date fails the job on any ticket."""
    return tickets.where(with_valid_ticket_dates(F.col(column).isNotNull(), "opened_date", "closed_date", "id"))


def known_resolution(tickets: DataFrame) -> DataFrame:
    return (with_days(tickets).where(F.col("resolution_days").isNotNull())
            .select("id", "status", "resolution_days"))


def avg_by_status(tickets: DataFrame) -> DataFrame:
    return (with_days(_having(tickets, "status")).groupBy("status")
            .agg(F.avg("resolution_days").alias("avg_resolution_days")))


def per_staff(tickets: DataFrame) -> DataFrame:
    return metrics.count_by(tickets, ["staff"], "tickets")


def opened_monthly(tickets: DataFrame) -> DataFrame:
    opened = tickets.withColumn("_opened", strict_ticket_timestamp("opened_date", "id"))
    return metrics.per_period(opened, "_opened", "month", "tickets")


def histogram(tickets: DataFrame, max_bins: int = 30) -> DataFrame:
    return metrics.equal_width_histogram(with_days(tickets), "resolution_days", max_bins, "tickets")


def sla(tickets: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    if not 1 <= int(sla_days) <= 90:
        raise ValueError("sla_days must be between 1 and 90")
    row = with_days(tickets).agg(*metrics.sla_counts(F.col("resolution_days"), int(sla_days)))
    return row.select(F.lit(int(sla_days)).cast("int").alias("sla_days"), "known_durations",
                      "compliant", "compliance",
                      metrics.whole_percent(F.col("compliance")).alias("compliance_percent"))


def percentiles(tickets: DataFrame) -> DataFrame:
    return with_days(tickets).agg(*metrics.exact_percentiles(
        F.col("resolution_days"), PERCENTILES, PERCENTILE_NAMES))


def percentiles_approx(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return with_days(tickets).agg(*metrics.approx_percentiles(
        F.col("resolution_days"), PERCENTILES, PERCENTILE_NAMES, accuracy))


def lenient_days(tickets: DataFrame) -> DataFrame:
    return tickets.select("id", lenient_elapsed_days("opened_date", "closed_date")
                          .alias("resolution_days"))


def date_anomalies(tickets: DataFrame) -> DataFrame:
    """One row per (ticket, anomaly): closed_before_opened, open_with_close_date,
    over_a_year, unparsable_date."""
    days = lenient_elapsed_days("opened_date", "closed_date")
    rows = tickets.select("id", "status", "opened_date", "closed_date", days.alias("resolution_days"))
    is_open = F.lower(F.regexp_replace(F.col("status"), r"(?U)^\s+|\s+$", "")) == F.lit("open")
    checks = F.array(
        F.when(F.col("resolution_days") < 0, F.lit("closed_before_opened")),
        F.when(is_open & F.col("closed_date").isNotNull(), F.lit("open_with_close_date")),
        F.when(F.col("resolution_days") > 365, F.lit("over_a_year")),
        F.when(F.col("opened_date").isNotNull() & F.col("closed_date").isNotNull()
               & F.col("resolution_days").isNull(), F.lit("unparsable_date")))
    return (rows.select("id", "resolution_days", F.explode(checks).alias("anomaly"))
            .where(F.col("anomaly").isNotNull())
            .select("id", "anomaly", "resolution_days"))


def staff_scorecard(tickets: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    days = F.col("resolution_days")
    return (with_days(_having(tickets, "staff")).groupBy("staff").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(days).alias("known_durations"),
        F.avg(days).alias("avg_resolution_days"),
        F.count(F.when(days <= sla_days, 1)).alias("compliant"))
        .withColumn("compliance", F.when(F.col("known_durations") > 0,
                                         F.col("compliant") / F.col("known_durations"))))


def category_summary(tickets: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    days = F.col("resolution_days")
    known = F.count(days)
    return (with_days(_having(tickets, "category")).groupBy("category").agg(
        F.count(F.lit(1)).alias("tickets"),
        known.alias("known_durations"),
        F.avg(days).alias("avg_resolution_days"),
        *metrics.exact_percentiles(days, [0.5], ["p50_days"]),
        F.when(known > 0, F.count(F.when(days <= sla_days, 1)) / known).alias("compliance")))


def monthly_sla(tickets: DataFrame, sla_days: int = SLA_DAYS) -> DataFrame:
    days = F.col("resolution_days")
    rows = with_days(_having(tickets, "opened_date")).withColumn(
        "_opened", strict_ticket_timestamp("opened_date", "id"))
    return (rows.groupBy(month_start("_opened").alias("month")).agg(
        F.count(F.lit(1)).alias("tickets"),
        *metrics.sla_counts(days, sla_days)))


def backlog_by_month(tickets: DataFrame) -> DataFrame:
    """Tickets still open at the end of each month, from the first opening on.

    Openings and closings are summed per month and then accumulated; a ticket closed
    in the month of its opening or before it is never in the backlog."""
    dates = _having(tickets, "opened_date").select(
        month_start(strict_ticket_timestamp("opened_date", "id")).alias("opened"),
        month_start(strict_ticket_timestamp("closed_date", "id")).alias("closed"))
    changes = (dates.select(F.explode(F.array(
        F.struct(F.col("opened").alias("month"), F.lit(1).alias("change")),
        F.struct(F.when(F.col("closed").isNotNull(), F.greatest("opened", "closed")).alias("month"),
                 F.lit(-1).alias("change")))).alias("event"))
        .select("event.*").where(F.col("month").isNotNull())
        .groupBy("month").agg(F.sum("change").alias("change")))
    months = (changes.agg(F.min("month").alias("first"), F.max("month").alias("last"))
              .where(F.col("first").isNotNull())
              .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")))
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("month"))
    return months.join(changes, "month", "left").select("month", so_far.cast("bigint").alias("open_tickets"))


# ---- jobs over the stored ticket table --------------------------------------

def ticket_backlog_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Tickets still open at each month end, from opening and closing dates."""
    return backlog_by_month(_store(spark, root))


def tickets_with_known_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Tickets whose resolution time is known, whatever their status."""
    return known_resolution(_store(spark, root))


def avg_resolution_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Mean resolution days per status (null when a status has no duration)."""
    return avg_by_status(_store(spark, root))


def tickets_per_staff(spark: SparkSession, root: str) -> DataFrame:
    """Tickets per staff member over all statuses."""
    return per_staff(_store(spark, root))


def tickets_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Tickets opened per calendar month (always monthly)."""
    return opened_monthly(_store(spark, root))


def resolution_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Known resolution times in at most 30 equal-width day bins."""
    return histogram(_store(spark, root))


def sla_compliance(spark: SparkSession, root: str, sla_days: int = SLA_DAYS) -> DataFrame:
    """Share of known resolution times within ``sla_days`` days."""
    return sla(_store(spark, root), sla_days)


def resolution_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 75th and 90th percentile of resolution days."""
    return percentiles(_store(spark, root))


def resolution_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based percentiles for ticket tables too large for exact ones."""
    return percentiles_approx(_store(spark, root))


def ticket_resolution_days(spark: SparkSession, root: str) -> DataFrame:
    """Per ticket, lenient floored days from opening to closing."""
    return lenient_days(_store(spark, root))


def ticket_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Tickets whose dates contradict each other or their status."""
    return date_anomalies(_store(spark, root))


def staff_sla_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per staff member: volume, mean resolution time and SLA compliance."""
    return staff_scorecard(_store(spark, root))


def category_resolution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per category: volume, mean and median resolution time, SLA compliance."""
    return category_summary(_store(spark, root))


def monthly_sla_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per month of opening: tickets, known durations and SLA compliance."""
    return monthly_sla(_store(spark, root))


# ---- reference SQL (DuckDB) ---------------------------------------------------

TICKET_DAYS_SQL = r"""
t AS (
  SELECT *, CAST(floor((epoch_us(TRY_CAST(closed_date AS TIMESTAMP)) - epoch_us(TRY_CAST(opened_date AS TIMESTAMP)))
                       / 86400000000.0) AS BIGINT) AS resolution_days
  FROM ticket_store
)
"""

KNOWN_RESOLUTION_SQL = "WITH " + TICKET_DAYS_SQL + """
SELECT id, status, resolution_days FROM t WHERE resolution_days IS NOT NULL
"""

AVG_BY_STATUS_SQL = "WITH " + TICKET_DAYS_SQL + """
SELECT status, avg(resolution_days) AS avg_resolution_days FROM t WHERE status IS NOT NULL GROUP BY 1
"""

TICKETS_PER_STAFF_SQL = """
SELECT staff, count(*) AS tickets FROM ticket_store WHERE staff IS NOT NULL GROUP BY 1
"""

TICKETS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', TRY_CAST(opened_date AS TIMESTAMP)) AS DATE) AS month, count(*) AS tickets
FROM ticket_store WHERE opened_date IS NOT NULL GROUP BY 1
"""

HISTOGRAM_SQL = "WITH " + TICKET_DAYS_SQL + """,
k AS (SELECT resolution_days AS v FROM t WHERE resolution_days IS NOT NULL),
b AS (SELECT min(v) AS lo, CAST(ceil((max(v) - min(v) + 1) / 30.0) AS BIGINT) AS w FROM k)
SELECT lo + CAST(floor((v - lo) / w) AS BIGINT) * w AS bin_start,
       lo + CAST(floor((v - lo) / w) AS BIGINT) * w + w AS bin_end,
       count(*) AS tickets
FROM k, b GROUP BY 1, 2
"""

SLA_SQL = "WITH " + TICKET_DAYS_SQL + """,
s AS (SELECT count(resolution_days) AS known_durations,
             count(*) FILTER (WHERE resolution_days <= 7) AS compliant FROM t)
SELECT CAST(7 AS INTEGER) AS sla_days, known_durations, compliant,
       CASE WHEN known_durations > 0 THEN compliant / known_durations END AS compliance,
       CAST(round_even(100.0 * compliant / nullif(known_durations, 0), 0) AS INTEGER) AS compliance_percent
FROM s
"""

PERCENTILES_SQL = "WITH " + TICKET_DAYS_SQL + """
SELECT coalesce(CAST(trunc(round(quantile_cont(resolution_days, 0.5), 6)) AS BIGINT), 0) AS p50_days,
       coalesce(CAST(trunc(round(quantile_cont(resolution_days, 0.75), 6)) AS BIGINT), 0) AS p75_days,
       coalesce(CAST(trunc(round(quantile_cont(resolution_days, 0.9), 6)) AS BIGINT), 0) AS p90_days
FROM t
"""

STAFF_SCORECARD_SQL = "WITH " + TICKET_DAYS_SQL + """
SELECT staff, count(*) AS tickets, count(resolution_days) AS known_durations,
       avg(resolution_days) AS avg_resolution_days,
       count(*) FILTER (WHERE resolution_days <= 7) AS compliant,
       CASE WHEN count(resolution_days) > 0
            THEN (count(*) FILTER (WHERE resolution_days <= 7)) / count(resolution_days) END AS compliance
FROM t WHERE staff IS NOT NULL GROUP BY 1
"""

CATEGORY_SUMMARY_SQL = "WITH " + TICKET_DAYS_SQL + """
SELECT category, count(*) AS tickets, count(resolution_days) AS known_durations,
       avg(resolution_days) AS avg_resolution_days,
       coalesce(CAST(trunc(round(quantile_cont(resolution_days, 0.5), 6)) AS BIGINT), 0) AS p50_days,
       CASE WHEN count(resolution_days) > 0
            THEN (count(*) FILTER (WHERE resolution_days <= 7)) / count(resolution_days) END AS compliance
FROM t WHERE category IS NOT NULL GROUP BY 1
"""

MONTHLY_SLA_SQL = "WITH " + TICKET_DAYS_SQL + """
SELECT CAST(date_trunc('month', TRY_CAST(opened_date AS TIMESTAMP)) AS DATE) AS month, count(*) AS tickets,
       count(resolution_days) AS known_durations,
       count(*) FILTER (WHERE resolution_days <= 7) AS compliant,
       CASE WHEN count(resolution_days) > 0
            THEN (count(*) FILTER (WHERE resolution_days <= 7)) / count(resolution_days) END AS compliance
FROM t WHERE opened_date IS NOT NULL GROUP BY 1
"""

LENIENT_DAYS_SQL = """
WITH strict AS (""" + ISO_DAYS_SQL_TEMPLATE.format(
    a="opened_date", b="closed_date", table="ticket_store",
    iso=_ISO_SQL_PATTERN.replace("{{", "{").replace("}}", "}")) + r""")
SELECT t.id, CASE
    WHEN regexp_full_match(t.opened_date, '""" + _ISO_SQL_PATTERN.replace("{{", "{").replace("}}", "}") + r"""')
     AND regexp_full_match(t.closed_date, '""" + _ISO_SQL_PATTERN.replace("{{", "{").replace("}}", "}") + r"""')
      THEN s.resolution_days
    WHEN regexp_full_match(t.opened_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
     AND regexp_full_match(t.closed_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
      THEN CAST(TRY_CAST(t.closed_date AS DATE) - TRY_CAST(t.opened_date AS DATE) AS BIGINT)
  END AS resolution_days
FROM ticket_store t JOIN strict s ON s.id = t.id
"""
