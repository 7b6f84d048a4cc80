"""Cross-domain jobs: row counts, highest keys, the one-row operations
overview and caller-supplied SQL over the domain tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.catalogue import is_archive_candidate, read_as_catalogue
from ..plans import incidents as inc
from ..plans import tickets as tk
from ..sources.tables import read_table

DOMAIN_TABLES = ("incident_store", "ticket_store", "dataset_store")
KEYED_TABLES = ("incident_store", "ticket_store", "dataset_store", "accounts")


def _per_table(spark: SparkSession, root: str, names, agg, col_name: str) -> DataFrame:
    parts = [read_table(spark, root, name).agg(agg.alias(col_name))
             .select(F.lit(name).alias("table_name"), col_name) for name in names]
    return reduce(DataFrame.unionByName, parts)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each of the three domain tables."""
    return _per_table(spark, root, DOMAIN_TABLES, F.count(F.lit(1)), "row_count")


def max_ids(spark: SparkSession, root: str) -> DataFrame:
    """Highest key of each keyed table (null when empty), for picking fresh ids."""
    return _per_table(spark, root, KEYED_TABLES, F.max("id").cast("bigint"), "max_id")


def overview(incidents: DataFrame, tickets: DataFrame, datasets: DataFrame) -> DataFrame:
    """One row of headline figures across the three domains.

    Each domain is aggregated once into a single struct, used as a scalar
    subquery, so the three scans run independently and no join is needed.
    """
    spark = incidents.sparkSession
    kpi = inc.kpis(incidents).select(F.struct("*").alias("k")).scalar()
    days = F.col("resolution_days")
    ticket_row = (tk.with_days(tickets).agg(
        F.count(F.lit(1)).alias("tickets"),
        *tk.metrics.sla_counts(days, tk.SLA_DAYS),
        *tk.metrics.exact_percentiles(days, [0.5], ["p50_days"]))
        .select(F.struct("*").alias("t")).scalar())
    catalogue = read_as_catalogue(datasets)
    data_row = (catalogue.agg(F.count(F.lit(1)).alias("datasets"),
                              F.sum("size_mb").alias("total_size_mb"),
                              F.count(F.when(is_archive_candidate(), 1)).alias("archive_candidates"))
                .select(F.struct("*").alias("d")).scalar())
    return spark.range(1).select(
        kpi["total_incidents"].alias("total_incidents"),
        kpi["critical_incidents"].alias("critical_incidents"),
        kpi["open_incidents"].alias("open_incidents"),
        ticket_row["tickets"].alias("tickets"),
        ticket_row["compliance"].alias("sla_compliance"),
        ticket_row["p50_days"].alias("p50_days"),
        data_row["datasets"].alias("datasets"),
        F.coalesce(data_row["total_size_mb"], F.lit(0.0)).alias("total_size_mb"),
        data_row["archive_candidates"].alias("archive_candidates"))


def operations_overview(spark: SparkSession, root: str) -> DataFrame:
    """Incident KPIs, ticket SLA and median, catalogue totals in one row."""
    return overview(read_table(spark, root, "incident_store"),
                    read_table(spark, root, "ticket_store"),
                    read_table(spark, root, "dataset_store"))


DEFAULT_QUERY = ("SELECT status, count(*) AS incidents FROM incident_store "
                 "WHERE lower(severity) = ? GROUP BY status")
DEFAULT_ARGS = ("critical",)


def run_sql(spark: SparkSession, root: str, query: str, args=()) -> DataFrame:
    """Run ``query`` with positional ``?`` parameters bound to ``args`` over the
    domain tables, registered as temporary views under their own names.  The
    values are bound by Spark, never spliced into the text."""
    for name in KEYED_TABLES:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return spark.sql(query, args=list(args))


def parameterized_table_query(spark: SparkSession, root: str, query: str = DEFAULT_QUERY,
                              args=DEFAULT_ARGS) -> DataFrame:
    """Caller-supplied SQL with bound parameters (default: open/closed mix of
    critical incidents)."""
    return run_sql(spark, root, query, args)


TABLE_COUNTS_SQL = """
SELECT 'incident_store' AS table_name, count(*) AS row_count FROM incident_store
UNION ALL SELECT 'ticket_store', count(*) FROM ticket_store
UNION ALL SELECT 'dataset_store', count(*) FROM dataset_store
"""

MAX_IDS_SQL = """
SELECT 'incident_store' AS table_name, max(id) AS max_id FROM incident_store
UNION ALL SELECT 'ticket_store', max(id) FROM ticket_store
UNION ALL SELECT 'dataset_store', max(id) FROM dataset_store
UNION ALL SELECT 'accounts', max(id) FROM accounts
"""

PARAMETERIZED_DEFAULT_SQL = """
SELECT status, count(*) AS incidents FROM incident_store WHERE lower(severity) = 'critical' GROUP BY status
"""
