"""Batches of requested record edits, their audit trail, the incident CSV
export and the landing-area change detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import is_plain_decimal
from ..operators.changes import apply_change_batch, audit_status_changes
from ..session import new_run_folder
from ..sources.csv_io import read_csv_snapshot, write_csv
from ..sources.landing import changed_snapshot_files as changed_files
from ..sources import feeds
from ..sources.tables import StaleTableError, VersionedTable, read_table, write_side_output
from . import sync

STORES = {"incident": ("incident_store", schemas.INCIDENT_STORE),
          "ticket": ("ticket_store", schemas.TICKET_STORE),
          "dataset": ("dataset_store", schemas.DATASET_STORE)}


def domain_changes(changes: DataFrame, domain: str) -> DataFrame:
    return changes.where(F.col("domain") == F.lit(domain))


def status_batch(table: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Status edits and deletions; ``new_value`` is set exactly as given."""
    return apply_change_batch(table, changes, "set_status", "status")


def size_batch(table: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Size corrections and deletions.  A size that is not a plain decimal
    number rejects its request, which then does nothing.
    Returns (table, void changes, rejected changes)."""
    bad = ((F.col("action") == "set_size") & F.col("new_value").isNotNull()
           & ~is_plain_decimal("new_value"))
    rejected = changes.where(bad).select("change_id", F.lit("malformed_size").alias("reason"))
    table, void = apply_change_batch(table, changes.where(~bad), "set_size", "size_mb",
                                     F.col("new_value").try_cast("double"))
    return table, void, rejected


def _run_batch(spark: SparkSession, root: str, domain: str) -> DataFrame:
    store_name, schema = STORES[domain]
    changes = domain_changes(read_table(spark, root, "record_changes"), domain)
    table = read_table(spark, root, store_name)
    run = new_run_folder(spark, f"{domain}_change_batch")
    if domain == "dataset":
        result, void, rejected = size_batch(table, changes)
        write_side_output(rejected, f"{run}/rejected_changes")
    else:
        result, void = status_batch(table, changes)
    write_side_output(void, f"{run}/void_changes")
    stored = VersionedTable(spark, f"{run}/tables/{store_name}", schema)
    return stored.read(stored.write(result))


def incident_change_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply requested incident status changes and deletions in request order."""
    return _run_batch(spark, root, "incident")


def ticket_change_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply requested ticket status changes and deletions in request order."""
    return _run_batch(spark, root, "ticket")


def dataset_change_batch(spark: SparkSession, root: str) -> DataFrame:
    """Apply requested catalogue size corrections and deletions in request order."""
    return _run_batch(spark, root, "dataset")


def concurrent_incident_updates(spark: SparkSession, root: str) -> DataFrame:
    """Apply the latest incident export and the requested edits, which start from the same table.

    The export is stored first.  The edits are then refused, as their table is out of date, and are
    made again on the table that is stored now.  Refused writes are reported."""
    run = new_run_folder(spark, "concurrent_incident_updates")
    store, feed = read_table(spark, root, "incident_store"), read_table(spark, root, "incident_feed")
    changes = domain_changes(read_table(spark, root, "record_changes"), "incident")
    exports, edits = (VersionedTable(spark, f"{run}/tables/incident_store", schemas.INCIDENT_STORE) for _ in range(2))
    current, refused = edits.read_latest(store), []
    outcome = sync.replace_incidents(exports.read_latest(store), feeds.snapshot(feed, feeds.latest_export_date(feed)))
    if outcome.applied:
        exports.write(outcome.table)
    outcome.release()
    while True:
        result, void = status_batch(current, changes)
        try:
            stored = edits.write(result)
            break
        except StaleTableError as error:
            refused.append((str(error),))
            current = edits.read_latest(store)
    write_side_output(void, f"{run}/void_changes")
    write_side_output(spark.createDataFrame(refused, "reason string"), f"{run}/refused_writes")
    return edits.read(stored)


def change_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Per incident or ticket status change or deletion: found, status before
    and after."""
    changes = read_table(spark, root, "record_changes").where(
        F.col("domain").isin("incident", "ticket"))
    statuses = (read_table(spark, root, "incident_store")
                .select(F.lit("incident").alias("domain"), F.col("id").alias("record_id"), "status")
                .unionByName(read_table(spark, root, "ticket_store")
                             .select(F.lit("ticket").alias("domain"), F.col("id").alias("record_id"),
                                     "status")))
    return audit_status_changes(statuses, changes)


def incident_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the incident table as headered UTF-8 CSV files and read them back
    by header, every field as text."""
    run = new_run_folder(spark, "incident_csv_export")
    table = read_table(spark, root, "incident_store")
    write_csv(table, f"{run}/incidents_csv")
    # Quoted fields may hold line breaks; files are written in parallel, so
    # reading whole files keeps the read parallel too.
    back = read_csv_snapshot(spark, f"{run}/incidents_csv", multiline=True)
    return back.select(*[F.col(c).cast("string") for c in schemas.INCIDENT_STORE.fieldNames()])


def changed_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV files never synced or modified since their last sync."""
    return changed_files(read_table(spark, root, "landing_files"), read_table(spark, root, "sync_marks"))


INCIDENT_BATCH_SQL = """
WITH c AS (SELECT * FROM record_changes WHERE domain = 'incident' AND action IN ('set_status', 'delete')),
r AS (SELECT record_id,
             min(change_id) FILTER (WHERE action = 'delete') AS first_delete,
             (arg_max({'v': new_value}, change_id) FILTER (WHERE action = 'set_status')).v AS last_value,
             count(*) FILTER (WHERE action = 'set_status') AS sets
      FROM c GROUP BY 1)
SELECT s.id, s.type, s.severity,
       CASE WHEN r.sets > 0 THEN r.last_value ELSE s.status END AS status,
       s.reported_date, s.resolved_date
FROM incident_store s LEFT JOIN r ON r.record_id = s.id
WHERE r.first_delete IS NULL
"""

TICKET_BATCH_SQL = """
WITH c AS (SELECT * FROM record_changes WHERE domain = 'ticket' AND action IN ('set_status', 'delete')),
r AS (SELECT record_id,
             min(change_id) FILTER (WHERE action = 'delete') AS first_delete,
             (arg_max({'v': new_value}, change_id) FILTER (WHERE action = 'set_status')).v AS last_value,
             count(*) FILTER (WHERE action = 'set_status') AS sets
      FROM c GROUP BY 1)
SELECT s.id, s.staff, CASE WHEN r.sets > 0 THEN r.last_value ELSE s.status END AS status,
       s.category, s.opened_date, s.closed_date
FROM ticket_store s LEFT JOIN r ON r.record_id = s.id
WHERE r.first_delete IS NULL
"""

DATASET_BATCH_SQL = """
WITH c AS (SELECT * FROM record_changes WHERE domain = 'dataset' AND action IN ('set_size', 'delete')
             AND NOT (action = 'set_size' AND new_value IS NOT NULL
                      AND NOT regexp_full_match(new_value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'))),
r AS (SELECT record_id,
             min(change_id) FILTER (WHERE action = 'delete') AS first_delete,
             (arg_max({'v': TRY_CAST(new_value AS DOUBLE)}, change_id) FILTER (WHERE action = 'set_size')).v AS last_value,
             count(*) FILTER (WHERE action = 'set_size') AS sets
      FROM c GROUP BY 1)
SELECT s.id, s.dataset_name, s.source, CASE WHEN r.sets > 0 THEN r.last_value ELSE s.size_mb END AS size_mb,
       s."rows", s.upload_date
FROM dataset_store s LEFT JOIN r ON r.record_id = s.id
WHERE r.first_delete IS NULL
"""

CONCURRENT_UPDATES_SQL = f"""
WITH synced AS ({sync.INCIDENT_REPLACE_SQL})
SELECT * FROM ({INCIDENT_BATCH_SQL.replace("incident_store", "synced")})
"""

AUDIT_TRAIL_SQL = """
WITH c AS (SELECT * FROM record_changes WHERE domain IN ('incident', 'ticket') AND action IN ('set_status', 'delete')),
s AS (SELECT 'incident' AS domain, id AS record_id, status FROM incident_store
      UNION ALL SELECT 'ticket', id, status FROM ticket_store),
h AS (SELECT c.*,
        min(change_id) FILTER (WHERE action = 'delete') OVER (PARTITION BY domain, record_id) AS first_delete,
        (SELECT max(p.change_id) FROM c p WHERE p.domain = c.domain AND p.record_id = c.record_id
           AND p.action = 'set_status' AND p.change_id < c.change_id) AS prior_set
      FROM c)
SELECT h.change_id, h.domain, h.record_id, h.action,
       s.record_id IS NOT NULL AND (h.first_delete IS NULL OR h.change_id <= h.first_delete) AS found,
       CASE WHEN s.record_id IS NOT NULL AND (h.first_delete IS NULL OR h.change_id <= h.first_delete)
            THEN CASE WHEN h.prior_set IS NOT NULL
                      THEN (SELECT new_value FROM c WHERE c.change_id = h.prior_set) ELSE s.status END END AS old_status,
       CASE WHEN s.record_id IS NOT NULL AND (h.first_delete IS NULL OR h.change_id <= h.first_delete)
                 AND h.action = 'set_status' THEN h.new_value END AS new_status
FROM h LEFT JOIN s ON s.domain = h.domain AND s.record_id = h.record_id
"""

CHANGED_FILES_SQL = """
SELECT l.path, l.domain, l.modified_at, m.synced_mtime AS last_synced_mtime
FROM landing_files l LEFT JOIN sync_marks m ON m.path = l.path
WHERE l.path LIKE '%.csv' AND (m.path IS NULL OR l.modified_at > m.synced_mtime)
"""

CSV_ROUND_TRIP_SQL = """
SELECT CAST(id AS VARCHAR) AS id, nullif(type, '') AS type, nullif(severity, '') AS severity,
       nullif(status, '') AS status, nullif(reported_date, '') AS reported_date,
       nullif(resolved_date, '') AS resolved_date
FROM incident_store
"""
