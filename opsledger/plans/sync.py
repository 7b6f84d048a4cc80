"""Reconciling export snapshots with the keyed tables.

Three policies exist, one per export family:

* **replace** (incidents): the cleaned, deduplicated snapshot becomes the whole
  table; a kept line without a category, severity or status fails the sync as
  a whole and the previous table stays.
* **mirror** (tickets, datasets): accepted lines upsert by id, then every row
  whose id no accepted line carried is pruned; malformed lines are quarantined.
* **upsert** (tickets, datasets): lines upsert by id and nothing is deleted;
  any malformed line stops the sync before anything is written.

Line identity is (file_name, line_no); a re-landed copy of a line is the same
line.  Source order is file_name, then line_no.  "First/last line per id" is a
grouped min/max over (file_name, line_no), which combines map-side, so a hot id
does not land in one task.  Only control decisions (does any line carry an id,
did validation fail) come back to the driver, each as a one-row action.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import is_plain_decimal, is_plain_whole, strip_space
from ..operators.dedupe import first_of_equal_rows, first_row, keep_per_key
from ..operators.ids import assign_consecutive_ids, next_id_after
from ..operators.maintenance import upsert
from ..session import new_run_folder
from ..sources import feeds
from ..sources.feeds import LINE_KEY
from ..sources.landing import advance_marks
from ..sources.tables import VersionedTable, conform, read_table, write_side_output
from ..sources import fs


def _any(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


# ---- incidents: replace -----------------------------------------------------

def keep_incident_lines(lines: DataFrame, has_ids: bool) -> DataFrame:
    """Lines kept by the replace sync.  With ids: the first line per id and the
    first id-less line.  Without: the first of lines equal in all CSV fields."""
    if has_ids:
        with_id = keep_per_key(lines.where(F.col("num_id").isNotNull()), ["num_id"], LINE_KEY, "first")
        idless = first_row(lines.where(F.col("num_id").isNull()), LINE_KEY)
        return with_id.unionByName(idless)
    return first_of_equal_rows(lines, feeds.INCIDENT_FIELDS, LINE_KEY)


def incident_rows(kept: DataFrame, start) -> DataFrame:
    """Kept lines as table rows; id-less lines get consecutive ids from ``start``."""
    idless = assign_consecutive_ids(kept.where(F.col("num_id").isNull()), LINE_KEY, start, "_new_id")
    with_id = kept.where(F.col("num_id").isNotNull()).withColumn("_new_id", F.col("num_id"))
    both = with_id.unionByName(idless)
    return both.select(F.col("_new_id").alias("id"),
                       strip_space("category").alias("type"),
                       strip_space("severity").alias("severity"),
                       strip_space("status").alias("status"),
                       "reported_date", "resolved_date")


def missing_labels(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("category").isNull() | F.col("severity").isNull() | F.col("status").isNull())


@dataclass
class SyncOutcome:
    table: DataFrame
    applied: bool
    reason: str | None = None
    side: DataFrame | None = None
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


def replace_incidents(store: DataFrame, snapshot_lines: DataFrame) -> SyncOutcome:
    """The replace sync of one incident snapshot (see module doc)."""
    lines = feeds.incident_lines(snapshot_lines)
    has_ids = _any(lines.where(F.col("num_id").isNotNull()))
    kept = keep_incident_lines(lines, has_ids).persist(StorageLevel.MEMORY_AND_DISK)
    bad = missing_labels(kept).orderBy(*LINE_KEY).limit(1).collect()
    if bad:
        kept.unpersist()
        line = bad[0]
        return SyncOutcome(store, False, f"missing label in {line.file_name} line {line.line_no}")
    start = next_id_after(store, kept.select(F.col("num_id").alias("id")))
    return SyncOutcome(incident_rows(kept, start), True, cached=kept)


def dropped_incident_lines(snapshot_lines: DataFrame) -> DataFrame:
    """Lines the replace sync drops as duplicates, with the reason."""
    lines = feeds.incident_lines(snapshot_lines)
    has_ids = _any(lines.where(F.col("num_id").isNotNull()))
    kept = keep_incident_lines(lines, has_ids).select(*LINE_KEY)
    dropped = feeds.distinct_lines(lines).join(kept, LINE_KEY, "left_anti")
    if has_ids:
        reason = F.when(F.col("num_id").isNotNull(), "repeated_id").otherwise("extra_idless")
    else:
        reason = F.lit("repeated_line")
    return dropped.select("file_name", "line_no", F.col("num_id").alias("id"), reason.alias("reason"))


def insert_or_update_incidents(store: DataFrame, snapshot_lines: DataFrame) -> DataFrame:
    """Save semantics: kept lines with a stored id replace its fields, unknown
    ids do nothing, id-less lines insert with new ids; null labels stay null."""
    lines = feeds.incident_lines(snapshot_lines)
    has_ids = _any(lines.where(F.col("num_id").isNotNull()))
    kept = keep_incident_lines(lines, has_ids)
    start = next_id_after(store, lines.select(F.col("num_id").alias("id")))
    rows = incident_rows(kept, start)
    fields = ["type", "severity", "status", "reported_date", "resolved_date"]
    known = kept.where(F.col("num_id").isNotNull()).select(F.col("num_id").alias("id"))
    updates = rows.join(known, "id", "left_semi")
    incoming = updates.select("id", F.lit(True).alias("_hit"),
                              *[F.col(c).alias(f"_new_{c}") for c in fields])
    updated = store.join(incoming, "id", "left").select(
        "id", *[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in fields])
    inserted = rows.join(known, "id", "left_anti")
    return updated.unionByName(inserted)


# ---- tickets and datasets: mirror and upsert ------------------------------------

def ticket_line_reasons(snapshot_lines: DataFrame) -> DataFrame:
    """Ticket lines with ``reason`` null when accepted, else why rejected."""
    lines = feeds.ticket_lines(snapshot_lines)
    reason = F.when(F.col("raw_id").isNotNull() & F.col("num_id").isNull(), F.lit("malformed_id"))
    return lines.withColumn("reason", reason)


def dataset_line_reasons(snapshot_lines: DataFrame) -> DataFrame:
    """Catalogue lines with the first rule each breaks (null when accepted)."""
    lines = feeds.dataset_lines(snapshot_lines)
    reason = (F.when(F.col("raw_id").isNotNull() & F.col("num_id").isNull(), F.lit("malformed_id"))
              .when(F.col("size_mb").isNotNull() & ~is_plain_decimal("size_mb"), F.lit("malformed_size"))
              .when(F.col("rows").isNull(), F.lit("missing_rows"))
              .when(~is_plain_whole("rows") | F.col("rows").try_cast("bigint").isNull(),
                    F.lit("malformed_rows")))
    return lines.withColumn("reason", reason)


def ticket_rows(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("_new_id").alias("id"), "staff", "status", "category",
                        "opened_date", "closed_date")


def dataset_rows(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("_new_id").alias("id"), "dataset_name", "source",
                        F.col("size_mb").try_cast("double").alias("size_mb"),
                        F.col("rows").try_cast("bigint").alias("rows"), "upload_date")


def _with_new_ids(store: DataFrame, lines: DataFrame, scope: DataFrame) -> DataFrame:
    """Distinct id-less lines numbered above every id of store and snapshot."""
    start = next_id_after(store, scope.select(F.col("num_id").alias("id")))
    idless = feeds.distinct_lines(lines.where(F.col("num_id").isNull()))
    return assign_consecutive_ids(idless, LINE_KEY, start, "_new_id")


def mirror(store: DataFrame, judged: DataFrame, to_rows) -> SyncOutcome:
    """Mirror sync over lines carrying ``reason``.  With any accepted id the
    result is the last accepted line per id (everything else is pruned,
    new inserts included); without, id-less lines are appended."""
    accepted = judged.where(F.col("reason").isNull())
    rejected = feeds.distinct_lines(judged.where(F.col("reason").isNotNull())).select(
        *schemas.REJECTED_LINES.fieldNames())
    if _any(accepted.where(F.col("num_id").isNotNull())):
        last = keep_per_key(accepted.where(F.col("num_id").isNotNull()), ["num_id"], LINE_KEY, "last")
        table = to_rows(last.withColumn("_new_id", F.col("num_id")))
    else:
        table = store.unionByName(to_rows(_with_new_ids(store, accepted, judged)))
    return SyncOutcome(table, True, None, rejected)


def upsert_all_or_nothing(store: DataFrame, judged: DataFrame, to_rows) -> SyncOutcome:
    """Upsert sync: the last line per id replaces its row, id-less lines insert
    with consecutive new ids, nothing is deleted; a malformed line anywhere
    leaves the table as it was and is reported."""
    first_bad = judged.where(F.col("reason").isNotNull()).orderBy(*LINE_KEY).limit(1).collect()
    if first_bad:
        line = first_bad[0]
        return SyncOutcome(store, False, f"{line.reason} in {line.file_name} line {line.line_no}")
    last = keep_per_key(judged.where(F.col("num_id").isNotNull()), ["num_id"], LINE_KEY, "last")
    changed = to_rows(last.withColumn("_new_id", F.col("num_id")))
    inserted = to_rows(_with_new_ids(store, judged, judged))
    return SyncOutcome(upsert(store, changed.unionByName(inserted)), True)


def mirror_tickets(store: DataFrame, snapshot_lines: DataFrame) -> SyncOutcome:
    return mirror(store, ticket_line_reasons(snapshot_lines), ticket_rows)


def mirror_datasets(store: DataFrame, snapshot_lines: DataFrame) -> SyncOutcome:
    return mirror(store, dataset_line_reasons(snapshot_lines), dataset_rows)


def upsert_tickets(store: DataFrame, snapshot_lines: DataFrame) -> SyncOutcome:
    return upsert_all_or_nothing(store, ticket_line_reasons(snapshot_lines), ticket_rows)


def upsert_datasets(store: DataFrame, snapshot_lines: DataFrame) -> SyncOutcome:
    return upsert_all_or_nothing(store, dataset_line_reasons(snapshot_lines), dataset_rows)


# ---- running a sync as a job ------------------------------------------------------

DOMAINS = {
    # domain: (feed table, store table, schema, replace/mirror/upsert functions)
    "incident": ("incident_feed", "incident_store", schemas.INCIDENT_STORE),
    "ticket": ("ticket_feed", "ticket_store", schemas.TICKET_STORE),
    "dataset": ("dataset_feed", "dataset_store", schemas.DATASET_STORE),
}
#: How each domain's exports are applied by default.
POLICIES = {"incident": replace_incidents, "ticket": mirror_tickets, "dataset": mirror_datasets}
LANDING_DOMAIN = {"incident": "incidents", "ticket": "tickets", "dataset": "datasets"}


def resolve_export_date(feed: DataFrame, export_date=None):
    return feeds.as_date(export_date) if export_date else feeds.latest_export_date(feed)


def record_marks(spark: SparkSession, root: str, run: str, domain: str, day) -> None:
    """Advance the sync marks of the listed files of export ``day`` to their
    listed mtime; the new marks table is written as a new version.  The files
    come from the landing listing (one row per file), not from a scan of the
    feed.  Skipped when the landing listing is not among the tables."""
    if not fs.exists(spark, f"{root.rstrip('/')}/landing_files.parquet"):
        return
    landing = read_table(spark, root, "landing_files")
    marks = read_table(spark, root, "sync_marks")
    synced = (landing.where((F.col("domain") == LANDING_DOMAIN[domain])
                            & F.col("path").endswith(".csv")
                            & (feeds.export_date("path") == F.lit(day)))
              .select("path", "modified_at"))
    VersionedTable(spark, f"{run}/tables/sync_marks", schemas.SYNC_MARKS).write(advance_marks(marks, synced))


def run_sync(spark: SparkSession, root: str, domain: str, policy, export_date=None,
             job: str | None = None, always_mark: bool = False) -> tuple[DataFrame, SyncOutcome, str]:
    """Apply ``policy(store, snapshot_lines)`` to snapshot ``export_date`` (latest
    by default), write the new table version, side outputs and sync marks into
    a fresh run folder, and return (table, outcome, run folder).  A sync that fails,
    or finds no export, writes no version and returns the table as it was."""
    feed_name, store_name, schema = DOMAINS[domain]
    feed = read_table(spark, root, feed_name)
    store = read_table(spark, root, store_name)
    day = resolve_export_date(feed, export_date)
    run = new_run_folder(spark, job or f"{domain}_sync")
    if day is None:
        return store, SyncOutcome(store, False, "no export has landed"), run
    outcome = policy(store, feeds.snapshot(feed, day))
    if outcome.side is not None:
        write_side_output(outcome.side, f"{run}/rejected_lines")
    result = store
    if outcome.applied:
        stored = VersionedTable(spark, f"{run}/tables/{store_name}", schema)
        result = stored.read(stored.write(outcome.table, tag=day.strftime("%Y%m%d")))
    outcome.release()
    if outcome.applied or always_mark:
        record_marks(spark, root, run, domain, day)
    if outcome.reason:
        fs.write_text(spark, f"{run}/outcome.txt", outcome.reason)
    return result, outcome, run


def incident_snapshot_sync(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """Replace the incident table with one cleaned, deduplicated snapshot."""
    return run_sync(spark, root, "incident", replace_incidents, export_date)[0]


def ticket_snapshot_sync(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """Mirror one ticket snapshot into the ticket table (marks advance even
    when lines were rejected)."""
    return run_sync(spark, root, "ticket", mirror_tickets, export_date, always_mark=True)[0]


def dataset_snapshot_sync(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """Mirror one catalogue snapshot into the dataset table."""
    return run_sync(spark, root, "dataset", mirror_datasets, export_date, always_mark=True)[0]


def ticket_upsert_sync(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """Upsert one ticket snapshot, all or nothing, never deleting."""
    return run_sync(spark, root, "ticket", upsert_tickets, export_date, "ticket_upsert")[0]


def dataset_upsert_sync(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """Upsert one catalogue snapshot, all or nothing, never deleting."""
    return run_sync(spark, root, "dataset", upsert_datasets, export_date, "dataset_upsert")[0]


def _save_policy(store: DataFrame, lines: DataFrame) -> SyncOutcome:
    return SyncOutcome(insert_or_update_incidents(store, lines), True)


def incident_insert_or_update(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """Apply one incident snapshot with save semantics (update known ids,
    insert id-less lines, ignore unknown ids)."""
    return run_sync(spark, root, "incident", _save_policy, export_date, "incident_save")[0]


# ---- snapshot reports -----------------------------------------------------------

def _snapshot_of(spark: SparkSession, root: str, feed_name: str, export_date=None) -> DataFrame:
    feed = read_table(spark, root, feed_name)
    return feeds.snapshot(feed, resolve_export_date(feed, export_date))


def incident_snapshot_dropped_lines(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """Lines of an incident snapshot the replace sync drops, with the reason."""
    return dropped_incident_lines(_snapshot_of(spark, root, "incident_feed", export_date))


def ticket_snapshot_rejects(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """Ticket snapshot lines the mirror sync rejects (malformed ids)."""
    judged = ticket_line_reasons(_snapshot_of(spark, root, "ticket_feed", export_date))
    return (feeds.distinct_lines(judged.where(F.col("reason").isNotNull()))
            .select("file_name", "line_no", F.col("raw_id"), "reason"))


def dataset_snapshot_rejects(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """Catalogue snapshot lines the mirror sync rejects, with the first rule broken."""
    judged = dataset_line_reasons(_snapshot_of(spark, root, "dataset_feed", export_date))
    return (feeds.distinct_lines(judged.where(F.col("reason").isNotNull()))
            .select("file_name", "line_no", "reason"))


def snapshot_preview(spark: SparkSession, root: str, export_date=None, n: int = 10) -> DataFrame:
    """The first ``n`` lines of an incident snapshot, as landed."""
    lines = feeds.distinct_lines(_snapshot_of(spark, root, "incident_feed", export_date))
    return lines.orderBy(*LINE_KEY).limit(n).select(*schemas.INCIDENT_FEED.fieldNames())


def incident_snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed incident file: defect counts the sync has to handle.

    Copies of a line are identical, so every per-line flag is computed on the
    raw rows as a number and the copies collapse with ``max`` in a hash
    aggregate (fixed-width buffers) of few lines to a task.  Grouping by id next
    tells how many lines repeat one.
    """
    from ..functions.dates import dated_timestamp
    feed = read_table(spark, root, "incident_feed")
    raw = feeds.incident_lines(feeds.deal_lines(feed, feeds.line_tasks(feed)))
    flag = lambda cond: F.when(cond, 1).otherwise(0)
    per_line = raw.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("num_id").alias("num_id"),
        F.max(flag(F.col("raw_id").isNull())).alias("_no_id"),
        F.max(flag(F.col("raw_id").isNotNull() & F.col("num_id").isNull())).alias("_bad_id"),
        F.max(flag(F.col("category").isNull() | F.col("severity").isNull()
                   | F.col("status").isNull())).alias("_null_label"),
        F.max(flag(dated_timestamp("reported_date").isNull())).alias("_undated"))
    per_id = per_line.groupBy("file_name", "num_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        *[F.sum(c).alias(c) for c in ("_copies", "_no_id", "_bad_id", "_null_label", "_undated")])
    return per_id.groupBy("file_name").agg(
        F.sum("_lines").alias("lines"),
        F.sum(F.col("_copies") - F.col("_lines")).alias("relanded_lines"),
        F.sum("_no_id").alias("without_id"),
        F.sum("_bad_id").alias("malformed_ids"),
        F.sum(F.when(F.col("num_id").isNotNull(), F.col("_lines") - 1).otherwise(0)).alias("repeated_ids"),
        F.sum("_null_label").alias("null_labels"),
        F.sum("_undated").alias("undated"))


def dataset_snapshot_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed catalogue file: how many lines break each rule of the mirror sync."""
    flag = lambda cond: F.max(F.when(cond, 1).otherwise(0))
    malformed_id = F.col("raw_id").isNotNull() & F.col("num_id").isNull()
    malformed_size = F.col("size_mb").isNotNull() & ~is_plain_decimal("size_mb")
    missing_rows = F.col("rows").isNull()
    malformed_rows = ~missing_rows & (~is_plain_whole("rows") | F.col("rows").try_cast("bigint").isNull())
    rules = {"malformed_ids": malformed_id, "malformed_sizes": malformed_size,
             "missing_rows": missing_rows, "malformed_rows": malformed_rows,
             "rejected_lines": malformed_id | malformed_size | missing_rows | malformed_rows}
    feed = read_table(spark, root, "dataset_feed")
    per_line = feeds.dataset_lines(feeds.deal_lines(feed, feeds.line_tasks(feed))).groupBy(*LINE_KEY).agg(
        *[flag(broken).alias(name) for name, broken in rules.items()])
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), *[F.sum(name).cast("bigint").alias(name) for name in rules])


def snapshot_distinct_ids_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per export date: exact distinct lines and an estimate of distinct ids
    (HyperLogLog++ at 0.5% relative standard deviation)."""
    feed = read_table(spark, root, "incident_feed")
    lines = feeds.incident_lines(feeds.deal_lines(feed, feeds.line_tasks(feed))).withColumn(
        "export_date", feeds.export_date("file_name"))
    # One row per line first: a sketch beside an exact distinct count would be kept for every line.
    once = lines.groupBy("export_date", *LINE_KEY).agg(F.max("num_id").alias("num_id"))
    return once.groupBy("export_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("num_id", 0.005).alias("distinct_ids"))


def ticket_sync_change_summary(spark: SparkSession, root: str, export_date=None) -> DataFrame:
    """What mirroring one ticket snapshot would change, as counts (nothing is written)."""
    feed = read_table(spark, root, "ticket_feed")
    store = read_table(spark, root, "ticket_store")
    day = resolve_export_date(feed, export_date)
    outcome = mirror_tickets(store, feeds.snapshot(feed, day))
    cols = ["staff", "status", "category", "opened_date", "closed_date"]
    before = store.select("id", F.struct(*cols).alias("_old"), F.lit(True).alias("_in_old"))
    after = outcome.table.select("id", F.struct(*cols).alias("_new"), F.lit(True).alias("_in_new"))
    both = before.join(after, "id", "full_outer")
    same = F.col("_old").eqNullSafe(F.col("_new"))
    counts = both.agg(
        F.count(F.when(F.col("_in_old").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull() & ~same, 1)).alias("updated"),
        F.count(F.when(F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull() & same, 1)).alias("unchanged"),
        F.count(F.when(F.col("_in_new").isNull(), 1)).alias("deleted"))
    rejected = outcome.side.agg(F.count(F.lit(1))).scalar()
    return counts.select(F.lit(day).alias("export_date"), "inserted", "updated", "unchanged",
                         "deleted", rejected.alias("rejected"))


# ---- reference SQL (DuckDB) for the syncs of the latest snapshot ---------------

def _tokens_sql(col: str, extra: tuple[str, ...] = ()) -> str:
    from ..functions.text import CSV_NULL_TOKENS
    values = ", ".join("'" + t.replace("'", "''") + "'" for t in CSV_NULL_TOKENS + extra)
    return f"CASE WHEN {col} IN ({values}) THEN NULL ELSE {col} END"


def _latest_lines_sql(feed: str) -> str:
    return f"""
lines AS (
  SELECT * FROM {feed}
  WHERE regexp_extract(file_name, '_([0-9]{{8}})_[^/]*$', 1) =
        (SELECT max(regexp_extract(file_name, '_([0-9]{{8}})_[^/]*$', 1)) FROM {feed})
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY file_name) = 1
)"""


_NUM_ID_SQL = "CAST(trunc(TRY_CAST({} AS DOUBLE)) AS BIGINT)"
_STRIP_SQL = r"regexp_replace({}, '^[\s\p{{Z}}\x{{85}}\x{{0B}}]+|[\s\p{{Z}}\x{{85}}\x{{0B}}]+$', '', 'g')"

_INCIDENT_KEPT_CTES = "WITH " + _latest_lines_sql("incident_feed") + f""",
tok AS (
  SELECT file_name, line_no, {_tokens_sql('id')} AS id, {_tokens_sql('incident_id')} AS incident_id,
         {_tokens_sql('category')} AS category, {_tokens_sql('severity')} AS severity,
         {_tokens_sql('reported_date')} AS reported_date, {_tokens_sql('status')} AS status,
         {_tokens_sql('resolved_date', ('Na',))} AS resolved_date
  FROM lines
), l AS (SELECT *, {_NUM_ID_SQL.format('coalesce(id, incident_id)')} AS num_id FROM tok),
flag AS (SELECT count(num_id) > 0 AS has_ids FROM l),
kept AS (
  SELECT * FROM (SELECT l.* FROM l, flag WHERE flag.has_ids AND num_id IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY num_id ORDER BY file_name, line_no) = 1)
  UNION ALL
  SELECT * FROM (SELECT l.* FROM l, flag WHERE flag.has_ids AND num_id IS NULL
                 ORDER BY file_name, line_no LIMIT 1)
  UNION ALL
  SELECT * FROM (SELECT l.* FROM l, flag WHERE NOT flag.has_ids
                 QUALIFY row_number() OVER (PARTITION BY id, incident_id, category, severity, reported_date,
                                            status, resolved_date ORDER BY file_name, line_no) = 1)
), start AS (
  SELECT coalesce(max(k), 0) + 1 AS s FROM (SELECT id AS k FROM incident_store UNION ALL SELECT num_id FROM l)
), out AS (
  SELECT coalesce(num_id, (SELECT s FROM start) - 1
                  + row_number() OVER (PARTITION BY num_id IS NULL ORDER BY file_name, line_no)) AS id,
         {_STRIP_SQL.format('category')} AS type, {_STRIP_SQL.format('severity')} AS severity,
         {_STRIP_SQL.format('status')} AS status, reported_date, resolved_date
  FROM kept
)
"""

INCIDENT_REPLACE_SQL = _INCIDENT_KEPT_CTES + """, failed AS (
  SELECT count(*) > 0 AS f FROM kept WHERE category IS NULL OR severity IS NULL OR status IS NULL
)
SELECT * FROM out WHERE NOT (SELECT f FROM failed)
UNION ALL
SELECT * FROM incident_store WHERE (SELECT f FROM failed)
"""

TICKET_MIRROR_SQL = "WITH " + _latest_lines_sql("ticket_feed") + f""",
l AS (
  SELECT file_name, line_no, {_tokens_sql('id')} AS raw_id, {_NUM_ID_SQL.format(_tokens_sql('id'))} AS num_id,
         {_tokens_sql('staff')} AS staff, {_tokens_sql('status')} AS status,
         {_tokens_sql('category')} AS category, {_tokens_sql('opened_date')} AS opened_date,
         {_tokens_sql('closed_date')} AS closed_date
  FROM lines
), acc AS (SELECT * FROM l WHERE raw_id IS NULL OR num_id IS NOT NULL),
flag AS (SELECT count(num_id) > 0 AS has_ids FROM acc),
last AS (SELECT * FROM acc WHERE num_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY num_id ORDER BY file_name DESC, line_no DESC) = 1),
start AS (SELECT coalesce(max(k), 0) + 1 AS s FROM (SELECT id AS k FROM ticket_store UNION ALL SELECT num_id FROM l))
SELECT num_id AS id, staff, status, category, opened_date, closed_date FROM last
WHERE (SELECT has_ids FROM flag)
UNION ALL SELECT id, staff, status, category, opened_date, closed_date FROM ticket_store
WHERE NOT (SELECT has_ids FROM flag)
UNION ALL
SELECT (SELECT s FROM start) - 1 + row_number() OVER (ORDER BY file_name, line_no) AS id,
       staff, status, category, opened_date, closed_date
FROM acc WHERE num_id IS NULL AND NOT (SELECT has_ids FROM flag)
"""


PROFILE_SQL = r"""
WITH d AS (
  SELECT file_name, line_no, count(*) AS copies,
         max(CASE WHEN coalesce(""" + _tokens_sql("id") + ", " + _tokens_sql("incident_id") + r""") IS NULL THEN 1 ELSE 0 END) AS no_id,
         max(""" + _NUM_ID_SQL.format("coalesce(" + _tokens_sql("id") + ", " + _tokens_sql("incident_id") + ")") + r""") AS num_id,
         max(CASE WHEN """ + _tokens_sql("category") + " IS NULL OR " + _tokens_sql("severity") + " IS NULL OR " + _tokens_sql("status") + r""" IS NULL THEN 1 ELSE 0 END) AS null_label,
         max(CASE WHEN regexp_full_match(reported_date,
               '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?')
               AND TRY_CAST(regexp_replace(reported_date, '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) IS NOT NULL
             THEN 0 ELSE 1 END) AS undated
  FROM incident_feed GROUP BY 1, 2
), f AS (SELECT file_name, num_id, min(line_no) AS first_line FROM d WHERE num_id IS NOT NULL GROUP BY 1, 2)
SELECT d.file_name, count(*) AS lines, sum(copies - 1) AS relanded_lines, sum(no_id) AS without_id,
       sum(CASE WHEN no_id = 0 AND d.num_id IS NULL THEN 1 ELSE 0 END) AS malformed_ids,
       count(*) FILTER (WHERE d.line_no > f.first_line) AS repeated_ids,
       sum(null_label) AS null_labels, sum(undated) AS undated
FROM d LEFT JOIN f ON f.file_name = d.file_name AND f.num_id = d.num_id
GROUP BY 1
"""


def _dataset_judged_sql() -> str:
    dec = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"
    whole = "'[+-]?[0-9]+'"
    return "WITH " + _latest_lines_sql("dataset_feed") + f""",
tok AS (
  SELECT file_name, line_no, {_tokens_sql('id')} AS raw_id,
         coalesce({_tokens_sql('dataset_name')}, {_tokens_sql('name')}) AS dataset_name,
         {_tokens_sql('source')} AS source, {_tokens_sql('size_mb')} AS size_mb,
         {_tokens_sql('rows')} AS r, {_tokens_sql('upload_date')} AS upload_date
  FROM lines
), l AS (
  SELECT *, {_NUM_ID_SQL.format('raw_id')} AS num_id,
         CASE WHEN raw_id IS NOT NULL AND {_NUM_ID_SQL.format('raw_id')} IS NULL THEN 'malformed_id'
              WHEN size_mb IS NOT NULL AND NOT regexp_full_match(size_mb, {dec}) THEN 'malformed_size'
              WHEN r IS NULL THEN 'missing_rows'
              WHEN NOT regexp_full_match(r, {whole}) THEN 'malformed_rows' END AS reason
  FROM tok
)"""


DATASET_REJECTS_SQL = _dataset_judged_sql() + """
SELECT file_name, line_no, reason FROM l WHERE reason IS NOT NULL
"""

DATASET_MIRROR_SQL = _dataset_judged_sql() + """,
acc AS (SELECT * FROM l WHERE reason IS NULL),
flag AS (SELECT count(num_id) > 0 AS has_ids FROM acc),
last AS (SELECT * FROM acc WHERE num_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY num_id ORDER BY file_name DESC, line_no DESC) = 1),
start AS (SELECT coalesce(max(k), 0) + 1 AS s FROM (SELECT id AS k FROM dataset_store UNION ALL SELECT num_id FROM l))
SELECT num_id AS id, dataset_name, source, CAST(size_mb AS DOUBLE) AS size_mb, CAST(r AS BIGINT) AS "rows",
       upload_date FROM last WHERE (SELECT has_ids FROM flag)
UNION ALL SELECT id, dataset_name, source, size_mb, "rows", upload_date FROM dataset_store
WHERE NOT (SELECT has_ids FROM flag)
UNION ALL
SELECT (SELECT s FROM start) - 1 + row_number() OVER (ORDER BY file_name, line_no) AS id,
       dataset_name, source, CAST(size_mb AS DOUBLE), CAST(r AS BIGINT), upload_date
FROM acc WHERE num_id IS NULL AND NOT (SELECT has_ids FROM flag)
"""

DATASET_UPSERT_SQL = _dataset_judged_sql() + """,
bad AS (SELECT count(*) > 0 AS failed FROM l WHERE reason IS NOT NULL),
last AS (SELECT * FROM l WHERE num_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY num_id ORDER BY file_name DESC, line_no DESC) = 1),
start AS (SELECT coalesce(max(k), 0) + 1 AS s FROM (SELECT id AS k FROM dataset_store UNION ALL SELECT num_id FROM l)),
new AS (
  SELECT num_id AS id, dataset_name, source, CAST(size_mb AS DOUBLE) AS size_mb, CAST(r AS BIGINT) AS "rows",
         upload_date FROM last
  UNION ALL
  SELECT (SELECT s FROM start) - 1 + row_number() OVER (ORDER BY file_name, line_no),
         dataset_name, source, CAST(size_mb AS DOUBLE), CAST(r AS BIGINT), upload_date
  FROM l WHERE num_id IS NULL
)
SELECT * FROM dataset_store WHERE (SELECT failed FROM bad)
UNION ALL
SELECT * FROM dataset_store WHERE NOT (SELECT failed FROM bad) AND id NOT IN (SELECT id FROM new)
UNION ALL
SELECT * FROM new WHERE NOT (SELECT failed FROM bad)
"""

TICKET_REJECTS_SQL = "WITH " + _latest_lines_sql("ticket_feed") + f"""
SELECT file_name, line_no, id AS raw_id, 'malformed_id' AS reason FROM lines
WHERE {_tokens_sql('id')} IS NOT NULL AND {_NUM_ID_SQL.format(_tokens_sql('id'))} IS NULL
"""

SNAPSHOT_PREVIEW_SQL = "WITH " + _latest_lines_sql("incident_feed") + """
SELECT file_name, line_no, id, incident_id, category, severity, reported_date, status, resolved_date
FROM lines ORDER BY file_name, line_no LIMIT 10
"""


TICKET_UPSERT_SQL = "WITH " + _latest_lines_sql("ticket_feed") + f""",
l AS (
  SELECT file_name, line_no, {_tokens_sql('id')} AS raw_id, {_NUM_ID_SQL.format(_tokens_sql('id'))} AS num_id,
         {_tokens_sql('staff')} AS staff, {_tokens_sql('status')} AS status,
         {_tokens_sql('category')} AS category, {_tokens_sql('opened_date')} AS opened_date,
         {_tokens_sql('closed_date')} AS closed_date
  FROM lines
), bad AS (SELECT count(*) > 0 AS failed FROM l WHERE raw_id IS NOT NULL AND num_id IS NULL),
last AS (SELECT * FROM l WHERE num_id IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY num_id ORDER BY file_name DESC, line_no DESC) = 1),
start AS (SELECT coalesce(max(k), 0) + 1 AS s FROM (SELECT id AS k FROM ticket_store UNION ALL SELECT num_id FROM l)),
new AS (
  SELECT num_id AS id, staff, status, category, opened_date, closed_date FROM last
  UNION ALL
  SELECT (SELECT s FROM start) - 1 + row_number() OVER (ORDER BY file_name, line_no),
         staff, status, category, opened_date, closed_date
  FROM l WHERE num_id IS NULL
)
SELECT * FROM ticket_store WHERE (SELECT failed FROM bad)
UNION ALL
SELECT * FROM ticket_store WHERE NOT (SELECT failed FROM bad) AND id NOT IN (SELECT id FROM new)
UNION ALL
SELECT * FROM new WHERE NOT (SELECT failed FROM bad)
"""

DROPPED_LINES_SQL = "WITH " + _latest_lines_sql("incident_feed") + f""",
tok AS (
  SELECT file_name, line_no, {_tokens_sql('id')} AS id, {_tokens_sql('incident_id')} AS incident_id,
         {_tokens_sql('category')} AS category, {_tokens_sql('severity')} AS severity,
         {_tokens_sql('reported_date')} AS reported_date, {_tokens_sql('status')} AS status,
         {_tokens_sql('resolved_date', ('Na',))} AS resolved_date
  FROM lines
), l AS (SELECT *, {_NUM_ID_SQL.format('coalesce(id, incident_id)')} AS num_id FROM tok),
flag AS (SELECT count(num_id) > 0 AS has_ids FROM l),
ranked AS (
  SELECT l.*,
         row_number() OVER (PARTITION BY num_id ORDER BY file_name, line_no) AS by_id,
         row_number() OVER (PARTITION BY id, incident_id, category, severity, reported_date, status,
                            resolved_date ORDER BY file_name, line_no) AS by_fields
  FROM l
)
SELECT file_name, line_no, num_id AS id,
       CASE WHEN (SELECT has_ids FROM flag) THEN
            CASE WHEN num_id IS NOT NULL THEN 'repeated_id' ELSE 'extra_idless' END
            ELSE 'repeated_line' END AS reason
FROM ranked
WHERE CASE WHEN (SELECT has_ids FROM flag) THEN by_id > 1 ELSE by_fields > 1 END
"""


INCIDENT_SAVE_SQL = _INCIDENT_KEPT_CTES + """
SELECT s.id, CASE WHEN o.id IS NULL THEN s.type ELSE o.type END AS type,
       CASE WHEN o.id IS NULL THEN s.severity ELSE o.severity END AS severity,
       CASE WHEN o.id IS NULL THEN s.status ELSE o.status END AS status,
       CASE WHEN o.id IS NULL THEN s.reported_date ELSE o.reported_date END AS reported_date,
       CASE WHEN o.id IS NULL THEN s.resolved_date ELSE o.resolved_date END AS resolved_date
FROM incident_store s LEFT JOIN (SELECT * FROM out WHERE id IN (SELECT num_id FROM kept)) o ON o.id = s.id
UNION ALL
SELECT * FROM out WHERE id NOT IN (SELECT num_id FROM kept WHERE num_id IS NOT NULL)
"""
