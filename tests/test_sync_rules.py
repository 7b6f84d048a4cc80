"""Sync policies on small built snapshots with dirty lines (all values made up)."""

import pytest
from pyspark.sql import functions as F

from opsledger import schemas
from opsledger.plans import sync

F_INC = "landing/incidents/incidents_20240401_p00_s0.csv"
F_TKT = "landing/tickets/tickets_20240401_p00_s0.csv"
F_DS = "landing/datasets/datasets_20240401_p00_s0.csv"


def incident_lines(spark, rows, file_name=F_INC):
    # rows: (line_no, id, incident_id, category, severity, reported_date, status, resolved_date)
    return spark.createDataFrame([(file_name,) + r for r in rows], schemas.INCIDENT_FEED)


def table_rows(df):
    return sorted(tuple(r) for r in df.collect())


DIRTY = [
    (1, None, "11", " Scam ", "critical", "2024-03-30", "OPEN", "Na"),
    (2, None, "12", "Worm", "Low", "2024-03-31", "Resolved", "2024-04-02"),
    (3, None, "11", "Worm", "High", "2024-04-01", "Open", ""),
    (4, None, "13", "Worm", "High", "not-a-date", "Open", "N/A"),
    (5, None, "x", "Scam", "Critical", "2024-05-02", "In Progress", ""),
    (6, None, "", "Leak", "Low", "2024-05-03", "Open", ""),
]


def test_replace_keeps_first_per_id_and_first_idless(spark):
    store = spark.createDataFrame([(3, "a", "b", "c", None, None)], schemas.INCIDENT_STORE)
    # Line 2 lands twice (a re-landed file) and counts once.
    lines = incident_lines(spark, DIRTY + [DIRTY[1]])
    outcome = sync.replace_incidents(store, lines)
    assert outcome.applied
    assert table_rows(outcome.table) == [
        (11, "Scam", "critical", "OPEN", "2024-03-30", None),
        (12, "Worm", "Low", "Resolved", "2024-03-31", "2024-04-02"),
        (13, "Worm", "High", "Open", "not-a-date", None),
        (14, "Scam", "Critical", "In Progress", "2024-05-02", None),
    ]
    dropped = sorted((r.line_no, r.id, r.reason) for r in sync.dropped_incident_lines(lines).collect())
    assert dropped == [(3, 11, "repeated_id"), (6, None, "extra_idless")]


def test_replace_fails_as_a_whole_on_missing_label(spark):
    store = spark.createDataFrame([(3, "a", "b", "c", None, None)], schemas.INCIDENT_STORE)
    rows = list(DIRTY)
    rows[1] = (2, None, "12", "Worm", "", "2024-03-31", "Resolved", "2024-04-02")
    outcome = sync.replace_incidents(store, incident_lines(spark, rows))
    assert not outcome.applied and "line 2" in outcome.reason
    assert table_rows(outcome.table) == [(3, "a", "b", "c", None, None)]


def test_replace_without_ids_dedupes_equal_lines_and_numbers_in_order(spark):
    store = spark.createDataFrame([(7, "a", "b", "c", None, None)], schemas.INCIDENT_STORE)
    rows = [(1, None, None, "A", "Low", "2024-01-01", "Open", None),
            (2, None, None, "A", "Low", "2024-01-01", "Open", "NaN"),
            (3, None, None, "B", "Low", "2024-01-02", "Open", None)]
    outcome = sync.replace_incidents(store, incident_lines(spark, rows))
    assert [(r.id, r.type) for r in sorted(outcome.table.collect())] == [(8, "A"), (9, "B")]


def test_insert_or_update_ignores_unknown_ids(spark):
    store = spark.createDataFrame([(11, "old", "Low", "Open", None, None), (20, "keep", "Low", "Open", None, None)],
                                  schemas.INCIDENT_STORE)
    rows = [(1, "11", None, "New", None, "2024-01-01", "Closed", None),
            (2, "99", None, "Ghost", "Low", "2024-01-01", "Open", None),
            (3, None, None, "Fresh", "High", "2024-01-02", "Open", None)]
    got = table_rows(sync.insert_or_update_incidents(store, incident_lines(spark, rows)))
    assert got == [(11, "New", None, "Closed", "2024-01-01", None),
                   (20, "keep", "Low", "Open", None, None),
                   (100, "Fresh", "High", "Open", "2024-01-02", None)]


def dataset_lines(spark, rows):
    # rows: (line_no, id, dataset_name, name, source, size_mb, rows, upload_date)
    return spark.createDataFrame([(F_DS,) + r for r in rows], schemas.DATASET_FEED)


def test_dataset_mirror_boundaries_and_rejects(spark):
    store = spark.createDataFrame([(9, "old", "x", 1.0, 1, "2020-01-01")], schemas.DATASET_STORE)
    rows = [(1, "1", None, "a", "ops", "500", "10", "2024-01-01"),
            (2, "2", None, "b", "ops", "100", "10", "2024-01-02"),
            (3, "3", None, "c", "lab", "1000", "10", "2024-01-03"),
            (4, "4", None, "d", "lab", "1000.5", "99999", "2024-01-04"),
            (5, "5", None, "e", "lab", "2000", "100000", "2024-01-05"),
            (6, "6", None, "f", "", "", "7", "2024-01-06"),
            (7, "7", None, "g", "ops", "5", "", "2024-01-07"),
            (8, "1", None, "a2", "ops", "99.5", "10", "2024-01-08"),
            (9, "x1", None, "h", "ops", "5", "5", "2024-01-09"),
            (10, "10", None, "i", "ops", "1,024.5", "5", "2024-01-10"),
            (11, "11", None, "j", "ops", "5", "1e6", "2024-01-11")]
    outcome = sync.mirror_datasets(store, dataset_lines(spark, rows))
    got = {r.id: (r.dataset_name, r.source, r.size_mb, r.rows) for r in outcome.table.collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[1] == ("a2", "ops", 99.5, 10) and got[6] == ("f", None, None, 7)
    rejects = sorted((r.line_no, r.reason) for r in outcome.side.collect())
    assert rejects == [(7, "missing_rows"), (9, "malformed_id"), (10, "malformed_size"), (11, "malformed_rows")]


def ticket_lines(spark, rows):
    # rows: (line_no, id, category, staff, status, opened_date, closed_date)
    return spark.createDataFrame([(F_TKT,) + r for r in rows], schemas.TICKET_FEED)


STORE_123 = [(1, "s1", "Open", "c", "2024-01-01", None), (2, "s2", "Open", "c", "2024-01-01", None),
             (3, "s3", "Open", "c", "2024-01-01", None)]
CHANGED_2 = (1, "2", "c", "s2", "Resolved", "2024-01-01", "2024-01-02")
ROW_4 = (2, "4", "c", "s4", "Open", "2024-01-03", None)


@pytest.mark.parametrize("case,mirror_ids,upsert_ids", [
    ("changed_and_new", [2, 4], [1, 2, 3, 4]),
    ("header_only", [1, 2, 3], [1, 2, 3]),
    ("two_equal_idless", [1, 2, 3, 4, 5], [1, 2, 3, 4, 5]),
    ("changed_and_idless", [2], [1, 2, 3, 4]),
    ("one_bad_line", [1], [1, 2, 3]),
])
def test_sync_matrix(spark, case, mirror_ids, upsert_ids):
    store = spark.createDataFrame(STORE_123, schemas.TICKET_STORE)
    lines = {
        "changed_and_new": [CHANGED_2, ROW_4],
        "header_only": [],
        "two_equal_idless": [(1, None, "c", "s", "Open", "2024-01-05", None),
                             (2, None, "c", "s", "Open", "2024-01-05", None)],
        "changed_and_idless": [CHANGED_2, (2, None, "c", "s", "Open", "2024-01-05", None)],
        "one_bad_line": [(1, "1", "c", "s1", "Open", "2024-01-01", None),
                         (2, "2b", "c", "s2", "Open", "2024-01-01", None)],
    }[case]
    feed = ticket_lines(spark, lines)
    mirrored = sync.mirror_tickets(store, feed)
    assert sorted(r.id for r in mirrored.table.collect()) == mirror_ids
    upserted = sync.upsert_tickets(store, feed)
    assert sorted(r.id for r in upserted.table.collect()) == upsert_ids
    assert upserted.applied == (case != "one_bad_line")
    if case == "changed_and_new":
        assert {r.id: r.status for r in mirrored.table.collect()}[2] == "Resolved"


@pytest.mark.parametrize("job,sql", [(sync.incident_snapshot_sync, sync.INCIDENT_REPLACE_SQL),
                                     (sync.ticket_snapshot_sync, sync.TICKET_MIRROR_SQL)],
                         ids=["incident_snapshot_sync", "ticket_snapshot_sync"])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_latest_snapshot_sync_matches_reference_sql(spark, request, folder, job, sql):
    from tests.conftest import assert_same_rows, duck
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(sql, root))


def test_sync_advances_marks_of_the_snapshot_files_only(spark, sf_small):
    from opsledger import schemas
    from opsledger.sources.tables import VersionedTable, read_table
    table, outcome, run = sync.run_sync(spark, sf_small, "ticket", sync.mirror_tickets, "20250113",
                                        always_mark=True)
    stored = VersionedTable(spark, f"{run}/tables/sync_marks", schemas.SYNC_MARKS)
    assert stored.latest() is not None
    marks = stored.read_latest()
    old = read_table(spark, sf_small, "sync_marks")
    landing = read_table(spark, sf_small, "landing_files")
    changed = {r.path for r in marks.subtract(old).collect()}
    assert changed == {"landing/tickets/tickets_20250113_p00_s1.csv"}
    new_mtime = marks.where("path = 'landing/tickets/tickets_20250113_p00_s1.csv'").first().synced_mtime
    assert new_mtime == landing.where("path = 'landing/tickets/tickets_20250113_p00_s1.csv'").first().modified_at


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_snapshot_profile_matches_reference_sql(spark, request, folder):
    from tests.conftest import assert_same_rows, duck
    root = request.getfixturevalue(folder)
    assert_same_rows(sync.incident_snapshot_profile(spark, root), duck(sync.PROFILE_SQL, root))


@pytest.mark.parametrize("job,sql", [
    (sync.dataset_snapshot_sync, "DATASET_MIRROR_SQL"),
    (sync.dataset_upsert_sync, "DATASET_UPSERT_SQL"),
    (sync.dataset_snapshot_rejects, "DATASET_REJECTS_SQL"),
    (sync.ticket_snapshot_rejects, "TICKET_REJECTS_SQL"),
    (sync.snapshot_preview, "SNAPSHOT_PREVIEW_SQL"),
], ids=lambda v: getattr(v, "__name__", v))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_snapshot_jobs_match_reference_sql(spark, request, folder, job, sql):
    from tests.conftest import assert_same_rows, duck
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(getattr(sync, sql), root))


@pytest.mark.parametrize("job,sql", [
    (sync.ticket_upsert_sync, "TICKET_UPSERT_SQL"),
    (sync.incident_snapshot_dropped_lines, "DROPPED_LINES_SQL"),
], ids=lambda v: getattr(v, "__name__", v))
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_more_snapshot_jobs_match_reference_sql(spark, request, folder, job, sql):
    from tests.conftest import assert_same_rows, duck
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), duck(getattr(sync, sql), root))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_save_semantics_match_reference_sql(spark, request, folder):
    from tests.conftest import assert_same_rows, duck
    root = request.getfixturevalue(folder)
    assert_same_rows(sync.incident_insert_or_update(spark, root), duck(sync.INCIDENT_SAVE_SQL, root))


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_per_record_durations_match_reference_sql(spark, request, folder):
    from opsledger.plans import incidents, tickets
    from tests.conftest import assert_same_rows, duck
    root = request.getfixturevalue(folder)
    assert_same_rows(incidents.incident_resolution_days(spark, root), duck(incidents.INCIDENT_DAYS_SQL, root))
    assert_same_rows(tickets.ticket_resolution_days(spark, root), duck(tickets.LENIENT_DAYS_SQL, root))


def test_feed_lines_are_dealt_to_tasks_of_few_lines_with_their_copies(spark, monkeypatch):
    from opsledger import schemas
    from opsledger.sources import feeds
    monkeypatch.setattr(feeds, "TASK_LINES", 100)
    rows = [("incidents_20250106_a.csv", i % 900, *[None] * 7) for i in range(1000)]
    feed = spark.createDataFrame(rows, schemas.INCIDENT_FEED).coalesce(1)
    tasks = feeds.deal_lines(feed, feeds.line_tasks(feed)).select(*feeds.LINE_KEY, F.spark_partition_id().alias("task"))
    assert tasks.groupBy("task").count().agg(F.max("count")).first()[0] < 200
    assert tasks.distinct().count() == 900
