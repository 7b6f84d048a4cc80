"""Landed exports from CSV file to refreshed figures, on small tables written by hand (all made up)."""

import datetime as dt

import pytest

from opsledger import schemas
from opsledger.plans import incident_counts, incidents, maintenance, refresh, sync
from opsledger.sources.tables import StaleTableError, VersionedTable, read_table
from opsledger.streaming import snapshots

I1, I2, I3 = (f"landing/incidents/incidents_202501{day}_a.csv" for day in ("06", "13", "20"))
T1, T2 = (f"landing/tickets/tickets_202501{day}_a.csv" for day in ("06", "13"))
D1 = "landing/datasets/datasets_20250106_a.csv"
LANDED, NOON = dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 1, 12)

INCIDENTS = [
    (I1, 1, "1", None, "Phishing", "Critical", "2024-01-05", "Open", None),
    (I1, 2, "2", None, "Worm", "Low", "2024-02-01", "Resolved", "2024-02-03"),
    (I2, 1, "1", None, "Phishing", "", "2024-01-05", "Open", None),  # no severity: the export fails
    (I3, 1, "1", None, "Phishing", "critical", "2024-01-05", "Resolved", "2024-01-09"),
    (I3, 2, "2", None, "Worm", "Critical", "2024-02-01", "OPEN", None),
    (I3, 3, "3", None, "Worm", "Low", "2024-02-02", "Open", None),
]
TABLES = {
    "incident_feed": INCIDENTS,
    "incident_store": [(9, "Leak", "Low", "Open", "2023-01-01", None)],
    "ticket_feed": [
        (T1, 1, "1", "net", "amy", "Closed", "2024-01-01", "2024-01-03"),
        (T1, 2, "2", "net", "amy", "Closed", "2024-01-01", "2024-01-20"),
        (T2, 1, "2", "net", "amy", "Closed", "2024-01-01", "2024-01-20"),
        (T2, 2, "3", "net", "bob", "Open", "2024-01-02", None),
        (T2, 3, "4", "net", "bob", "Closed", "2024-01-01", "2024-01-05"),
        (T2, 4, "x", "net", "bob", "Open", "2024-01-02", None),
    ],
    "ticket_store": [
        (2, "amy", "Closed", "net", "2024-01-01", "2024-01-20"),
        (4, "bob", "Open", "net", "2024-01-01", None),
        (5, "bob", "Open", "net", "2024-01-01", None),
    ],
    "dataset_feed": [
        (D1, 1, "1", "a", None, "IT", "10.5", "100", "2024-01-01"),
        (D1, 1, "1", "a", None, "IT", "10.5", "100", "2024-01-01"),  # landed twice
        (D1, 2, "x", "b", None, "IT", "1,024.5", "12.5", None),
        (D1, 3, "3", None, "c", "HR", "", "n/a", None),
    ],
    "dataset_store": [(7, "old", "HR", 3.0, 10, "2023-01-01")],
    "landing_files": [(I3, "incidents", LANDED, 1), (I2, "incidents", LANDED, 1), (T2, "tickets", LANDED, 1),
                      (D1, "datasets", LANDED, 1)],
    "sync_marks": [(D1, LANDED, NOON), (T2, LANDED - dt.timedelta(days=1), NOON)],
}


def _write(spark, root, **changed):
    for name, rows in (TABLES | changed).items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("tables"))


def _rows(frame):
    return sorted((tuple(row) for row in frame.collect()), key=lambda row: [(v is None, v) for v in row])


def _versions(spark, state, table):
    return len(VersionedTable(spark, f"{state}/tables/{table}", schemas.TABLES[table]).versions())


def _tickets(folder, name, *rows):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(["id,status", *rows]) + "\n")


def test_second_writer_from_the_same_version_is_refused(spark, tmp_path):
    one, other = (VersionedTable(spark, str(tmp_path), schemas.ACCOUNTS) for _ in range(2))
    for number, name in ((1, "first"), (2, "second")):
        one.read_latest(), other.read_latest()
        rows = spark.createDataFrame([(number, name, None, None)], schemas.ACCOUNTS)
        assert one.write(rows, tag=name).number == number
        with pytest.raises(StaleTableError):
            other.write(rows)
        with pytest.raises(StaleTableError):  # also if the other finished while this one wrote
            other.commit({})
    assert [r.username for r in other.read_latest().collect()] == ["second"]


def test_edits_and_export_from_the_same_table_both_last(spark, root, tmp_path):
    folder = _write(spark, tmp_path / "tables", record_changes=[
        (1, "incident", "set_status", 1, "Checked", NOON), (2, "incident", "delete", 3, None, NOON),
        (3, "incident", "set_status", 9, "Gone", NOON), (4, "ticket", "delete", 1, None, NOON)])
    got = maintenance.concurrent_incident_updates(spark, folder)
    assert sorted((r.id, r.status) for r in got.collect()) == [(1, "Checked"), (2, "OPEN")]


def test_dashboard_counts_equal_the_single_figures(spark, sf_tiny):
    table = read_table(spark, sf_tiny, "incident_store")
    counts = incident_counts.count_all(table).persist()
    for name, figure in incident_counts.FIGURES.items():
        single = getattr(incidents, name)(spark, sf_tiny)
        assert figure(counts).columns == single.columns and _rows(figure(counts)) == _rows(single), name


def test_later_runs_skip_what_earlier_ones_synced(spark, root, tmp_path):
    state = str(tmp_path)
    first = {"incidents": (dt.date(2025, 1, 20), "applied", 3), "tickets": (dt.date(2025, 1, 13), "applied", 3),
             "datasets": (dt.date(2025, 1, 6), "unchanged", 1)}
    again = {domain: (day, "unchanged", rows) for domain, (day, _, rows) in first.items()}
    got = {(r.run, r.domain): tuple(r)[2:] for r in refresh.scheduled_sync(spark, root, state).collect()}
    assert got == {(n, d): v for n, run in ((1, first), (2, again)) for d, v in run.items()}
    got = {r.domain: tuple(r)[2:] for r in refresh.scheduled_sync(spark, root, state, runs=1).collect()}
    assert got == again


def test_failed_export_keeps_table_and_marks(spark, tmp_path):
    folder = _write(spark, tmp_path / "tables", incident_feed=INCIDENTS[:3], ticket_feed=[], dataset_feed=[])
    state = str(tmp_path / "state")
    got = {(r.run, r.domain): tuple(r)[2:] for r in refresh.scheduled_sync(spark, folder, state).collect()}
    assert got == {(n, d): v for n in (1, 2) for d, v in {
        "incidents": (dt.date(2025, 1, 13), "failed", 1), "tickets": (None, "unchanged", 3),
        "datasets": (None, "unchanged", 1)}.items()}
    assert _versions(spark, state, "incident_store") == _versions(spark, state, "sync_marks") == 0


def test_refresh_syncs_a_changed_export_once(spark, root, tmp_path):
    state = str(tmp_path)
    for _ in range(2):
        assert _rows(refresh.incident_dashboard_refresh(spark, root, state)) == [(3, 2, 2)]
        ticket = refresh.ticket_dashboard_refresh(spark, root, state).first()
        assert (ticket.known_durations, ticket.compliant) == (2, 1)
        assert [_versions(spark, state, t) for t in ("incident_store", "ticket_store", "sync_marks")] == [1, 1, 2]
    marks = VersionedTable(spark, f"{state}/tables/sync_marks", schemas.SYNC_MARKS).read_latest()
    assert sorted(r[:2] for r in _rows(marks)) == [(p, LANDED) for p in (D1, I3, T2)]


def test_refresh_of_an_unchanged_export_shows_the_stored_table(spark, root, tmp_path):
    assert [r[0] for r in _rows(refresh.dataset_dashboard_refresh(spark, root, str(tmp_path)))] == ["HR"]
    assert _versions(spark, tmp_path, "dataset_store") == 0


def test_histories_have_a_row_for_each_export(spark, root):
    assert _rows(snapshots.incident_kpi_history(spark, root)) == [
        (dt.date(2025, 1, 6), True, 2, 1, 1), (dt.date(2025, 1, 13), False, 2, 1, 1),
        (dt.date(2025, 1, 20), True, 3, 2, 2)]
    assert _rows(snapshots.ticket_sla_history(spark, root)) == [
        (dt.date(2025, 1, 6), 2, 2, 1, 0.5), (dt.date(2025, 1, 13), 3, 2, 1, 0.5)]


def test_reports_before_a_sync(spark, root):
    assert _rows(sync.ticket_sync_change_summary(spark, root)) == [(dt.date(2025, 1, 13), 1, 1, 1, 1, 1)]
    profile = sync.dataset_snapshot_profile(spark, root).select(
        "file_name", "lines", "malformed_ids", "malformed_sizes", "missing_rows", "malformed_rows", "rejected_lines")
    assert _rows(profile) == [(D1, 3, 1, 1, 1, 1, 2)]
