"""Streamed exports lead to the same tables and logs as a replay of one export after the other,
also when files land late, the job stops in between, or lines are fed twice."""

import datetime as dt
import threading
from functools import reduce

import pytest
from pyspark.sql import functions as F

from opsledger import schemas
from opsledger.plans import sync, tickets
from opsledger.sources import feeds
from opsledger.sources.tables import read_table
from opsledger.streaming import histories
from opsledger.streaming import snapshots as st


def _states(spark, root, domain):
    """The table before any export and after each one, as rows by id."""
    feed_name, store_name, _ = sync.DOMAINS[domain]
    feed = read_table(spark, root, feed_name)
    table = read_table(spark, root, store_name)
    states = {None: {r.id: r for r in table.collect()}}
    for day in sorted(r[0] for r in feed.select(feeds.export_date("file_name")).distinct().collect()):
        outcome = sync.POLICIES[domain](table, feeds.snapshot(feed, day))
        rows = outcome.table.collect()
        table = spark.createDataFrame(rows, outcome.table.schema)
        states[day] = {r.id: r for r in rows}
    return states


def _land(spark, root, target, domain, halves):
    """Land lines of the feed: of each export date the given halves (odd or even lines)."""
    feed_name, store_name, _ = sync.DOMAINS[domain]
    feed = read_table(spark, root, feed_name).withColumn("_d", feeds.export_date("file_name"))
    days = sorted(r[0] for r in feed.select("_d").distinct().collect())
    chosen = [(F.col("_d") == days[i]) & (F.col("line_no") % 2 == half) for i, half in halves(len(days))]
    feed.where(reduce(lambda a, b: a | b, chosen)).drop("_d").write.mode("append").parquet(f"{target}/{feed_name}.parquet")


@pytest.mark.parametrize("domain", ["incident", "ticket", "dataset"])
def test_late_files_and_restarts_lead_to_the_same_table(spark, sf_tiny, tmp_path, domain):
    feed_name, store_name, _ = sync.DOMAINS[domain]
    root, state = str(tmp_path / "root"), str(tmp_path / "state")
    read_table(spark, sf_tiny, store_name).write.parquet(f"{root}/{store_name}.parquet")
    states = _states(spark, sf_tiny, domain)
    days = [day for day in states if day]

    # At first the second export lacks half of its lines; the rest lands with the later exports.
    _land(spark, sf_tiny, root, domain, lambda n: [(0, 0), (0, 1), (1, 1)])
    first = st.stream_exports(spark, root, domain, "test", state)
    assert [*first.applied()] == [f"{day:%Y%m%d}" for day in days[:2]]
    _land(spark, sf_tiny, root, domain, lambda n: [(1, 0)] + [(i, half) for i in range(2, n) for half in (0, 1)])
    ledger = st.stream_exports(spark, root, domain, "test", state, histories.status_moves if domain == "ticket" else None)
    assert {r.id: r for r in ledger.result().collect()} == states[days[-1]]
    assert [*ledger.applied()] == [f"{day:%Y%m%d}" for day in days]
    versions = len(ledger.table.versions())
    # Lines that are fed again change nothing.
    _land(spark, sf_tiny, root, domain, lambda n: [(0, 0)])
    assert len(st.stream_exports(spark, root, domain, "test", state).table.versions()) == versions

    want = set()
    for before, after in zip([None, *days], days):
        old, new = states[before], states[after]
        for i in old.keys() | new.keys():
            if old.get(i) != new.get(i):
                both = i in old and i in new
                want.add((after, i, "update" if both else "insert" if i in new else "delete",
                          tuple(c for c in new[i].__fields__ if old[i][c] != new[i][c]) if both else ()))
    log = ledger.changes().collect()
    assert {(r.export_date, r.id, r.action, tuple(r.changed_columns)) for r in log} == want and len(log) == len(want)
    assert all(r.before == states[[None, *days][days.index(r.export_date)]].get(r.id) for r in log)


def test_row_versions_follow_removed_and_returning_rows(spark):
    # Made up: 1 changes and stays, 2 is removed and stored again unchanged, 3 arrives and leaves.
    base = spark.createDataFrame([(1, "a"), (2, "b"), (4, None)], "id long, status string")
    row = "struct<id: long, status: string>"
    days = [dt.date(2025, 1, d) for d in (6, 13, 20)]
    changes = spark.createDataFrame(
        [(days[0], 1, (1, None)), (days[0], 2, None), (days[0], 3, (3, "c")), (days[1], 3, None), (days[2], 2, (2, "b"))],
        f"export_date date, id long, after {row}")
    assert sorted(tuple(r) for r in histories.row_versions(base, changes).collect() if r.id in (2, 3, 4)) == [
        (2, 1, "b", None, days[0]), (2, 2, "b", days[2], None), (3, 1, "c", days[0], days[1]), (4, 1, None, None, None)]
    assert {tuple(r) for r in histories.row_versions(base, changes).where("id = 1").collect()} == {
        (1, 1, "a", None, days[0]), (1, 2, None, days[0], None)}


def test_incremental_sync_works_on_all_domains_at_once(spark, sf_tiny, monkeypatch):
    met, stream = threading.Barrier(3), histories.stream_exports

    def stream_with_others(*args):
        met.wait(timeout=60)  # fails unless all three have started
        return stream(*args)

    monkeypatch.setattr(histories, "stream_exports", stream_with_others)
    found = histories.incremental_sync(spark, sf_tiny)
    assert {r.domain for r in found.select("domain").distinct().collect()} == {"incidents", "tickets", "datasets"}


def test_percentiles_of_export_ranges_keep_their_rank_error(spark, sf_tiny):
    states = _states(spark, sf_tiny, "ticket")
    days, known = [day for day in states if day], {}
    durations = {day: {r.id: r.resolution_days for r in tickets.lenient_days(
        spark.createDataFrame([*rows.values()], schemas.TICKET_STORE)).collect() if r.resolution_days is not None}
        for day, rows in states.items()}
    for before, after in zip([None, *days], days):
        known[after] = [d for i, d in durations[after].items() if i not in durations[before]]
    found = histories.resolution_percentiles_by_export_range(spark, sf_tiny).collect()
    assert len(found) == len(days) * (len(days) + 1) / 2
    for row in found:
        values = sorted(d for day in days if row.from_export <= day <= row.to_export for d in known[day])
        n = len(values)
        assert row.durations == n
        for q, value in ((0.5, row.p50_days), (0.75, row.p75_days), (0.9, row.p90_days)):
            ranks = [i for i, v in enumerate(values) if v == value]
            assert min(abs(r - q * (n - 1)) for r in ranks) <= max(1, 0.01 * n)
