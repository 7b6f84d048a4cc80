"""Scheduled syncs and dashboard refreshes.

The latest export of a domain is synced only when one of its files changed since
its last sync.  Tables and sync marks are kept as versions under a ``state``
folder: with a lasting one, the next run goes on from there and skips what it
has; without, each run starts from the given tables and marks.

Change detection reads the landing listing, the sync marks and the feed's file
names, so an unchanged export costs three small scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..session import new_run_folder
from ..sources import feeds, fs
from ..sources.landing import advance_marks, changed_snapshot_files
from ..sources.tables import VersionedTable, read_table, write_side_output
from . import datasets as ds
from . import incident_counts
from . import incidents as inc
from . import sync
from . import tickets as tk

@dataclass(frozen=True)
class ExportSync:
    """What a run did with the latest export: ``applied``, ``failed`` or ``unchanged``."""
    export_date: dt.date | None
    outcome: str
    table: DataFrame


def sync_if_changed(spark: SparkSession, root: str, domain: str, state: str, run: str) -> ExportSync:
    """Sync the latest export of ``domain`` if one of its files is new or changed.

    The table's new version is written to ``state`` before the marks advance, so a run
    that stops in between is repeated by the next.  Rejected lines, or the reason of a
    failure, go to the folder ``run``."""
    feed_name, store_name, schema = sync.DOMAINS[domain]
    feed = read_table(spark, root, feed_name)
    tables = VersionedTable(spark, f"{state}/tables/{store_name}", schema)
    table = tables.read_latest(read_table(spark, root, store_name))
    day = feeds.latest_export_date(feed)
    if day is None:
        return ExportSync(None, "unchanged", table)
    marks = VersionedTable(spark, f"{state}/tables/sync_marks", schemas.SYNC_MARKS)
    synced = marks.read_latest(read_table(spark, root, "sync_marks"))
    lines = feeds.snapshot(feed, day)
    changed = changed_snapshot_files(read_table(spark, root, "landing_files"), synced).join(
        lines.select(F.col("file_name").alias("path")).distinct(), "path", "left_semi")
    if changed.isEmpty():
        return ExportSync(day, "unchanged", table)
    outcome = sync.POLICIES[domain](table, lines)
    if not outcome.applied:
        fs.write_text(spark, f"{run}/{domain}_failure.txt", outcome.reason)
        return ExportSync(day, "failed", table)
    if outcome.side is not None:
        write_side_output(outcome.side, f"{run}/{domain}_rejected_lines")
    stored = tables.write(outcome.table, tag=day.strftime("%Y%m%d"))
    outcome.release()
    marks.write(advance_marks(synced, changed))
    return ExportSync(day, "applied", tables.read(stored))


def scheduled_sync(spark: SparkSession, root: str, state: str | None = None, runs: int = 2) -> DataFrame:
    """Sync all domains ``runs`` times over the same landing area and report each outcome.

    A second run finds what the first one stored and has nothing left to sync, except
    for exports that failed.  ``state`` is where tables and marks last; by default a
    fresh folder."""
    folder = new_run_folder(spark, "scheduled_sync")
    report = []
    for number in range(1, runs + 1):
        for domain, landing_domain in sync.LANDING_DOMAIN.items():
            done = sync_if_changed(spark, root, domain, state or folder, f"{folder}/run_{number}")
            report.append((number, landing_domain, done.export_date, done.outcome, done.table.count()))
    return spark.createDataFrame(report, "run int, domain string, export_date date, outcome string, "
                                         "table_rows bigint")


def refresh(spark: SparkSession, root: str, domain: str, figures: dict[str, Callable[[DataFrame], DataFrame]],
            returned: str, state: str | None, counts: Callable[[DataFrame], DataFrame] | None = None,
            count_figures: dict[str, Callable[[DataFrame], DataFrame]] = {}) -> DataFrame:
    """Sync ``domain`` if its export changed, write all figures and read one back.

    ``count_figures`` are made from ``counts`` of the table, which are taken once."""
    run = new_run_folder(spark, f"{domain}_dashboard_refresh")
    table = sync_if_changed(spark, root, domain, state or run, run).table
    written = {name: write_side_output(figure(table), f"{run}/figures/{name}")
               for name, figure in figures.items()}
    if counts:
        counted = write_side_output(counts(table), f"{run}/counts")
        written |= {name: write_side_output(figure(counted), f"{run}/figures/{name}")
                    for name, figure in count_figures.items()}
    return written[returned]


INCIDENT_FIGURES = {"incidents_ordered": inc.ordered}

TICKET_FIGURES = {
    "ticket_listing": lambda t: t,
    "avg_resolution_by_status": tk.avg_by_status,
    "tickets_per_staff": tk.per_staff,
    "tickets_monthly": tk.opened_monthly,
    "resolution_histogram": tk.histogram,
    "sla_compliance": tk.sla,
    "resolution_percentiles": tk.percentiles,
}

DATASET_FIGURES = {
    "catalogue_listing": lambda t: t,
    "size_by_source": ds.size_per_source,
    "size_vs_rows": ds.points,
}


def incident_dashboard_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Replace-sync the latest incident export if it changed, then write the
    listing and every incident figure; returns the KPI row."""
    return refresh(spark, root, "incident", INCIDENT_FIGURES, "incident_kpis", state,
                   incident_counts.count_all, incident_counts.FIGURES)


def ticket_dashboard_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Mirror the latest ticket export if it changed, then write the listing
    and every ticket figure; returns the 7-day SLA row."""
    return refresh(spark, root, "ticket", TICKET_FIGURES, "sla_compliance", state)


def dataset_dashboard_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Mirror the latest catalogue export if it changed, then write the listing,
    size by source and size against rows; returns size by source."""
    return refresh(spark, root, "dataset", DATASET_FIGURES, "size_by_source", state)
