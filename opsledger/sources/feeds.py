"""Export snapshots in the landed feeds.

A feed holds the data lines of CSV exports as landed (``file_name``,
``line_no`` and every field as text).  A snapshot is every file whose name
carries the same export date (``<domain>_YYYYMMDD_...csv``).  A file landed
twice repeats identical (file_name, line_no) rows; such copies are one line.
Source order is file_name, then line_no.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import null_tokens, numeric_id, RESOLVED_DATE_NULL_TOKENS

LINE_KEY = ["file_name", "line_no"]
#: Lines that a task groups or sorts at once.
TASK_LINES = 1 << 18

# CSV fields of each export, as named in its header.
INCIDENT_FIELDS = ["id", "incident_id", "category", "severity", "reported_date", "status",
                   "resolved_date"]
TICKET_FIELDS = ["id", "category", "staff", "status", "opened_date", "closed_date"]
DATASET_FIELDS = ["id", "dataset_name", "name", "source", "size_mb", "rows", "upload_date"]

_DATE_IN_NAME = r"_([0-9]{8})_[^/]*$"


def export_date(file_name="file_name") -> Column:
    """The export date a landed file's name carries, or null."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.regexp_extract(c, _DATE_IN_NAME, 1), "yyyyMMdd")


def latest_export_date(feed: DataFrame) -> dt.date | None:
    """Newest export date in a feed (reads only the file_name column)."""
    return feed.select(F.max(export_date("file_name"))).first()[0]


def as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    text = str(value).replace("-", "")
    return dt.datetime.strptime(text, "%Y%m%d").date()


def snapshot(feed: DataFrame, day) -> DataFrame:
    """Lines of the snapshot exported on ``day`` (re-landed copies still present).

    A first look at the file names alone finds their range, by which the scan then
    skips the parts of the feed that hold other exports.
    """
    day = as_date(day)
    if day is None:  # nothing has landed
        return feed.where(F.lit(False))
    lines = feed.where(F.col("file_name").contains(f"_{day:%Y%m%d}_")
                       & (export_date("file_name") == F.lit(day)))
    first, last = lines.agg(F.min("file_name"), F.max("file_name")).first()
    return lines.where(F.col("file_name").between(F.lit(first), F.lit(last)))


def line_tasks(feed: DataFrame) -> int:
    """How many tasks a stored feed has to be dealt to for each to hold a bounded number of lines."""
    return feed.count() // TASK_LINES + 1


def deal_lines(feed: DataFrame, tasks: int) -> DataFrame:
    """The feed with all copies of a line in one of ``tasks`` tasks.

    Stored lines take a few bytes each, so a task that groups them as they are read holds many
    millions at once, hardly any of which are copies."""
    return feed.repartition(tasks, *LINE_KEY)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): re-landed copies are identical."""
    return lines.dropDuplicates(LINE_KEY)


def with_null_tokens(lines: DataFrame, fields: list[str]) -> DataFrame:
    """Missing-value tokens become null in every CSV field; incident resolution
    dates also treat 'Na' as missing."""
    out = lines
    for name in fields:
        extra = RESOLVED_DATE_NULL_TOKENS if name == "resolved_date" else ()
        out = out.withColumn(name, null_tokens(name, extra))
    return out


def incident_lines(lines: DataFrame) -> DataFrame:
    """Incident export lines with null tokens applied, the raw id text
    (``id``, else the legacy ``incident_id``) and the numeric id."""
    clean = with_null_tokens(lines, INCIDENT_FIELDS)
    raw = F.coalesce(F.col("id"), F.col("incident_id"))
    return (clean.withColumn("raw_id", raw)
            .withColumn("num_id", numeric_id(raw)))


def ticket_lines(lines: DataFrame) -> DataFrame:
    clean = with_null_tokens(lines, TICKET_FIELDS)
    return clean.withColumn("raw_id", F.col("id")).withColumn("num_id", numeric_id("id"))


def dataset_lines(lines: DataFrame) -> DataFrame:
    clean = with_null_tokens(lines, DATASET_FIELDS)
    return (clean.withColumn("raw_id", F.col("id"))
            .withColumn("num_id", numeric_id("id"))
            .withColumn("dataset_name", F.coalesce(F.col("dataset_name"), F.col("name"))))
