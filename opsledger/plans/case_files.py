"""What the exports said, line by line, about single incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import null_tokens, numeric_id
from ..session import new_run_folder
from ..sources import feeds
from ..sources.lookups import find_rows, store_for_lookups
from ..sources.tables import read_table
from .maintenance import domain_changes


def archived_lines(feed: DataFrame) -> DataFrame:
    """Every incident line that names an id, with its other fields as landed."""
    raw_id = F.coalesce(null_tokens("id"), null_tokens("incident_id"))
    return (feeds.distinct_lines(feed).withColumn("id", numeric_id(raw_id)).where("id is not null")
            .select("id", *feeds.LINE_KEY, F.col("category").alias("type"), "severity", "status", "reported_date",
                    "resolved_date"))


def most_edited_incident_lines(spark: SparkSession, root: str, incidents: int = 10) -> DataFrame:
    """All exported lines of the incidents with the most requested edits, for an audit of these cases.

    Ties go to smaller ids.  The archive of lines stays in the run's folder, for more lookups."""
    edits = domain_changes(read_table(spark, root, "record_changes"), "incident").groupBy("record_id").count()
    chosen = [r.record_id for r in edits.orderBy(F.desc("count"), "record_id").limit(incidents).collect()]
    archive = f"{new_run_folder(spark, 'incident_line_archive')}/lines"
    feed = read_table(spark, root, "incident_feed")
    tasks = feeds.line_tasks(feed)
    store_for_lookups(archived_lines(feeds.deal_lines(feed, tasks)), archive, "id", files=tasks)
    return find_rows(spark, archive, "id", chosen)


MOST_EDITED_LINES_SQL = """
WITH chosen AS (
  SELECT record_id FROM record_changes WHERE domain = 'incident'
  GROUP BY 1 ORDER BY count(*) DESC, record_id LIMIT 10
), lines AS (
  SELECT DISTINCT CAST(trunc(TRY_CAST(coalesce(nullif(id, ''), incident_id) AS DECIMAL(30, 5))) AS BIGINT) AS id,
         file_name, line_no, category AS type, severity, status, reported_date, resolved_date
  FROM incident_feed
)
SELECT lines.* FROM lines JOIN chosen ON lines.id = chosen.record_id
"""
