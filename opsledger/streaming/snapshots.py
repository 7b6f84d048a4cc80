"""Apply each landed export to its table once, in the order of export dates, as lines stream in.

The feed, or a folder of raw CSV files, is read with Structured Streaming under a declared
all-text schema.  Micro-batches (``foreachBatch``) only stage their lines, as an export's files
can be spread over several batches, in any order.  Once all that has landed is read, the
:class:`ExportLedger` applies the exports that don't stand yet.

After a crash or stop, the stream's checkpoint resumes the input where it stopped and the
ledger knows which exports are done.  A batch that is tried again, a line that is fed again
and files of an export that land late all lead to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..plans import incidents as inc
from ..plans import sync
from ..plans import tickets as tk
from ..plans.exports import ExportLedger, Summary
from ..session import new_run_folder
from ..sources import fs
from ..sources.tables import read_table, table_path


def feed_stream(spark: SparkSession, root: str, feed_name: str) -> DataFrame:
    """The feed as a stream with its declared text schema.  A feed stored as a
    folder is streamed directly; a single-file feed is picked out of ``root``
    with a file-name filter."""
    schema = schemas.TABLES[feed_name]
    path = table_path(root, feed_name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 64)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{feed_name}.parquet").parquet(root.rstrip("/"))


def run_available(ledger: ExportLedger, source: DataFrame, state: str) -> None:
    """Read all that has landed in ``source`` since the last run, then apply its exports."""
    query = (source.writeStream
             .foreachBatch(lambda batch, _: ledger.stage(batch))
             .option("checkpointLocation", f"{state.rstrip('/')}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    ledger.apply_landed()


def stream_exports(spark: SparkSession, root: str, domain: str, job: str, state: str | None = None,
                   summary: Summary | None = None) -> ExportLedger:
    """Apply all exports of a domain's feed; a later run with the same ``state`` goes on from there."""
    feed_name, store_name, _ = sync.DOMAINS[domain]
    state = state or new_run_folder(spark, job)
    ledger = ExportLedger(spark, domain, read_table(spark, root, store_name), state, summary)
    run_available(ledger, feed_stream(spark, root, feed_name), state)
    return ledger


def incident_stream_sync(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Replace-sync every incident snapshot of the feed once, in order."""
    return stream_exports(spark, root, "incident", "incident_stream", state).result()


def ticket_stream_sync(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Mirror every ticket snapshot of the feed once, in order."""
    return stream_exports(spark, root, "ticket", "ticket_stream", state).result()


def dataset_stream_sync(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Mirror every catalogue snapshot of the feed once, in order."""
    return stream_exports(spark, root, "dataset", "dataset_stream", state).result()


def incident_kpi_history(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Incident KPIs after each streamed snapshot, with whether it applied."""
    ledger = stream_exports(spark, root, "incident", "incident_kpi_history", state,
                            lambda before, after, changes: inc.kpis(after))
    return (ledger.summaries().join(ledger.outcomes().select("export_date", "applied"), "export_date")
            .select("export_date", "applied", "total_incidents", "critical_incidents", "open_incidents"))


def _lenient_sla(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    return tk.lenient_days(after).agg(F.count(F.lit(1)).alias("tickets"),
                                      *tk.metrics.sla_counts(F.col("resolution_days"), tk.SLA_DAYS))


def ticket_sla_history(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Seven-day SLA of the ticket table after each streamed snapshot."""
    ledger = stream_exports(spark, root, "ticket", "ticket_sla_history", state, _lenient_sla)
    return ledger.summaries().select("export_date", "tickets", "known_durations", "compliant", "compliance")
