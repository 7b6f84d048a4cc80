"""What changed from export to export: row versions, change logs, status moves and resolution times.

All jobs here read the change logs and summaries that are stored with each applied export.
None compares old tables again.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import lenient_elapsed_days
from ..functions.text import strip_space
from ..plans import sync
from ..session import new_run_folder, run_together
from .snapshots import stream_exports

#: Size of a quantile sketch; its ranks are off by less than a third of a percent.
SKETCH_SIZE = 1_000
QUANTILES = {"p50_days": 0.5, "p75_days": 0.75, "p90_days": 0.9}


def row_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version that a row had, with the export dates from and to which it was valid.

    ``changes`` is the log of all exports.  An id that is removed and stored again starts a new version."""
    event = base.select("id", F.lit(None).cast("date").alias("valid_from"), F.struct("*").alias("row")).unionByName(
        changes.select("id", F.col("export_date").alias("valid_from"), F.col("after").alias("row")))
    by_id = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    return (event.withColumn("valid_to", F.lead("valid_from").over(by_id))
            .withColumn("version", F.count("row").over(by_id).cast("int")).where("row is not null")
            .select("id", "version", *[F.col(f"row.{c}") for c in base.columns if c != "id"], "valid_from", "valid_to"))


def incident_version_history(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Every version of each incident, as auditors ask for it: what was stored from when to when."""
    ledger = stream_exports(spark, root, "incident", "incident_version_history", state)
    return row_versions(ledger.base, ledger.changes())


def incremental_sync(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Apply the exports of all domains and return what each inserted, updated and deleted.

    The stored logs have the rows before and after each change too."""
    state = state or new_run_folder(spark, "incremental_sync")
    ledgers = run_together(partial(stream_exports, spark, root, domain, f"{domain}_incremental_sync", f"{state}/{name}")
                           for domain, name in sync.LANDING_DOMAIN.items())
    return reduce(DataFrame.unionByName, [
        ledger.changes().select(F.lit(name).alias("domain"), "export_date", "id", "action", "changed_columns")
        for ledger, name in zip(ledgers, sync.LANDING_DOMAIN.values())])


def status_moves(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """How many records stayed in their status or moved to another one, among those in both tables."""
    def status(column: str) -> Column:
        return F.lower(strip_space(F.col(column)))

    moved = changes.select(status("before.status").alias("from_status"), status("after.status").alias("to_status"),
                           "before", "after").where("before is not null")
    counts = [before.select(status("status").alias("from_status")).groupBy("from_status").agg(F.count("*").alias("n"))
              .select("from_status", F.col("from_status").alias("to_status"), "n"),
              moved.select("from_status", F.col("from_status").alias("to_status"), F.lit(-1).cast("long").alias("n")),
              moved.where("after is not null").select("from_status", "to_status", F.lit(1).cast("long").alias("n"))]
    return (reduce(DataFrame.unionByName, counts).groupBy("from_status", "to_status").agg(F.sum("n").alias("tickets"))
            .where("tickets > 0"))


def ticket_status_flow(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Tickets that moved from each status to each other one, or stayed, between consecutive exports."""
    moves = stream_exports(spark, root, "ticket", "ticket_status_flow", state, status_moves).summaries()
    left = Window.partitionBy("export_date", "from_status")
    return moves.select("export_date", "from_status", "to_status", "tickets",
                        (F.col("tickets") / F.sum("tickets").over(left)).alias("share"))


def new_durations(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """A quantile sketch of the resolution times that became known, and their number."""
    def days(side: str) -> Column:
        return lenient_elapsed_days(f"{side}.opened_date", f"{side}.closed_date")

    # Both rows of a ticket stand side by side in the log.  With the same dates, they have the same duration.
    dated = changes.where(F.col("after").isNotNull() & (F.col("before").isNull() | F.arrays_overlap(
        "changed_columns", F.array(F.lit("opened_date"), F.lit("closed_date")))))
    known = dated.select(F.when(F.col("before").isNull() | days("before").isNull(), days("after")).alias("resolution_days"))
    return known.agg(F.count("resolution_days").alias("durations"),
                     F.kll_sketch_agg_bigint("resolution_days", SKETCH_SIZE).alias("sketch"))


def resolution_percentiles_by_export_range(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Percentiles of the resolution times that became known in each range of exports.

    They are answered from one stored sketch for each export, which merge to that of the range."""
    stored = stream_exports(spark, root, "ticket", "resolution_ranges", state, new_durations).summaries()
    dates = stored.select("export_date")
    ranges = dates.select(F.col("export_date").alias("from_export")).join(
        dates.select(F.col("export_date").alias("to_export")), F.expr("from_export <= to_export"))
    merged = (ranges.join(stored, F.expr("export_date between from_export and to_export"))
              .groupBy("from_export", "to_export")
              .agg(F.sum("durations").alias("durations"),
                   F.kll_merge_agg_bigint(F.when(F.col("durations") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch")))
    return merged.select("from_export", "to_export", "durations", *[
        F.when(F.col("durations") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)))
        .otherwise(F.lit(0).cast("long")).alias(name) for name, q in QUANTILES.items()])
