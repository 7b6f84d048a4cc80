"""Ordered batches of record changes (status or size edits and deletions).

Requests apply in ascending ``change_id``.  A change to a record absent at that
moment does nothing, and nothing re-creates a deleted record, so per record:

* it ends deleted when it existed and any delete was requested;
* otherwise the last accepted set request decides the value;
* a change is void when the record never existed or came after its first delete.

That makes the batch one grouped aggregation per record plus a key join with
the table, rather than a replay; the aggregation combines map-side, so a record
changed very often costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _per_record(changes: DataFrame, set_action: str, value: Column) -> DataFrame:
    return (changes.groupBy("record_id").agg(
        F.min(F.when(F.col("action") == "delete", F.col("change_id"))).alias("first_delete"),
        F.max(F.when(F.col("action") == set_action,
                     F.struct(F.col("change_id"), value.alias("value")))).alias("last_set")))


def apply_change_batch(table: DataFrame, changes: DataFrame, set_action: str,
                       target_col: str, value: Column | None = None,
                       key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Apply ``set_action`` and ``delete`` requests to ``table``.

    ``changes`` holds (change_id, action, record_id, new_value) of one domain,
    already stripped of rejected requests; other actions are ignored.
    ``value`` converts ``new_value`` to the column's type.  Returns (new table,
    void changes: change_id, record_id, action, reason 'no_such_record').
    """
    value = F.col("new_value") if value is None else value
    relevant = changes.where(F.col("action").isin(set_action, "delete"))
    per_record = _per_record(relevant, set_action, value).withColumnRenamed("record_id", key)
    joined = table.join(per_record, key, "left")
    out_cols = [F.when(F.col("last_set").isNotNull(), F.col("last_set.value"))
                .otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
                if c == target_col else F.col(c) for c in table.columns]
    result = joined.where(F.col("first_delete").isNull()).select(*out_cols)

    existing = table.select(F.col(key).alias("record_id"), F.lit(True).alias("_exists"))
    deletes = per_record.select(F.col(key).alias("record_id"), "first_delete")
    void = (relevant.join(existing, "record_id", "left")
            .join(deletes, "record_id", "left")
            .where(F.col("_exists").isNull()
                   | (F.col("first_delete").isNotNull() & (F.col("change_id") > F.col("first_delete"))))
            .select("change_id", "record_id", "action", F.lit("no_such_record").alias("reason")))
    return result, void


AUDIT_BLOCK = 1 << 16


def audit_status_changes(statuses: DataFrame, changes: DataFrame, block: int = AUDIT_BLOCK) -> DataFrame:
    """Per status change or deletion: whether its record existed just before,
    and the status before and after.

    ``statuses`` is (domain, record_id, status) of the stored records; ``changes``
    is (change_id, domain, action, record_id, new_value).  The status before a
    change is the value of the latest earlier set request of that record, else
    the stored one.

    That "latest earlier set" is a running value per record.  A plain window per
    record would put a record changed millions of times into one task, so the
    change ids are cut into blocks of ``block``: a window per (record, block)
    sees at most ``block`` rows, and the value carried in from earlier blocks
    comes from a per-(record, block) summary whose size is the number of blocks
    a record spans.
    """
    rec = ["domain", "record_id"]
    relevant = (changes.where(F.col("action").isin("set_status", "delete"))
                .withColumn("_blk", F.floor(F.col("change_id") / F.lit(block))))
    set_value = F.when(F.col("action") == "set_status",
                       F.struct(F.col("change_id"), F.col("new_value").alias("v")))
    earlier_in_block = (Window.partitionBy(*rec, "_blk").orderBy("change_id")
                        .rowsBetween(Window.unboundedPreceding, -1))
    local = relevant.withColumn("_local", F.max(set_value).over(earlier_in_block))
    per_block = relevant.groupBy(*rec, "_blk").agg(F.max(set_value).alias("_last"))
    earlier_blocks = Window.partitionBy(*rec).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.withColumn("_carry", F.max("_last").over(earlier_blocks)).drop("_last")
    deletes = (relevant.where(F.col("action") == "delete").groupBy(*rec)
               .agg(F.min("change_id").alias("_first_delete")))
    stored = statuses.select(*rec, F.col("status").alias("_stored"), F.lit(True).alias("_exists"))
    joined = (local.join(carried, rec + ["_blk"], "left")
              .join(deletes, rec, "left")
              .join(stored, rec, "left"))
    prior = F.coalesce(F.col("_local"), F.col("_carry"))
    found = (F.col("_exists").isNotNull()
             & (F.col("_first_delete").isNull() | (F.col("change_id") <= F.col("_first_delete"))))
    before = F.when(prior.isNotNull(), prior["v"]).otherwise(F.col("_stored"))
    return joined.select(
        "change_id", "domain", "record_id", "action",
        found.alias("found"),
        F.when(found, before).alias("old_status"),
        F.when(found & (F.col("action") == "set_status"), F.col("new_value")).alias("new_status"))
