"""Connected components of a graph given by its links, without collecting them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: Links that one task handles on average; with few links, more tasks only make more files.
TASK_LINKS = 200_000


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is joined to, for all linked nodes.

    ``links`` has two integer columns.  Each step first ties the larger neighbours of a
    node, then the smaller ones, to the smallest node it knows of; long chains shrink
    quickly, and stars take one step.  Nodes without links to others aren't listed."""
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    current = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
               .where("node != other").distinct().checkpoint())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other") % 1_000_000_007)).first()
        if state == seen or not state[0]:
            return current.withColumnRenamed("other", "component")
        seen, tasks = state, 1 + state[0] // TASK_LINKS
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (both.where("other > node")
                  .join(_lowest(both).select("node", F.least("node", "low").alias("low")), "node")
                  .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct().coalesce(tasks))
        smaller = larger.join(_lowest(larger), "node")
        current = (smaller.select("node", F.col("low").alias("other"))
                   .unionByName(smaller.select(F.col("other").alias("node"), F.col("low").alias("other")))
                   .where("node != other").distinct().coalesce(tasks).checkpoint())
