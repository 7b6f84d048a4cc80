"""All incident figures of the dashboard from one scan of the table.

Dated incidents are counted once for each day, type, severity and status.  Grouping sets roll these
counts up to those that the figures need, which are small enough to be read again for each figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import equals_ignore_case
from ..operators import metrics
from .incidents import TOP_TYPES, dated

_KEYS = ["_day", "type", "severity", "status"]
#: By which columns incidents are counted, under the name of each set.
SETS = {"day": ["_day"], "severity by day": ["_day", "severity"], "type by day": ["_day", "type"],
        "severity": ["severity"], "status": ["status"]}


def count_all(incidents: DataFrame) -> DataFrame:
    """Counts ``_n`` for every group of each set; columns that a set doesn't count by are null."""
    finest = (dated(incidents).groupBy(F.to_date("reported_ts").alias("_day"), "type", "severity", "status")
              .agg(F.count("*").alias("_n")))
    left_out = {name: sum(1 << (3 - i) for i, key in enumerate(_KEYS) if key not in keys) for name, keys in SETS.items()}
    name = F.lit(None).cast("string")
    for each, number in left_out.items():
        name = F.when(F.grouping_id(*_KEYS) == number, each).otherwise(name)
    return finest.groupingSets([[F.col(k) for k in keys] for keys in SETS.values()], *_KEYS).agg(
        name.alias("counted_by"), F.sum("_n").alias("_n"))


def _counts(counts: DataFrame, name: str) -> DataFrame:
    return counts.where(F.col("counted_by") == name).select(*SETS[name], "_n")


def trend(counts: DataFrame) -> DataFrame:
    return metrics.trend_of_days(_counts(counts, "day"), [], "incident_count")


def severity_trend(counts: DataFrame) -> DataFrame:
    return metrics.trend_of_days(_counts(counts, "severity by day"), ["severity"], "incident_count")


def top_type_trend(counts: DataFrame) -> DataFrame:
    by_type = _counts(counts, "type by day").where("type is not null")
    best = (by_type.groupBy("type").agg(F.sum("_n").alias("_n")).orderBy(F.desc("_n"), "type").limit(TOP_TYPES))
    return metrics.trend_of_days(metrics.keep_values(by_type, best, "type"), ["type"], "incident_count")


def _groups(counts: DataFrame, key: str) -> DataFrame:
    return _counts(counts, key).where(F.col(key).isNotNull()).withColumnRenamed("_n", "incident_count")


def status_shares(counts: DataFrame) -> DataFrame:
    return metrics.with_share(_groups(counts, "status"), "incident_count")


def severity_counts(counts: DataFrame) -> DataFrame:
    return _groups(counts, "severity")


def kpis(counts: DataFrame) -> DataFrame:
    def total(which) -> DataFrame:
        return F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0).cast("long"))

    by_status, by_severity = F.col("counted_by") == "status", F.col("counted_by") == "severity"
    return counts.agg(total(by_status).alias("total_incidents"),
                      total(by_severity & equals_ignore_case("severity", "critical")).alias("critical_incidents"),
                      total(by_status & equals_ignore_case("status", "open")).alias("open_incidents"))


FIGURES = {"incident_trend": trend, "severity_trend": severity_trend, "top_category_trend": top_type_trend,
           "status_breakdown": status_shares, "severity_breakdown": severity_counts, "incident_kpis": kpis}
