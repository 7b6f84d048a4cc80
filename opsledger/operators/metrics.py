"""Metric aggregations shared by the dashboards.

All are grouped aggregations with map-side partial aggregation, so the shuffle
carries one row per group and task rather than one per record.  Where a figure
depends on a data-wide value (the trend grain, histogram bounds) that value is a
scalar subquery over an already aggregated, small table, so the plan stays one
lazy query with no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start


def count_by(df: DataFrame, keys: list[str], name: str = "count",
             drop_null_keys: bool = True) -> DataFrame:
    """Rows per distinct key (exact text).  Null keys form no group unless
    ``drop_null_keys`` is false, in which case null is a group of its own."""
    src = df
    if drop_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_share(counts: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Add each group's share of the total (a scalar subquery over the groups)."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, F.col(count_col) / total)


def grain_trend(df: DataFrame, ts_col: str, keys: list[str] | None = None,
                count_col: str = "incident_count") -> DataFrame:
    """Counts per period at a grain chosen from the rows themselves: ``month``
    when they fall in two or more calendar months, else ``day``.

    Rows are first counted per day (and key); the grain is decided over those
    daily rows, whose number is bounded by the calendar, and the month roll-up
    re-aggregates them.  Rows with a null key still decide the grain but form
    no group.
    """
    keys = keys or []
    daily = (df.where(F.col(ts_col).isNotNull())
             .groupBy(F.to_date(F.col(ts_col)).alias("_day"), *keys)
             .agg(F.count(F.lit(1)).alias("_n")))
    return trend_of_days(daily, keys, count_col)


def trend_of_days(daily: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """The trend of :func:`grain_trend` from counts ``_n`` for each ``_day`` and key."""
    # Naming the count keeps both aggregations the same, so that Spark runs one.
    months = daily.agg(F.count_distinct(F.when(F.col("_n") > 0, F.trunc("_day", "month")))).scalar()
    monthly = months >= F.lit(2)
    period = F.when(monthly, F.trunc("_day", "month")).otherwise(F.col("_day"))
    grain = F.when(monthly, F.lit("month")).otherwise(F.lit("day"))
    # Rows with a null key are left out here, as a filter would change the aggregation below.
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    return (daily.groupBy(grain.alias("grain"), period.alias("period"), *keys)
            .agg(F.sum(F.when(known, F.col("_n"))).cast("bigint").alias(count_col))
            .where(F.col(count_col).isNotNull()))


def per_period(df: DataFrame, ts_col: str, grain: str, name: str) -> DataFrame:
    """Counts per calendar month (``grain='month'``) or day of a timestamp."""
    bucket = month_start(ts_col) if grain == "month" else F.to_date(F.col(ts_col))
    period = "month" if grain == "month" else "day"
    return (df.where(F.col(ts_col).isNotNull())
            .groupBy(bucket.alias(period)).agg(F.count(F.lit(1)).alias(name)))


def top_k(df: DataFrame, col: str, k: int = 5, count_col: str = "count") -> DataFrame:
    """The k most frequent non-null values of ``col``: count descending, then
    value ascending.  Only the k winners reach the final single task."""
    counts = count_by(df, [col], count_col)
    best = counts.orderBy(F.desc(count_col), F.asc(col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(count_col), F.asc(col)))
    return best.select(rank.cast("int").alias("rank"), col, count_col)


def keep_values(df: DataFrame, values: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is one of ``values`` (a top-k list, so at most k rows,
    broadcast to every task)."""
    return df.join(F.broadcast(values.select(col)), col, "left_semi")


def equal_width_histogram(df: DataFrame, value_col: str, max_bins: int = 30,
                          count_col: str = "tickets") -> DataFrame:
    """Half-open bins of width ``ceil((hi - lo + 1) / max_bins)`` from the minimum
    ``lo``; only non-empty bins appear.  Values are first counted per distinct
    value, which is a small table for whole days."""
    values = (df.where(F.col(value_col).isNotNull())
              .groupBy(F.col(value_col).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    # Naming the count keeps both aggregations the same, so that Spark runs one.
    value = F.when(F.col("_n") > 0, F.col("_v"))
    bounds = values.agg(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = F.ceil((hi - lo + F.lit(1)) / F.lit(max_bins)).cast("bigint")
    start = lo + F.floor((F.col("_v") - lo) / width).cast("bigint") * width
    return (values.groupBy(start.alias("bin_start"))
            .agg(F.sum("_n").cast("bigint").alias(count_col))
            .withColumn("bin_end", F.col("bin_start") + width)
            .select("bin_start", "bin_end", count_col))


def sla_counts(days: Column, sla_days: int | Column) -> list[Column]:
    """known_durations, compliant (<= sla_days, negatives included) and compliance
    (null when nothing is known) as aggregate columns."""
    limit = sla_days if isinstance(sla_days, Column) else F.lit(sla_days)
    known = F.count(days)
    compliant = F.count(F.when(days <= limit, F.lit(1)))
    compliance = F.when(known > 0, compliant / known)
    return [known.alias("known_durations"), compliant.alias("compliant"),
            compliance.cast("double").alias("compliance")]


def whole_percent(ratio: Column) -> Column:
    """A ratio as a whole percentage, halves rounded to even."""
    return F.bround(ratio * F.lit(100), 0).cast("int")


def exact_percentiles(days: Column, quantiles: list[float], names: list[str],
                      empty_value: int | None = 0) -> list[Column]:
    """Exact quantiles with linear interpolation, truncated toward zero.

    Spark's exact ``percentile`` keeps one counter per distinct value, which is
    small for whole days.  Results are rounded to six places before truncation
    so that interpolation noise cannot turn 7 into 6.
    """
    packed = F.percentile(days, quantiles)
    cols = []
    for i, name in enumerate(names):
        value = F.round(packed[i], 6).cast("bigint")
        if empty_value is not None:
            value = F.coalesce(value, F.lit(empty_value).cast("bigint"))
        cols.append(value.alias(name))
    return cols


def approx_percentiles(days: Column, quantiles: list[float], names: list[str],
                       accuracy: int = 10_000, empty_value: int = 0) -> list[Column]:
    """Quantiles from Spark's mergeable quantile sketch; each is a value of the
    data whose rank is within ``n / accuracy`` of the exact rank."""
    packed = F.percentile_approx(days, quantiles, accuracy)
    return [F.coalesce(packed[i].cast("bigint"), F.lit(empty_value).cast("bigint")).alias(name)
            for i, name in enumerate(names)]
