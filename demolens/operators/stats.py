"""Distribution summaries of per-segment values: box plots, weighted
histograms and coverage-weighted means.  Inputs are aggregated tables (one row
per segment), never per-user rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: ``n``, quartiles by linear interpolation between order
    statistics (position ``(n-1)*q``), whiskers at the furthest values within
    1.5 IQR of the quartiles, and the number of values outside the whiskers."""
    v = F.col(value)
    q = df.groupBy(group).agg(
        F.count(v).alias("n"),
        F.percentile(v, [0.25, 0.5, 0.75]).alias("qs"),
    ).select(
        group,
        "n",
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - F.lit(1.5) * iqr
    hi_fence = F.col("q3") + F.lit(1.5) * iqr
    joined = df.select(group, value).join(q, group)
    whiskers = joined.groupBy(group, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
        F.count_if(v < lo_fence).alias("_below"),
        F.count_if(v > hi_fence).alias("_above"),
    )
    return whiskers.select(
        group,
        F.col("n").cast("bigint"),
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        (F.col("_below") + F.col("_above")).cast("bigint").alias("outliers"),
    )


def weighted_histogram(df: DataFrame, group: str, value: str, weight: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram per group over the group's own [min, max] (widened
    by 0.5 each side when the range is empty), summing ``weight`` per bin.  The
    maximum falls in the last bin; empty bins are reported with weight 0."""
    v = F.col(value)
    rng = df.groupBy(group).agg(F.min(v).alias("lo0"), F.max(v).alias("hi0")).select(
        group,
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    )
    width = F.col("hi") - F.col("lo")
    binned = df.join(rng, group).select(
        group,
        F.least(F.floor((v - F.col("lo")) / width * bins) + 1, F.lit(bins)).cast("int").alias("bin"),
        F.col(weight).alias("w"),
    )
    sums = binned.groupBy(group, "bin").agg(F.sum("w").alias("weight"))
    grid = rng.crossJoin(df.sparkSession.range(1, bins + 1, numPartitions=1).select(F.col("id").cast("int").alias("bin")))
    out = grid.join(sums, [group, "bin"], "left")
    step = (F.col("hi") - F.col("lo")) / bins
    return out.select(
        group,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * step).alias("lower"),
        (F.col("lo") + F.col("bin") * step).alias("upper"),
        F.coalesce(F.col("weight"), F.lit(0)).cast("bigint").alias("weight"),
    )


def weighted_mean(value: str | Column, weight: str | Column) -> Column:
    """Aggregate ``sum(value * weight) / sum(weight)`` over rows whose value is
    not null; null when that weight sums to 0."""
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    num = F.sum(F.when(v.isNotNull(), v * w))
    den = F.sum(F.when(v.isNotNull(), w))
    return F.try_divide(num, den.cast("double"))
