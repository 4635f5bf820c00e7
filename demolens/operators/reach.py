"""Distinct-user reach of apps and brackets, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COVERAGE_KEYS = ("period", "bundle", "bracket")


def bundle_coverage(good: DataFrame) -> DataFrame:
    """Distinct users per (period, bundle, bracket) among good bracketed rows.

    Spark plans ``count(distinct uid)`` as an aggregate on (keys, uid) followed
    by a count per key, so the first shuffle spreads even the most popular app
    over all tasks by uid and the second carries only partial counts.
    """
    rows = good.where(F.col("bracket").isNotNull())
    return rows.groupBy(*COVERAGE_KEYS).agg(F.count_distinct("uid").alias("coverage"))


def approx_bundle_coverage(good: DataFrame) -> DataFrame:
    """Approximate distinct users per (period, bundle, bracket).

    A theta sketch per group is merged map-side, so no (group, uid) shuffle is
    needed.  It is exact for groups of up to 4,096 users, and beyond that has a
    standard error of 1.6 %."""
    rows = good.where(F.col("bracket").isNotNull())
    users = F.theta_sketch_estimate(F.theta_sketch_agg("uid")).alias("coverage_estimate")
    return rows.groupBy(*COVERAGE_KEYS).agg(users)


def approx_users_by_bracket(good: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct users per (period, bracket) across all apps."""
    rows = good.where(F.col("bracket").isNotNull())
    return rows.groupBy("period", "bracket").agg(
        F.approx_count_distinct("uid", rsd).cast("bigint").alias("users_estimate")
    )
