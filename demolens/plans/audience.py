"""Audience sizes by app, country, age and gender, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.plans.common import DEFAULT_PERIOD, clean_until_end_of, good_in_period
from demolens.plans.profile import merge_profile, user_countries

TRAITS = ("country", "bracket", "gender")


def _subtotals(counts: DataFrame, fixed: tuple[str, ...]) -> DataFrame:
    """``users`` summed over every subset of the traits, each together with the ``fixed`` columns."""
    sets = [[*fixed, *(t for i, t in enumerate(TRAITS) if chosen >> i & 1)] for chosen in range(2 ** len(TRAITS))]
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in (*fixed, *TRAITS)]
    sums = counts.groupingSets(sets, *fixed, *TRAITS).agg(F.concat_ws(",", *names).alias("grouped_by"), F.sum("users").alias("users"))
    bundle = F.col("bundle") if fixed else F.lit(None).cast("string").alias("bundle")
    return sums.select("grouped_by", bundle, *TRAITS, "users")


def cube_sizes(users: DataFrame, apps: DataFrame) -> DataFrame:
    """Distinct users for every subset of app, country, bracket and gender.

    ``users`` holds one row per ``uid`` with its traits, ``apps`` one per ``uid`` and ``bundle``. As
    no user is twice in a group, users are counted once per finest group, and only these counts are
    added up to subtotals."""
    count = F.count("*").alias("users")
    alone = users.groupBy(*TRAITS).agg(count)
    by_app = apps.join(users, "uid").groupBy("bundle", *TRAITS).agg(count)
    return _subtotals(alone, ()).unionByName(_subtotals(by_app, ("bundle",)))


def audience_cube(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """How many users of the month's profile an audience has, for any choice of app, country, age and gender.

    ``grouped_by`` names the columns that a row is about; in these, null stands for unknown."""
    label = lambda attribute: F.max(F.when(F.col("attribute") == attribute, F.col("label")))
    profile = merge_profile(spark, data_dir, period).groupBy("uid").agg(label("age").alias("bracket"), label("gender").alias("gender"))
    users = profile.join(user_countries(clean_until_end_of(spark, data_dir, period)), "uid", "left")
    return cube_sizes(users, good_in_period(spark, data_dir, period).select("uid", "bundle").distinct())
