"""Users that pairs of apps share, and how often these declared the same age in both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.numeric import safe_ratio
from demolens.operators.joins import bounded_broadcast
from demolens.operators.lineage import materialize
from demolens.operators.observations import clean_observations
from demolens.plans.common import DEFAULT_PERIOD
from demolens.sources import tables

APPS_AT_A_TIME = 200  # of one user's apps, how many one row pairs with the rest


def shared_users(brackets: DataFrame, at_a_time: int = APPS_AT_A_TIME) -> DataFrame:
    """Per pair of apps with users in common (``bundle_a`` before ``bundle_b``), the users of each,
    those they share, and those of them with the same bracket in both.

    ``brackets`` holds one ``bracket`` per ``uid`` and ``bundle``. A popular app is no hot spot, as
    rows meet by user. A user's pairs are counted where they arise, so only counts are shuffled;
    those of a very active user arise in many tasks."""
    own = brackets.groupBy("uid").agg(F.sort_array(F.collect_list(F.struct("bundle", "bracket"))).alias("apps"))
    starts = F.sequence(F.lit(0), F.size("apps") - 1, F.lit(at_a_time))
    parts = own.select("uid", "apps", F.explode(starts).alias("start")).repartition("uid", "start")
    first = parts.select("apps", "start", F.posexplode(F.slice("apps", F.col("start") + 1, at_a_time)).alias("place", "a"))
    # An app is paired with itself too: that counts its users.
    rest = F.slice("apps", F.col("start") + F.col("place") + 1, F.size("apps"))
    pairs = first.select("a", F.explode(rest).alias("b"))
    counts = pairs.groupBy(F.col("a.bundle").alias("bundle_a"), F.col("b.bundle").alias("bundle_b")).agg(
        F.count("*").alias("shared"), F.count_if(F.col("a.bracket") == F.col("b.bracket")).alias("agreeing")
    )
    counts = materialize(counts)
    users = bounded_broadcast(counts.where("bundle_a = bundle_b").select(F.col("bundle_a").alias("bundle"), F.col("shared").alias("users")))
    out = counts.where("bundle_a != bundle_b")
    for side in ("a", "b"):
        out = out.join(users.select(F.col("bundle").alias(f"bundle_{side}"), F.col("users").alias(f"users_{side}")), f"bundle_{side}")
    return out.select("bundle_a", "bundle_b", "users_a", "users_b", "shared", "agreeing")


def app_overlap(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """The audience that every two apps share in a month, and how far the ages agree that it declared in both.

    A user's bracket in an app is that of the latest observation, then the one loaded last, then the highest age."""
    good = clean_observations(tables.app_observations(spark, data_dir, period=period)).where(F.col("bracket").isNotNull())
    latest = good.groupBy("uid", "bundle").agg(F.max(F.struct("seen_at", "loaded_at", "age", "bracket")).alias("l"))
    pairs = shared_users(latest.select("uid", "bundle", "l.bracket"))
    return pairs.withColumn("agreement", safe_ratio("agreeing", "shared"))
