"""Age labels to train on, mended by what else users declared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS
from demolens.operators.joins import bounded_broadcast
from demolens.operators.lineage import materialize
from demolens.plans.common import DEFAULT_PERIOD, clean_until_end_of
from demolens.plans.learning import BROADCAST_APPS, fit_credibility, keep_by_user
from demolens.plans.vote import latest_declared_labels


def trusted_brackets(declared: DataFrame, credibility: DataFrame, least: float) -> DataFrame:
    """The bracket that each user most likely has, where its probability is at least ``least`` (above a half).

    ``declared`` holds distinct ``uid, bundle, bracket``. An app with credibility c names the true
    bracket with probability c and each other one with an equal part of the rest."""
    others = len(BRACKETS) - 1
    weight = F.log(others * F.col("credibility") / (1 - F.col("credibility")))
    apps = credibility.select("bundle", F.round(weight * 1_000_000).cast("long").alias("weight"))
    # Sums of whole millionths are the same in any order of the rows.
    sums = declared.join(bounded_broadcast(apps, BROADCAST_APPS), "bundle").groupBy("uid").agg(
        *[(F.coalesce(F.sum(F.when(F.col("bracket") == b, F.col("weight"))), F.lit(0)) / 1_000_000).alias(b) for b in BRACKETS]
    )
    top = F.greatest(*BRACKETS)
    share = 1 / sum((F.exp(F.col(b) - top) for b in BRACKETS), F.lit(0.0))
    label = F.coalesce(*[F.when(F.col(b) == top, F.lit(b)) for b in BRACKETS])
    return sums.where(share >= least).select("uid", label.alias("label"))


def clean_training_labels(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, least: float = 0.6) -> DataFrame:
    """Per user, the bracket last ``declared`` and the ``label`` to train on, null if none can be trusted.

    Apps whose users declare other ages elsewhere count for less. How much each app counts is
    estimated from the declarations alone, so the panel stays free to test what is trained."""
    good = clean_until_end_of(spark, data_dir, period).where(F.col("bracket").isNotNull())
    # The last of each user's equal declarations is all that the latest label needs.
    last = F.max(F.struct("seen_at", "loaded_at", "age")).alias("last")
    declared = keep_by_user(good.groupBy("uid", "bundle", "bracket").agg(last).select("uid", "bundle", "bracket", "last.*"))
    apps = fit_credibility(declared.select("uid", "bundle", "bracket"), iterations=8, tolerance=0.005)
    labels = latest_declared_labels(declared).select("uid", F.col("bracket").alias("declared"))
    mended = materialize(labels.join(trusted_brackets(declared, apps, least), "uid", "left"))
    declared.unpersist()
    return mended
