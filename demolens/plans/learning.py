"""Learning from the apps users are seen in: tf-idf features, gender and age
models trained on panel users, and app credibility without the validator."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, GENDERS
from demolens.functions.numeric import safe_ratio
from demolens.operators import naive_bayes as nb
from demolens.operators.curves import MODEL_THRESHOLDS, cumulative_by_level
from demolens.operators.joins import bounded_broadcast
from demolens.operators.lineage import materialize
from demolens.operators.log_odds import classify
from demolens.operators.observations import good_rows
from demolens.plans.common import DEFAULT_PERIOD, good_in_period, panel_truth
from demolens.sources import tables

# Panel users whose uid is a multiple of this are held out of training.
HOLDOUT_MODULUS = 5

# Most apps whose credibilities are sent to every executor.
BROADCAST_APPS = 1_000_000


def tfidf(good: DataFrame) -> DataFrame:
    """tf-idf weight of each (user, app): ``tf`` distinct sightings, ``idf =
    ln(U / df)`` with ``df`` the app's distinct users and ``U`` all users, then
    each user's weights scaled to unit length (0 when they are all 0).

    The per (user, app) counts feed the app frequencies, the user total and
    the weights, so they are written once."""
    tf = materialize(good.groupBy("uid", "bundle").agg(F.count_distinct("seen_at").alias("tf")))
    df = tf.groupBy("bundle").agg(F.count("*").alias("df"))
    users = tf.agg(F.count_distinct("uid").alias("n_users"))
    raw = tf.join(bounded_broadcast(df), "bundle").crossJoin(F.broadcast(users)).withColumn(
        "w", F.col("tf") * F.log(F.col("n_users") / F.col("df"))
    )
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("uid")))
    return raw.select(
        "uid", "bundle", F.col("tf").cast("bigint"),
        F.when(norm > 0, F.col("w") / norm).otherwise(F.lit(0.0)).alias("weight"),
    )


def user_bundle_tfidf(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """tf-idf weights of each user's apps in the month, the features proposed
    in place of binary app flags."""
    return tfidf(good_in_period(spark, data_dir, period))


def user_tokens(good: DataFrame, with_declared: bool = True) -> DataFrame:
    """Distinct tokens per user: ``app:<bundle>`` for every app, and
    ``declared:<bracket>`` for every declared bracket."""
    apps = good.select("uid", F.concat(F.lit("app:"), F.col("bundle")).alias("token"))
    if with_declared:
        decl = good.where(F.col("bracket").isNotNull()).select(
            "uid", F.concat(F.lit("declared:"), F.col("bracket")).alias("token")
        )
        apps = apps.unionByName(decl)
    # Fitting and scoring both read the tokens.
    return materialize(apps.distinct())


def _training_labels(truth: DataFrame, column: str) -> DataFrame:
    held_out = F.col("uid") % HOLDOUT_MODULUS == 0
    return truth.where(~held_out & F.col(column).isNotNull()).select("uid", F.col(column).alias("label"))


def train_gender_model(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, alpha: float = 1.0) -> DataFrame:
    """Gender of every user seen in the month, learned from their apps and
    declared brackets on panel users (held-out users excluded)."""
    good = good_in_period(spark, data_dir, period)
    tokens = user_tokens(good)
    labels = _training_labels(panel_truth(spark, data_dir), "true_gender")
    priors, like = nb.fit(tokens, labels, GENDERS, alpha)
    users = tokens.select("uid").distinct()
    post = nb.predict(users, tokens, priors, like)
    p_f = post.where(F.col("label") == "f").select("uid", F.col("prob").alias("p_female"))
    return p_f.select(
        "uid", "p_female", F.when(F.col("p_female") >= 0.5, F.lit("f")).otherwise(F.lit("m")).alias("label")
    )


def train_age_model(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, alpha: float = 1.0) -> DataFrame:
    """Age bracket of every user seen in the month with the model's confidence,
    learned from apps and declared brackets on panel users of 18 or more
    (held-out users excluded)."""
    good = good_in_period(spark, data_dir, period)
    tokens = user_tokens(good)
    labels = _training_labels(panel_truth(spark, data_dir), "true_bracket")
    priors, like = nb.fit(tokens, labels, BRACKETS, alpha)
    users = tokens.select("uid").distinct()
    return nb.best(nb.predict(users, tokens, priors, like), BRACKETS)


def compare_gender_features(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Whether tf-idf weights of apps predict gender better than plain app flags.

    The same classifier is trained on either kind of ``features``, 'binary' or
    'tfidf', and gives every user of the month a gender with a confidence of 0.5
    or more.  Per gender and threshold: the users above it (all, for 0), those of
    them held out of training, and how often these match the panel."""
    weights = materialize(tfidf(good_in_period(spark, data_dir, period)).select("uid", F.col("bundle").alias("feature"), "weight"))
    truth = panel_truth(spark, data_dir).where(F.col("true_gender").isNotNull()).select("uid", "true_gender")
    labels = _training_labels(truth, "true_gender").select("uid", (F.col("label") == "f").cast("int").alias("label"))
    held_out = truth.where(F.col("uid") % HOLDOUT_MODULUS == 0)

    def scored(kind: str, features: DataFrame) -> DataFrame:
        female = F.col("probability") >= 0.5
        return classify(features, labels).select(
            F.lit(kind).alias("features"), "uid", F.when(female, "f").otherwise("m").alias("gender"),
            F.when(female, F.col("probability")).otherwise(1 - F.col("probability")).alias("confidence"),
        )

    both = scored("binary", weights.withColumn("weight", F.lit(1.0))).unionByName(scored("tfidf", weights))
    curve = cumulative_by_level(
        both.join(held_out, "uid", "left"), ["features", "gender"], "confidence", (0, *MODEL_THRESHOLDS),
        {
            "predictions": F.count("*"),
            "held_out": F.count("true_gender"),
            "correct": F.count_if(F.col("true_gender") == F.col("gender")),
        },
        key_values={"features": ("binary", "tfidf"), "gender": GENDERS}, level_name="threshold_pct",
    )
    return curve.select(
        "features", "gender", "threshold_pct", "predictions", "held_out", "correct", safe_ratio("correct", "held_out").alias("accuracy")
    )


def credibility_step(declared: DataFrame, apps: DataFrame, prior: dict[str, float]) -> DataFrame:
    """One expectation-maximisation step of the app-credibility model.

    A declaration in app ``a`` names the user's true bracket with probability
    ``c_a`` and each other bracket with ``(1 - c_a) / 5``.  Given the apps'
    credibilities and the bracket prior, each user's posterior over brackets is
    ``q(b) ∝ prior(b) * exp(sum of log(5 c_a / (1 - c_a)) over the user's
    declarations of b)``; then ``c_a`` becomes the mean posterior of the
    declared bracket over the app's declarations, and the prior the mean
    posterior over users.

    Returns per app its new ``credibility``, the ``old`` one, and a column per
    bracket; these add up, over all apps, to the users' posteriors.  Declarations
    that are kept together by user are not moved: only sums per app are shuffled.
    """
    weight = F.log(F.lit(5.0) * F.col("credibility") / (F.lit(1.0) - F.col("credibility")))
    votes = declared.join(apps.select("bundle", F.col("credibility").alias("old"), weight.alias("w")), "bundle")
    user = Window.partitionBy("uid")
    logs = [
        (F.coalesce(F.sum(F.when(F.col("bracket") == b, F.col("w"))).over(user), F.lit(0.0)) + math.log(max(prior[b], 1e-300))).alias(b)
        for b in BRACKETS
    ]
    sums = votes.select("bundle", "bracket", "old", F.count("*").over(user).alias("n"), *logs)
    # Less the greatest, so that no power overflows.
    powers = sums.withColumns({b: F.exp(F.col(b) - F.greatest(*BRACKETS)) for b in BRACKETS})
    whole = sum((F.col(b) for b in BRACKETS), F.lit(0.0))
    q = powers.withColumns({b: F.col(b) / whole for b in BRACKETS})
    declared_q = F.coalesce(*[F.when(F.col("bracket") == b, F.col(b)) for b in BRACKETS])
    return q.groupBy("bundle").agg(
        F.avg(declared_q).alias("credibility"), F.max("old").alias("old"), *[F.sum(F.col(b) / F.col("n")).alias(b) for b in BRACKETS]
    )


def keep_by_user(declared: DataFrame) -> DataFrame:
    """Deal rows out by ``uid`` and persist them so, until the caller releases them."""
    return declared.repartition("uid").sortWithinPartitions("uid").persist(StorageLevel.MEMORY_AND_DISK)


def fit_credibility(
    declared: DataFrame, iterations: int | None = None, tolerance: float = 1e-4, start: float = 0.7, eps: float = 1e-6
) -> DataFrame:
    """Each app's credibility, estimated jointly with users' latent brackets
    by iterating ``credibility_step`` until no credibility moves by
    ``tolerance`` (or for at most ``iterations``, if given).

    ``declared`` holds distinct ``uid, bundle, bracket`` as ``keep_by_user`` has
    them.  Every step checkpoints only the per-app table to the cluster's
    checkpoint folder, so the lineage does not grow with the number of iterations."""
    sizes = materialize(declared.groupBy("bundle").agg(F.count("*").alias("declarations"), F.count_distinct("uid").alias("users")))
    apps = sizes.select("bundle", F.lit(start).alias("credibility"))
    small = sizes.count() <= BROADCAST_APPS
    known = declared.where(F.col("uid").isNotNull())
    prior = dict.fromkeys(BRACKETS, 1.0 / len(BRACKETS))
    done = 0
    while iterations is None or done < iterations:
        done += 1
        step = credibility_step(known, F.broadcast(apps) if small else apps, prior)
        clipped = F.least(F.greatest("credibility", F.lit(eps)), F.lit(1.0 - eps))
        apps = materialize(step.withColumn("credibility", clipped))
        change, *posteriors = apps.agg(F.max(F.abs(F.col("credibility") - F.col("old"))), *[F.sum(b) for b in BRACKETS]).first()
        if change is None or change < tolerance:
            break
        prior = {b: x / sum(posteriors) for b, x in zip(BRACKETS, posteriors, strict=True)}
    return apps.join(sizes, "bundle").select(
        "bundle", "credibility", F.col("declarations").cast("bigint"), F.col("users").cast("bigint"),
        F.lit(done).alias("iterations"),
    )


def bundle_credibility_em(spark: SparkSession, data_dir: str, period=None, iterations: int | None = None) -> DataFrame:
    """App credibility for age declarations without the validator: the
    fixed point of the joint app-credibility / user-bracket model, over all
    months or the one given."""
    good = good_rows(tables.app_observations(spark, data_dir, period=period), with_bracket=True)
    declared = keep_by_user(good.select("uid", "bundle", "bracket").distinct())
    apps = fit_credibility(declared, iterations)
    declared.unpersist()
    return apps
