"""A multinomial naive Bayes classifier written as Spark aggregates and joins.

Users are described by sets of tokens (the apps they were seen in, the
brackets they declared).  Fitting counts, per class, the training users that
carry each token; scoring joins a user's tokens with the per-class log
likelihoods and sums them.  Every step is a partial aggregate or a join on a
table that grows with the vocabulary (the number of apps), never with users,
so training on a third of all users and scoring all of them stay ordinary
shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demolens.operators.joins import bounded_broadcast


def fit(tokens: DataFrame, labels: DataFrame, classes: Sequence[str], alpha: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Fit on ``tokens`` (uid, token; one row per distinct pair) and ``labels``
    (uid, label).  Returns ``(priors, likelihoods)``: ``(label, log_prior)`` and
    ``(token, label, log_p)`` with Laplace smoothing ``alpha``."""
    spark = tokens.sparkSession
    labelled = labels.where(F.col("label").isin(*classes))
    train = tokens.join(labelled, "uid")
    counts = train.groupBy("token", "label").agg(F.count("*").alias("n_tc"))
    vocab = tokens.join(labelled.select("uid"), "uid", "left_semi").select("token").distinct()
    size = vocab.agg(F.count("*").alias("vocab_size"))
    cls = spark.createDataFrame([(c,) for c in classes], "label string").coalesce(1)
    grid = vocab.crossJoin(F.broadcast(cls))
    full = grid.join(counts, ["token", "label"], "left").withColumn("n_tc", F.coalesce("n_tc", F.lit(0)))
    totals = counts.groupBy("label").agg(F.sum("n_tc").alias("n_c"))
    like = full.join(F.broadcast(totals), "label", "left").crossJoin(F.broadcast(size)).select(
        "token",
        "label",
        (
            F.log(F.col("n_tc") + alpha)
            - F.log(F.coalesce("n_c", F.lit(0)) + F.lit(alpha) * F.col("vocab_size"))
        ).alias("log_p"),
    )
    users = labelled.groupBy("label").agg(F.count("*").alias("n_u"))
    prior = cls.join(users, "label", "left").withColumn("n_u", F.coalesce("n_u", F.lit(0)))
    total = prior.agg(F.sum("n_u").alias("n_users"))
    priors = prior.crossJoin(total).select(
        "label",
        (F.log(F.col("n_u") + alpha) - F.log(F.col("n_users") + F.lit(alpha * len(classes)))).alias("log_prior"),
    )
    return priors, like


def predict(users: DataFrame, tokens: DataFrame, priors: DataFrame, likelihoods: DataFrame) -> DataFrame:
    """Posterior of every class for every user in ``users`` (uid): returns
    ``(uid, label, prob)``.  Tokens outside the vocabulary are ignored; a user
    with none gets the priors."""
    sums = tokens.join(bounded_broadcast(likelihoods), "token").groupBy("uid", "label").agg(
        F.sum("log_p").alias("ll")
    )
    base = users.select("uid").crossJoin(F.broadcast(priors))
    scored = base.join(sums, ["uid", "label"], "left").withColumn(
        "logit", F.col("log_prior") + F.coalesce("ll", F.lit(0.0))
    )
    per_user = Window.partitionBy("uid")
    z = scored.withColumn("e", F.exp(F.col("logit") - F.max("logit").over(per_user)))
    return z.select("uid", "label", (F.col("e") / F.sum("e").over(per_user)).alias("prob"))


def best(posteriors: DataFrame, order: Sequence[str]) -> DataFrame:
    """The most probable class per user with its probability; ties go to the
    class listed first in ``order``."""
    pos = F.create_map(*[x for i, c in enumerate(order) for x in (F.lit(c), F.lit(-i))])
    top = F.max(F.struct("prob", pos[F.col("label")].alias("o"), "label")).alias("t")
    return posteriors.groupBy("uid").agg(top).select("uid", F.col("t.label").alias("label"), F.col("t.prob").alias("score"))
