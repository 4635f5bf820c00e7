"""A two-class classifier on weighted features.

Every feature has a log-odds value, learnt from how much weight it has in each class (naive Bayes).
A user's margin is the weighted sum of these values.  A logistic curve, fitted on the training users,
then turns margins into probabilities, so those of models on differently scaled weights compare.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demolens.operators.joins import bounded_broadcast
from demolens.operators.lineage import materialize


def classify(features: DataFrame, labels: DataFrame, alpha: float = 0.5) -> DataFrame:
    """The probability of the class for every user of ``features``: (``uid``, ``probability``).

    ``features`` has one row per ``uid`` and ``feature`` with its ``weight``; ``labels`` has the
    training users with ``label`` 1 or 0.  ``alpha`` is added to the weight of each feature in each
    class, in units of the mean weight.  Without training users of both classes, everyone has the
    probability of one half."""
    train = features.join(labels, "uid")
    sums = train.groupBy("feature").agg(
        F.sum(F.when(F.col("label") == 1, F.col("weight")).otherwise(0.0)).alias("ones"),
        F.sum(F.when(F.col("label") == 0, F.col("weight")).otherwise(0.0)).alias("zeros"),
        F.count("*").alias("n"),
    )
    sums = materialize(sums)  # a row per feature, read for the totals and for the values
    total = sums.agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"), F.sum("n").alias("n"), F.count("*").alias("size")).first()
    users = features.select("uid").distinct()
    if not total.ones or not total.zeros:
        return users.withColumn("probability", F.lit(0.5))
    more = alpha * (total.ones + total.zeros) / total.n
    share = lambda column, of: (F.col(column) + more) / (of + more * total.size)
    values = sums.select("feature", F.log(share("ones", total.ones) / share("zeros", total.zeros)).alias("value"))
    margins = features.join(bounded_broadcast(values), "feature", "left").groupBy("uid").agg(
        F.coalesce(F.sum(F.col("weight") * F.col("value")), F.lit(0.0)).alias("margin")
    )
    margins = materialize(margins)
    points = VectorAssembler(inputCols=["margin"], outputCol="features").transform(margins.join(labels, "uid"))
    curve = LogisticRegression().fit(points.select("features", F.col("label").cast("double").alias("label")))
    slope, start = float(curve.coefficients[0]), float(curve.intercept)
    return margins.select("uid", (1 / (1 + F.exp(-(slope * F.col("margin") + start)))).alias("probability"))
