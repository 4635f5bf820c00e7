"""A text quality score: an ensemble of few readable rules, learnt from labels.

Shallow trees over simple statistics of a text propose rules: every path from a root to a node is
a conjunction of conditions. A logistic regression with a lasso penalty weighs the rules and
drops most of them. What is left is one Spark column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_statistics(text: Column) -> dict[str, Column]:
    """Simple statistics of a whole text; shares are of its characters. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    left = lambda pattern, to="": F.length(F.regexp_replace(text, pattern, to))
    spaces, symbols = left(r"\S+"), left(r"[\p{L}\p{N}\s]+")
    return {
        "log_size": F.log1p(F.length(text)),
        "capitals": left(r"[^\p{Lu}]+") / size,
        "symbols": symbols / size,
        "rare_symbols": left(r"[\p{L}\p{N}\s.,;:!?'\"()-]+") / size,
        "word_size": (size - spaces) / (spaces + 1),
        "lines": left(r"[^\n]+") / size,
        "repeats": 1 - left(r"(?<!\S)(\S+\s)\1+", "$1") / size,
    }


Condition = tuple[str, bool, float]  # statistic, whether it is above the bound, bound


@dataclass(frozen=True)
class QualityRules:
    """Weighted rules; a text's score is the logistic function of the sum of those that hold."""

    weights: dict[frozenset[Condition], float]
    intercept: float

    def score(self, text: Column) -> Column:
        """The chance, 0 to 1, that a text is good."""
        # One array element, so that each statistic is computed once however many rules use it.
        statistics = F.array(F.struct(*(c.cast("double").alias(k) for k, c in text_statistics(text).items())))

        def chance(row: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.weights.items():
                total = total + F.when(_holds(rule, lambda name: row[name]), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return F.transform(statistics, chance)[0]


def _holds(rule: frozenset[Condition], statistic) -> Column:
    out = F.lit(True)
    for name, above, bound in sorted(rule):
        out = out & (statistic(name) > bound if above else statistic(name) <= bound)
    return out


def tree_rules(description: str, names: list[str]) -> set[frozenset[Condition]]:
    """The conjunctions that lead to the nodes of described trees, one for each node but roots."""
    rules, path = set(), []
    for line in description.splitlines():
        if match := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth, feature, sign, bound = match.groups()
            path = [x for x in path if x[0] < len(depth)]
            path.append((len(depth), (names[int(feature)], sign == ">", float(bound))))
            rules.add(frozenset(x for _, x in path))
        elif "Tree" in line:
            path = []
    return rules


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, most: int = 10_000, trees: int = 12, depth: int = 3, penalty: float = 0.002
) -> QualityRules:
    """Learn rules from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``most`` labels of each kind are used, those whose ids have the smallest hashes. They
    are weighted to stand for all labels of their kind, so scores don't depend on ``most``.
    Labels that are null or without a document don't count. If they are all alike, the score is
    the same for every text: close to 0 or 1, or one half without labels. If no statistic tells
    good from bad, it is the share of good ones.
    """
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna()
    shares = {r.label: max(1.0, r["count"] / most) for r in labels.where("label in (0, 1)").groupBy("label").count().collect()}
    weight = F.when(F.col("label") == 1, shares.get(1.0, 1.0)).otherwise(shares.get(0.0, 1.0)).alias("weight")
    order = F.xxhash64("doc_id")
    few = [labels.where(F.col("label") == x).orderBy(order, "doc_id").limit(most) for x in (0, 1)]
    columns = text_statistics(F.col("text"))
    names = list(columns)
    # Up to 2 * most rows of two numbers each: small enough to broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(few[0].unionAll(few[1])), "doc_id")
    rows = rows.select("label", weight, *(c.cast("double").alias(k) for k, c in columns.items()))
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(rows).repartition(4)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {r.label: r.total for r in rows.groupBy("label").agg(F.sum("weight").alias("total")).collect()}
        even = QualityRules({}, math.log((counts.get(1.0, 0) + 1) / (counts.get(0.0, 0) + 1)))
        if len(counts) < 2:
            return even
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="sqrt", subsamplingRate=0.7, seed=1, weightCol="weight"
        ).fit(rows)
        rules = sorted(tree_rules(forest.toDebugString, names), key=sorted)
        if not rules:
            return even
        held = [F.when(_holds(rule, F.col), 1.0).otherwise(0.0).alias(f"rule_{i}") for i, rule in enumerate(rules)]
        table = rows.select("label", "weight", *held)
        table = VectorAssembler(inputCols=table.columns[2:], outputCol="features").transform(table)
        fit = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60, weightCol="weight")
        fitted = fit.fit(table.select("label", "weight", "features"))
        weights = zip(rules, fitted.coefficients.toArray().tolist(), strict=True)
        return QualityRules({rule: w for rule, w in weights if w}, fitted.intercept)
    finally:
        rows.unpersist()
