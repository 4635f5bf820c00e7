"""Quality rules: accuracy on labels they did not see, and odd inputs."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from demolens.llm.quality_rules import QualityRules, learn_quality_rules, text_statistics, tree_rules
from demolens.llm.queries import text_quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = text_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right = got.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*"))
    rates = {r[0]: r[1] for r in right.collect()}
    assert rates[0] > 0.97 and rates[1] > 0.99, rates


def test_tree_paths_become_rules():
    text = "Forest\n  Tree 0 (weight 1.0):\n    If (feature 0 <= 0.5)\n     If (feature 1 <= 2.0)\n      Predict: 0.0\n     Else (feature 1 > 2.0)\n      Predict: 1.0\n    Else (feature 0 > 0.5)\n     Predict: 1.0\n"
    low, high = ("a", False, 0.5), ("a", True, 0.5)
    assert tree_rules(text, ["a", "b"]) == {
        frozenset([low]), frozenset([high]), frozenset([low, ("b", False, 2.0)]), frozenset([low, ("b", True, 2.0)]),
    }


def test_statistics_of_odd_texts(spark):
    texts = [None, "", "\n", "a a a a b", "ÀB!|", "word " * 50_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").orderBy("i")
    got = [r.asDict() for r in rows.select(*(c.alias(k) for k, c in text_statistics(F.col("text")).items())).collect()]
    assert got[0] == got[1] and all(math.isfinite(v) for r in got for v in r.values())
    assert math.isclose(got[3]["repeats"], 6 / 9) and got[4]["capitals"] == 0.5 and got[4]["rare_symbols"] == 0.25
    assert got[5]["repeats"] > 0.99


def test_labels_that_teach_nothing(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (None, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (None, 0), (1, None)], "doc_id long, quality int")
    score = lambda rules: docs.select(rules.score(F.col("text"))).first()[0]
    assert score(learn_quality_rules(docs, labels.limit(0))) == 0.5
    assert score(learn_quality_rules(docs, labels)) == 0.75
    assert docs.limit(0).select(QualityRules({}, 0.0).score(F.col("text"))).count() == 0


def test_scores_keep_the_mix_of_all_labels(spark):
    place = F.col("doc_id")
    loud = place % 10 == 0
    text = F.when(loud, "A LOUD LINE | OF WORDS").otherwise("a plain line of words")
    docs = spark.range(2000).select(F.col("id").alias("doc_id")).withColumn("text", text)
    # Three loud texts in five are bad, and one plain text in 50.
    labels = docs.select("doc_id", F.when(loud, place % 50 < 20).otherwise(place % 50 != 1).cast("int").alias("quality"))
    for most in (10_000, 400):
        rules = learn_quality_rules(docs, labels, most=most)
        got = [r[0] for r in docs.where("doc_id < 2").orderBy("doc_id").select(rules.score(F.col("text"))).collect()]
        assert abs(got[0] - 0.4) < 0.12 and abs(got[1] - 0.98) < 0.02, (most, got)


def test_labels_that_no_statistic_explains(spark):
    docs = spark.range(8).select(F.col("id").alias("doc_id"), F.lit("the same").alias("text"))
    rules = learn_quality_rules(docs, docs.select("doc_id", (F.col("doc_id") < 6).cast("int").alias("quality")))
    assert math.isclose(docs.select(rules.score(F.col("text"))).first()[0], 0.7)
