"""Mended training labels are right far more often than declared ages."""

from __future__ import annotations

from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS
from demolens.plans.common import panel_truth
from demolens.plans.learning import credibility_step, keep_by_user
from demolens.plans.training_labels import clean_training_labels
from demolens.plans.vote import user_store_age_labels
from tests.conftest import data_dir
from tests.helpers import write_tables


def test_mended_labels_against_the_panel(spark):
    folder = data_dir("sf0.01")
    labels = clean_training_labels(spark, folder).persist()
    assert labels.count() == labels.select("uid").distinct().count() == user_store_age_labels(spark, folder).count()
    known = labels.join(panel_truth(spark, folder).where("true_bracket IS NOT NULL"), "uid")
    wrong = lambda c: F.avg((F.col(c) != F.col("true_bracket")).cast("int"))
    kept = F.avg(F.col("label").isNotNull().cast("int"))
    total = known.agg(kept.alias("kept"), wrong("declared").alias("before"), wrong("label").alias("after")).first()
    assert total.kept >= 0.8 and total.after <= total.before / 2
    by_bracket = known.groupBy("true_bracket").agg(F.count("*").alias("users"), kept.alias("kept")).collect()
    assert all(r.kept >= 0.5 for r in by_bracket if r.users >= 50)


def test_no_declarations_give_no_labels(spark):
    assert clean_training_labels(spark, write_tables(spark)).collect() == []


def test_credibility_steps_leave_declarations_in_place(spark):
    rows = [(1, "a", "18"), (1, "b", "18"), (2, "a", "25"), (2, "b", "18")]
    declared = keep_by_user(spark.createDataFrame(rows, "uid long, bundle string, bracket string"))
    declared.count()
    apps = spark.createDataFrame([("a", 0.75), ("b", 0.5)], "bundle string, credibility double")
    step = credibility_step(declared, F.broadcast(apps), dict.fromkeys(BRACKETS, 1 / 6))
    # Odds of a declared bracket are 5c / (1 - c): 15 by a, 5 by b.
    first, second = 75 / 80, (15 / 24, 5 / 24)
    found = {r.bundle: r for r in step.collect()}
    assert abs(found["a"].credibility - (first + second[0]) / 2) < 1e-12
    assert abs(found["b"].credibility - (first + second[1]) / 2) < 1e-12
    assert abs(sum(r[b] for r in found.values() for b in BRACKETS) - 2) < 1e-12
    plan = step._jdf.queryExecution().sparkPlan().toString() + step._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(bundle" in plan and "Exchange hashpartitioning(uid" not in plan.split("InMemoryRelation")[0]
    declared.unpersist()
