"""Learned models judged on panel users held out of training (uid % 5 == 0)."""

from __future__ import annotations

from pyspark.sql import functions as F

from demolens.plans import learning
from demolens.plans.common import panel_truth
from tests.conftest import data_dir
from tests.helpers import ts, write_tables

FOLDER = "sf0.1"


def _held_out(spark, d):
    return panel_truth(spark, d).where(F.col("uid") % learning.HOLDOUT_MODULUS == 0)


def test_gender_model_beats_majority_on_held_out_users(spark):
    d = data_dir(FOLDER)
    got = learning.train_gender_model(spark, d)
    j = got.join(_held_out(spark, d).where(F.col("true_gender").isNotNull()), "uid")
    r = j.agg(
        F.count("*").alias("n"),
        F.avg((F.col("label") == F.col("true_gender")).cast("double")).alias("acc"),
        F.avg((F.col("true_gender") == "f").cast("double")).alias("f_share"),
    ).first()
    assert r.n >= 1000
    assert r.acc >= max(r.f_share, 1 - r.f_share) + 0.10
    assert got.where((F.col("p_female") < 0) | (F.col("p_female") > 1)).count() == 0
    assert got.count() == got.select("uid").distinct().count()


def test_age_model_beats_top_bracket_and_ranks_its_confidence(spark):
    d = data_dir(FOLDER)
    got = learning.train_age_model(spark, d)
    j = got.join(_held_out(spark, d).where(F.col("true_bracket").isNotNull()), "uid").withColumn(
        "ok", (F.col("label") == F.col("true_bracket")).cast("double")
    )
    rows = j.select("score", "ok", "true_bracket").collect()
    n = len(rows)
    assert n >= 1000
    acc = sum(r.ok for r in rows) / n
    top = max(sum(1 for r in rows if r.true_bracket == b) for b in {r.true_bracket for r in rows}) / n
    assert acc >= top + 0.10
    ranked = sorted(rows, key=lambda r: r.score)
    low, high = ranked[: n // 2], ranked[n // 2:]
    assert sum(r.ok for r in high) / len(high) >= sum(r.ok for r in low) / len(low)


def test_app_credibility_is_a_probability(spark):
    out = learning.bundle_credibility_em(spark, data_dir("sf0.01"), iterations=3)
    r = out.agg(F.min("credibility").alias("lo"), F.max("credibility").alias("hi"), F.count("*").alias("n")).first()
    assert r.n > 0 and 0 <= r.lo <= r.hi <= 1


def test_gender_features_are_compared_on_held_out_users(spark):
    rows = learning.compare_gender_features(spark, data_dir(FOLDER)).collect()
    held_out = _held_out(spark, data_dir(FOLDER)).where(F.col("true_gender").isNotNull())
    seen = learning.good_in_period(spark, data_dir(FOLDER)).select("uid").distinct()
    genders = {r.true_gender: r["count"] for r in held_out.join(seen, "uid").groupBy("true_gender").count().collect()}
    assert len(rows) == 28 and sum(genders.values()) >= 1000
    for features in ("binary", "tfidf"):
        own = {(r.gender, r.threshold_pct): r for r in rows if r.features == features}
        everyone = [own["f", 0], own["m", 0]]
        assert sum(r.predictions for r in everyone) == seen.count()
        assert sum(r.held_out for r in everyone) == sum(genders.values())
        assert sum(r.correct for r in everyone) >= (max(genders.values()) / sum(genders.values()) + 0.1) * sum(genders.values())
        for gender in "fm":
            sizes = [own[gender, pct].predictions for pct in (0, 65, 70, 75, 80, 85, 90)]
            assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0


def test_gender_features_without_training_users(spark):
    seen = ts(2025, 12, 10)
    folder = write_tables(spark, app_observations=[(1, "a", 27, "us", seen, seen, "b")])
    rows = {(r.features, r.gender, r.threshold_pct): r for r in learning.compare_gender_features(spark, folder).collect()}
    assert len(rows) == 28 and rows["tfidf", "f", 0].predictions == 1 and rows["tfidf", "f", 0].accuracy is None
