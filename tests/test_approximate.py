"""Approximate queries against exact answers on the generated tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from demolens.operators.observations import good_rows
from demolens.plans import coverage, predictions
from demolens.plans.predictions import latest_all_periods
from demolens.operators.scores import usable
from demolens.sources import tables
from tests.conftest import data_dir

FOLDER = "sf0.01"


def test_approx_bundle_reach_error_bounds(spark):
    d = data_dir(FOLDER)
    exact = coverage.bundle_coverage_export(spark, d)
    est = coverage.approx_bundle_reach(spark, d)
    j = exact.join(est, ["period", "bundle", "bracket"], "full").collect()
    assert all(r.coverage is not None and r.coverage_estimate is not None for r in j)
    err = [abs(r.coverage_estimate - r.coverage) / r.coverage for r in j]
    assert sum(e <= 0.05 for e in err) >= 0.99 * len(err)
    assert max(err) <= 0.15
    assert all(r.coverage_estimate == r.coverage for r in j if r.coverage <= 100)


def test_approx_user_reach_error_bounds(spark):
    d = data_dir(FOLDER)
    rows = good_rows(tables.app_observations(spark, d), with_bracket=True)
    exact = rows.groupBy("period", "bracket").agg(F.count_distinct("uid").alias("users"))
    j = exact.join(coverage.approx_user_reach_by_bracket(spark, d), ["period", "bracket"]).collect()
    assert len(j) == exact.count()
    for r in j:
        bound = 0.02 if r.users >= 10_000 else 0.05
        assert abs(r.users_estimate - r.users) <= bound * r.users


def test_approx_score_quantiles_rank_error(spark):
    d = data_dir(FOLDER)
    scores = usable(latest_all_periods(spark, d)).select("period", "attribute", "label", "score").collect()
    groups = {}
    for r in scores:
        groups.setdefault((r.period, r.attribute, r.label), []).append(r.score)
    for r in predictions.approx_score_quantiles(spark, d).collect():
        values = sorted(groups[(r.period, r.attribute, r.label)])
        n = len(values)
        assert r.n == n
        below = sum(v < r.score_q for v in values)
        at_or_below = sum(v <= r.score_q for v in values)
        target = r.q * n
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n
