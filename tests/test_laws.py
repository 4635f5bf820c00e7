"""Laws the jobs' outputs obey, checked on the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demolens.plans import coverage, predictions, profile, segments, vote
from tests.conftest import data_dir

FOLDER = "sf0.01"


def test_coverage_curve_never_rises_with_level(spark):
    rows = coverage.bundle_accuracy_coverage_curve(spark, data_dir(FOLDER)).collect()
    by = {}
    for r in rows:
        by.setdefault(r.bracket, []).append((r.level_pct, r.coverage))
    assert len(by) == 6
    for pts in by.values():
        values = [c for _, c in sorted(pts)]
        assert values == sorted(values, reverse=True)


def test_vote_totals_equal_distinct_labelled_users(spark):
    d = data_dir(FOLDER)
    totals = {r.threshold_pct: r.coverage for r in vote.vote_coverage_totals(spark, d).collect()}
    for t in (66, 74, 82):
        assert totals[t] == vote.assign_bracket(spark, d, threshold=t / 100).count()
    values = [totals[t] for t in sorted(totals)]
    assert values == sorted(values, reverse=True)


def test_panel_curve_counts_are_nested(spark):
    for r in vote.vote_accuracy_curve_panel(spark, data_dir(FOLDER)).collect():
        assert r.correct <= r.matched <= r.labelled


def test_profile_sources_do_not_overlap(spark):
    d = data_dir(FOLDER)
    prof = profile.merge_profile(spark, d)
    assert prof.count() == prof.select("uid", "attribute").distinct().count()
    counts = profile.profile_source_counts(spark, d)
    assert counts.agg(F.sum("coverage")).first()[0] == prof.count()


def test_profile_validation_identity(spark):
    rows = profile.profile_validation(spark, data_dir(FOLDER)).collect()
    assert len(rows) == 6
    assert rows[0].average_tpr == pytest.approx(rows[0].overall_accuracy)


def test_audit_shares_add_up(spark):
    for r in segments.audit_segments(spark, data_dir(FOLDER)).collect():
        if r.cnt > 0:
            assert r.f + r.m == pytest.approx(1.0)
            if r.f > 0:
                assert sum(r[f"f{b}"] for b in ("18", "25", "35", "45", "55", "65")) == pytest.approx(1.0)
        else:
            assert r.f is None and r.m18 is None


def test_gender_predictions_never_rise_with_threshold(spark):
    rows = predictions.gender_threshold_curve(spark, data_dir(FOLDER)).collect()
    for g in ("f", "m"):
        values = [r.predictions for r in sorted((r for r in rows if r.gender == g), key=lambda r: r.threshold_pct)]
        assert values == sorted(values, reverse=True)


def test_coverage_sum_over_brackets_covers_distinct_users(spark):
    d = data_dir(FOLDER)
    cov = coverage.bundle_coverage_export(spark, d)
    per_app = cov.groupBy("period", "bundle").agg(F.sum("coverage").alias("s"))
    from demolens.operators.observations import good_rows
    from demolens.sources import tables

    users = good_rows(tables.app_observations(spark, d), with_bracket=True).groupBy("period", "bundle").agg(
        F.count_distinct("uid").alias("u")
    )
    assert per_app.join(users, ["period", "bundle"]).where(F.col("s") < F.col("u")).count() == 0
