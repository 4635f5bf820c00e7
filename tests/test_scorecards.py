"""Supplied counts and thresholds per class, with worked values."""

from __future__ import annotations

import datetime as dt

import pytest

from demolens.operators import vote as vt
from demolens.plans import retuning, scorecards, vote
from tests.helpers import one_hot, report_line, same_mix, ts, write_tables

REPORT = "acc_check_251231.tsv"


def test_supplied_counts_are_scored(spark):
    folder = write_tables(spark, validator_lines=[same_mix("profile_25_cs", 100, one_hot("25", 0.8))])
    rows = {(r["attribute"], r["class"], r["source"]): (r.coverage, r.accuracy) for r in scorecards.scorecard_from_counts(spark, folder).collect()}
    assert len(rows) == 18
    total, accuracy = rows["gender", None, None]
    assert total == 148744473 and round(accuracy, 6) == 0.744578
    # Only one age segment is in the report, so the total has its accuracy.
    assert rows["age", "25", "cs"] == (20990980, pytest.approx(0.8)) and rows["age", "25", "pred"] == (5987862, None)
    assert rows["age", None, None] == (75672318, pytest.approx(0.8))

    own = spark.createDataFrame([("gender", "f", "cs", 0)], "attribute string, class string, source string, coverage bigint")
    assert {tuple(r) for r in scorecards.scorecard_from_counts(spark, folder, counts=own).collect()} == {
        ("gender", "f", "cs", 0, None), ("gender", None, None, 0, None)
    }


def test_lowest_accurate_threshold():
    points = {("a", 65): 0.7, ("a", 70): 0.75, ("a", 75): 0.9, ("b", 65): 0.6, ("b", 70): 0.7, ("b", 75): 0.7}
    assert retuning.lowest_accurate(points, "abc", 0.75, 80) == {"a": 70, "b": 70, "c": 80}


def test_vote_takes_a_threshold_per_bracket(spark):
    scores = spark.createDataFrame([(1, "18", 0.7), (2, "25", 0.7), (3, "35", 0.7), (4, "18", 0.9), (4, "25", 0.8)], "uid long, bracket string, score double")
    chosen = vote.threshold_map(spark.createDataFrame([("18", 90), ("25", 70)], "bracket string, threshold_pct int"))
    # A winner below its bracket's threshold does not fall back to the runner-up; 35 has the default.
    assert [r.uid for r in vt.assign_bracket(scores, chosen).collect()] == [3]


def test_retuned_profile(spark):
    seen = ts(2025, 12, 5, 10)
    lines = [
        same_mix("bndle_app.a_25", 100, one_hot("25", 0.7)),
        same_mix("label_66_25", 100, one_hot("25", 0.6)),
        same_mix("label_70_25", 100, one_hot("25", 0.8)),
        same_mix("age_25_251231_75", 100, one_hot("25", 0.76)),
        (REPORT, report_line("gender_251231_f_us_70", 100, 0.7, one_hot("18"), one_hot("18"))),
    ]
    score = lambda uid, attribute, label, value: (uid, dt.date(2025, 12, 1), attribute, label, value, "m", seen)
    folder = write_tables(
        spark,
        validator_lines=lines,
        app_observations=[(1, "app.a", 30, "us", seen, seen, "b")],
        model_scores=[
            score(1, "age", "25", 0.8), score(2, "age", "25", 0.75), score(3, "age", "18", 0.66),
            score(1, "gender", "f", 0.91), score(2, "gender", "f", 0.9), score(3, "gender", "m", 0.95),
        ],
    )
    # The vote for user 1 scores 0.7, not above the 70 that bracket 25 needs; the model's label applies.
    want = {(1, "age", "25", "pred", 75), (3, "age", "18", "pred", 65), (1, "gender", "f", "pred", 90), (3, "gender", "m", "pred", 90)}
    assert {tuple(r[c] for c in ("uid", "attribute", "label", "source", "threshold_pct")) for r in retuning.retune_profile(spark, folder).collect()} == want
    lower = retuning.retune_profile(spark, folder, extra={}).where("attribute = 'gender'").collect()
    assert {(r.uid, r.threshold_pct) for r in lower} == {(1, 70), (2, 70), (3, 80)}
