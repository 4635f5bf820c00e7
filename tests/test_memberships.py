"""How the member lists are planned, and users that only one of their inputs knows."""

from __future__ import annotations

from demolens.plans import segments
from tests.conftest import data_dir
from tests.helpers import one_hot, same_mix, ts, write_tables


def test_observations_and_scores_are_each_read_once(spark):
    for query in (segments.build_segment_memberships, segments.audit_segments):
        plan = query(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        scans = [line for line in plan.splitlines() if "Relation [" in line]
        assert sum("batch_id" in line for line in scans) == 1 and sum("attribute" in line for line in scans) == 1


def test_users_without_observations_or_scores(spark):
    seen, scored = ts(2025, 12, 10), ts(2026, 1, 2)
    month = scored.date().replace(year=2025, month=12, day=1)
    rows = [(1, "a.b", 27, "us", seen, seen, "b"), (1, "a.b", 15, "ca", seen, seen, "b"), (2, "c", 14, "us", seen, seen, "b")]
    scores = [(u, month, a, label, 0.82, "m", scored) for u in (2, 3) for a, label in (("age", "35"), ("gender", "f"))]
    folder = write_tables(
        spark, app_observations=rows, model_scores=scores, validator_lines=[same_mix("bndle_a.b_25", 9, one_hot("25", 0.69))]
    )
    got = sorted((r.uid, r.filename) for r in segments.build_segment_memberships(spark, folder).collect())
    age = [f"age_35_251231_{t}" for t in (65, 70, 75, 80)]
    gender = [f"gender_251231_f_us_{t}" for t in (65, 70, 75, 80)]
    predicted = ["profile_35_pred", "profile_f_pred"]
    assert got == sorted(
        [(1, x) for x in ("bndle_a.b_25", "label_66_25", "label_68_25", "profile_25_cs")]
        + [(2, x) for x in (*age, *gender, *predicted)]
        + [(3, x) for x in (*age, *predicted)]
    )
