"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from demolens.plans import coverage, profile, segments, vote
from tests.compare import rows_equal
from tests.conftest import data_dir

QUERIES = {
    "user_bracket_scores": vote.user_bracket_scores,
    "assign_bracket": vote.assign_bracket,
    "merge_profile": profile.merge_profile,
    "profile_validation": profile.profile_validation,
    "bundle_accuracy_coverage_curve": coverage.bundle_accuracy_coverage_curve,
    "audit_segments": segments.audit_segments,
    "sample_segment_members": segments.sample_segment_members,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_same_result_with_other_partition_counts(spark, name):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in QUERIES[name](spark, d).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, msg = rows_equal(results[0], results[1], tol=1e-9)
    assert ok, msg
