"""Each query against its reference SQL, run by DuckDB over the same tables.

The reference statements restate every query's definition independently of
the Spark plans; the test data includes a folder of deliberately dirty rows
(nulls, repeated rows and keys)."""

from __future__ import annotations

import pytest

from demolens.plans import audience, coverage, jobs, learning, overlap, predictions, profile, report_views, scorecards, segments
from demolens.plans import vote
from demolens.plans.reference_sql import reference_sql

QUERIES = {
    "segment_age_marginals": report_views.segment_age_marginals,
    "segment_age_profile": report_views.segment_age_profile,
    "bundle_ratings": report_views.bundle_ratings,
    "write_bundle_ratings": jobs.all_report_ratings,
    "matched_by_bracket": coverage.matched_by_bracket,
    "bundle_coverage_export": coverage.bundle_coverage_export,
    "bundle_accuracy_coverage_curve": coverage.bundle_accuracy_coverage_curve,
    "user_bracket_scores": vote.user_bracket_scores,
    "assign_bracket": vote.assign_bracket,
    "threshold_predictions": predictions.threshold_predictions,
    "merge_profile": profile.merge_profile,
    "profile_source_counts": profile.profile_source_counts,
    "gender_balance": profile.gender_balance,
    "source_mix": profile.source_mix,
    "ingest_observations": lambda spark, d: jobs.obs.clean_observations(jobs.tables.app_observations(spark, d)),
    "observation_quality_report": jobs.observation_quality_report,
    "late_arrival_report": jobs.late_arrival_report,
    "training_label_quality": report_views.training_label_quality,
    "age_threshold_curve": report_views.age_threshold_curve,
    "gender_threshold_curve": predictions.gender_threshold_curve,
    "label_threshold_curve": vote.label_threshold_curve,
    "vote_accuracy_curve_panel": vote.vote_accuracy_curve_panel,
    "age_scorecard": profile.age_scorecard,
    "gender_scorecard": profile.gender_scorecard,
    "user_age_conflicts": vote.user_age_conflicts,
    "user_store_age_labels": vote.user_store_age_labels,
    "unreachable_users": vote.unreachable_users,
    "bundle_accuracy_from_panel": vote.bundle_accuracy_from_panel,
    "bundle_bracket_confusion": vote.bundle_bracket_confusion,
    "panel_ratings": vote.panel_ratings,
    "top_bundles_by_reach": coverage.top_bundles_by_reach,
    "label_shift_by_period": predictions.label_shift_by_period,
    "weighted_accuracy": report_views.weighted_accuracy,
    "population_age_mix": report_views.population_age_mix,
    "largest_segments": report_views.largest_segments,
    "weighted_confusion": profile.weighted_confusion,
    "profile_validation": profile.profile_validation,
    "binary_age_accuracy": profile.binary_age_accuracy,
    "vote_coverage_totals": vote.vote_coverage_totals,
    "bracket_mix_by_level": coverage.bracket_mix_by_level,
    "accuracy_box_stats": coverage.accuracy_box_stats,
    "weighted_accuracy_histogram": coverage.weighted_accuracy_histogram,
    "choose_threshold": predictions.choose_threshold,
    "compare_label_models": vote.compare_label_models,
    "prediction_accuracy_curve_panel": predictions.prediction_accuracy_curve_panel,
    "country_coverage": profile.country_coverage,
    "profile_change_summary": profile.profile_change_summary,
    "profile_source_conflicts": vote.profile_source_conflicts,
    "monthly_profile_refresh": jobs.monthly_profile_refresh,
    "profile_upsert": jobs.profile_upsert,
    "user_bundle_tfidf": learning.user_bundle_tfidf,
    "report_line_quality": report_views.report_line_quality,
    "build_segment_memberships": segments.build_segment_memberships,
    "audit_segments": segments.audit_segments,
    "panel_match_rate": segments.panel_match_rate,
    "validator_reconciliation": segments.validator_reconciliation,
    "curve_regressions": report_views.curve_regressions,
    "bundle_rating_drift": report_views.bundle_rating_drift,
    "parse_segment_names": report_views.parse_segment_names,
    "vote_threshold_by_bracket": vote.vote_threshold_by_bracket,
    "read_segment_stats": report_views.read_segment_stats,
    "incremental_app_reach": coverage.incremental_app_reach,
    "explain_coverage_change": vote.explain_coverage_change,
    "country_scorecard": scorecards.country_scorecard,
    "app_overlap": overlap.app_overlap,
    "audience_cube": audience.audience_cube,
}

SQL = reference_sql()
FOLDERS = ("sf0.001", "odd")


def test_every_reference_statement_is_tested():
    # Stream queries run over a staged landing folder; their statements are
    # compared where that folder is built.
    untested = {n for n in set(SQL) - set(QUERIES) if not n.startswith("stream_")}
    assert not untested, sorted(untested)
