"""The month's profile rebuilt with a threshold of its own for every class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, GENDERS
from demolens.functions.dates import report_file_for_period
from demolens.operators import scores as sc
from demolens.operators.curves import MODEL_THRESHOLDS, VOTE_THRESHOLDS
from demolens.plans.common import DEFAULT_PERIOD, predictions, report
from demolens.plans.predictions import MEASURED, gender_segment_accuracy
from demolens.plans.profile import merge_labels
from demolens.plans.report_views import age_threshold_curve
from demolens.plans.vote import assign_bracket, segment_accuracy


def lowest_accurate(points: dict[tuple[str, int], float], classes, floor: float, default: int) -> dict[str, int]:
    """Per class, the lowest threshold whose accuracy is at least ``floor``; failing
    that, the most accurate one (the lower on a tie); ``default`` without any."""
    out = {}
    for name in classes:
        own = {pct: accuracy for (c, pct), accuracy in points.items() if c == name}
        good = [pct for pct, accuracy in own.items() if accuracy >= floor]
        out[name] = min(good) if good else min(own, key=lambda pct: (-own[pct], pct), default=default)
    return out


def _points(curve: DataFrame, name: str) -> dict[tuple[str, int], float]:
    """A curve of at most one row per class and threshold, as accuracies rounded to six decimals."""
    rows = curve.where("accuracy is not null").select(name, "threshold_pct", F.round("accuracy", 6).alias("accuracy"))
    return {(r[0], r[1]): r[2] for r in rows.collect()}


def retune_profile(
    spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, floor: float = 0.75, extra: dict | None = None
) -> DataFrame:
    """One age and one gender label per user, each above the lowest threshold at
    which its class was accurate enough (``floor``), with that threshold.

    ``extra`` holds accuracies by (gender, threshold in percent) for points that
    the report lacks; by default those measured by hand."""
    file_name = report_file_for_period(period)
    rows = report(spark, data_dir, file_name)
    vote_curve = segment_accuracy(rows).where(F.col("threshold_pct").isin(*VOTE_THRESHOLDS))
    gender_curve = gender_segment_accuracy(rows, period).where(F.col("threshold_pct").isin(*MODEL_THRESHOLDS))
    genders = {**(MEASURED if extra is None else extra), **_points(gender_curve, "gender")}
    vote = lowest_accurate(_points(vote_curve, "bracket"), BRACKETS, floor, 66)
    model = {
        **lowest_accurate(_points(age_threshold_curve(spark, data_dir, file_name), "bracket"), BRACKETS, floor, 65),
        **lowest_accurate(genders, GENDERS, floor, 80),
    }
    labels = merge_labels(
        assign_bracket(spark, data_dir, period, {b: pct / 100 for b, pct in vote.items()}),
        sc.threshold_predictions(predictions(spark, data_dir, period), {c: pct / 100 for c, pct in model.items()}),
    )
    passed = lambda own: F.create_map(*[F.lit(x) for pair in own.items() for x in pair])[F.col("label")]
    return labels.withColumn("threshold_pct", F.when(F.col("source") == "cs", passed(vote)).otherwise(passed(model)))
