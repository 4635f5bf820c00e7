"""Credibility ratings of (app, declared bracket) pairs.

A pair's rating is the share of its users truly in the declared bracket plus
0.2 times the shares of the adjacent brackets: an app whose "25" users are
really 24 or 36 is still a fair witness.  The shares come from the validator's
report (``bundle_ratings``) or from the panel (``panel_ratings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, age_share, neighbour_rating
from demolens.functions.names import app_segment_bracket, extract_app_bundle
from demolens.functions.numeric import safe_ratio

NEIGHBOUR_WEIGHT = 0.2


def app_segments(report: DataFrame) -> DataFrame:
    """Report rows of app segments (``bndle_<bundle>_<B>``) with ``bundle`` and
    ``bracket`` split out of the name."""
    name = F.col("filename")
    return (
        report.where(name.startswith("bndle_"))
        .withColumn("bracket", app_segment_bracket(name))
        .where(F.col("bracket").isNotNull())
        .withColumn("bundle", extract_app_bundle(name))
    )


def bundle_ratings(report: DataFrame, weight: float = NEIGHBOUR_WEIGHT) -> DataFrame:
    """``(bundle, bracket, rating)`` for every app segment of a report; null
    when a share the rating uses is null."""
    segs = app_segments(report)
    rating = neighbour_rating("bracket", lambda b: age_share(b), weight)
    keep = [c for c in ("period",) if c in report.columns]
    return segs.select(*keep, "bundle", "bracket", rating.alias("rating"))


def panel_ratings(declared: DataFrame, panel_truth: DataFrame, weight: float = NEIGHBOUR_WEIGHT) -> DataFrame:
    """Ratings from the panel instead of the report.

    ``declared`` holds distinct ``(uid, bundle, bracket)`` declarations and
    ``panel_truth`` ``(uid, true_bracket)`` for panel users of 18 or more.
    """
    matched = declared.join(panel_truth, "uid")
    counts = matched.groupBy("bundle", "bracket").agg(
        F.count("*").alias("matched"),
        *[F.count_if(F.col("true_bracket") == b).alias(f"n{b}") for b in BRACKETS],
    )
    share = {b: safe_ratio(f"n{b}", "matched") for b in BRACKETS}
    rating = neighbour_rating("bracket", lambda b: share[b], weight)
    return counts.select("bundle", "bracket", "matched", rating.alias("rating"))
