"""Model scores: each user's latest prediction and the per-class thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, GENDERS
from demolens.functions.numeric import round6

# Default score thresholds per class: 0.80 for each gender, 0.65 for each bracket.
DEFAULT_GENDER_THRESHOLD = 0.80
DEFAULT_AGE_THRESHOLD = 0.65


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per (uid, period, attribute), the row with the latest ``scored_at``.

    Rows equal in uid, period, attribute and scored_at are copies, so the
    latest row is unique.  ``max_by`` is a partial aggregate (combined
    map-side), so a user scored many times never lands whole in one task."""
    latest = F.max_by(F.struct("label", "score", "model", "scored_at"), "scored_at").alias("s")
    return scores.groupBy("uid", "period", "attribute").agg(latest).select(
        "uid", "period", "attribute", "s.label", "s.score", "s.model", "s.scored_at"
    )


def usable(df: DataFrame) -> DataFrame:
    """Drop predictions without a label or with a null or NaN score.

    Applied after ``latest_scores``: a latest row that is unusable hides the
    older rows of the same user and attribute."""
    s = F.col("score")
    return df.where(F.col("label").isNotNull() & s.isNotNull() & ~F.isnan(s))


def latest_predictions(scores: DataFrame) -> DataFrame:
    """Latest usable prediction per (uid, period, attribute)."""
    return usable(latest_scores(scores))


def class_threshold(
    thresholds: dict[str, float] | None = None, attribute: str | Column = "attribute", label: str | Column = "label"
) -> Column:
    """Threshold of a prediction's class, looked up by attribute and label."""
    t = default_thresholds()
    t.update(thresholds or {})
    g = F.create_map(*[x for k in GENDERS for x in (F.lit(k), F.lit(float(t[k])))])
    a = F.create_map(*[x for k in BRACKETS for x in (F.lit(k), F.lit(float(t[k])))])
    attr, label = (F.col(c) if isinstance(c, str) else c for c in (attribute, label))
    return F.when(attr == "gender", g[label]).when(attr == "age", a[label])


def default_thresholds() -> dict[str, float]:
    out = {g: DEFAULT_GENDER_THRESHOLD for g in GENDERS}
    out.update({b: DEFAULT_AGE_THRESHOLD for b in BRACKETS})
    return out


def threshold_predictions(predictions: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Keep predictions whose score, rounded to six decimals, is strictly above
    the threshold of their class."""
    return predictions.where(round6("score") > class_threshold(thresholds))
