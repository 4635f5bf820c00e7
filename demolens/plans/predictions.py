"""Model predictions: thresholds, threshold curves, calibration and drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, GENDERS
from demolens.functions.dates import report_file_for_period, report_tag
from demolens.functions.numeric import nan_to_null, round6
from demolens.operators import scores as sc
from demolens.operators.curves import MODEL_THRESHOLDS, PANEL_THRESHOLDS, cumulative_by_level, highest_level_passed
from demolens.operators.lineage import materialize
from demolens.plans.common import DEFAULT_PERIOD, panel_truth, predictions, report
from demolens.plans.report_views import parse_names
from demolens.sources import tables
from demolens.sources.counts import read_count_series

#: Gender accuracies measured by hand, by (gender, threshold in percent).
MEASURED = {("f", 90): 0.79, ("m", 90): 0.83}

DECILES = tuple(round(0.1 * i, 1) for i in range(1, 10))


def threshold_predictions(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, thresholds: dict | None = None) -> DataFrame:
    """Each user's latest usable prediction per attribute, kept when its score
    beats the threshold of its class."""
    kept = sc.threshold_predictions(predictions(spark, data_dir, period), thresholds)
    return kept.select("uid", "attribute", "label", "score", "model")


def gender_segment_accuracy(report_rows: DataFrame, period) -> DataFrame:
    """The validator's accuracy of each US gender segment of a month:
    ``(gender, threshold_pct, accuracy)``."""
    segs = parse_names(report_rows).where(
        (F.col("family") == "gender_pred") & (F.col("country") == "us")
        & (F.date_format("report_date", "yyMMdd") == report_tag(period))
    )
    own = F.when(F.col("gender") == "f", F.col("f")).otherwise(F.col("m"))
    return segs.select("gender", "threshold_pct", own.alias("accuracy"))


def with_accuracy(counts: DataFrame, reported: DataFrame, extra: dict[tuple[str, int], float] | None = None) -> DataFrame:
    """Adds to (``gender``, ``threshold_pct``) rows the reported ``accuracy``, and where there is
    none that of ``extra``; ``accuracy_from`` says which: 'report', 'extra' or null."""
    points = [(gender, pct, float(accuracy)) for (gender, pct), accuracy in (extra or {}).items()]
    measured = counts.sparkSession.createDataFrame(points, "gender string, threshold_pct int, measured double")
    keys = ["gender", "threshold_pct"]
    both = counts.join(reported, keys, "left").join(F.broadcast(measured), keys, "left")
    origin = F.when(F.col("accuracy").isNotNull(), "report").when(F.col("measured").isNotNull(), "extra")
    return both.select(*counts.columns, F.coalesce("accuracy", "measured").alias("accuracy"), origin.alias("accuracy_from"))


def gender_threshold_curve(
    spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, thresholds=MODEL_THRESHOLDS, extra: dict | None = None
) -> DataFrame:
    """Predicted-gender users per gender and score threshold (all countries),
    with the validator's accuracy of segment ``gender_D_G_us_T``.

    ``extra`` holds accuracies by (gender, threshold in percent), such as
    ``MEASURED``, for points that the report lacks."""
    preds = predictions(spark, data_dir, period).where(F.col("attribute") == "gender")
    counts = cumulative_by_level(
        preds, ["label"], "score", thresholds, {"predictions": F.count("*")},
        key_values={"label": GENDERS}, level_name="threshold_pct",
    ).withColumnRenamed("label", "gender")
    segs = gender_segment_accuracy(report(spark, data_dir, report_file_for_period(period)), period)
    return with_accuracy(counts.select("gender", "threshold_pct", "predictions"), segs, extra).drop("accuracy_from")


def gender_curve_from_counts(
    spark: SparkSession, data_dir: str, files: dict[str, str], period=DEFAULT_PERIOD, extra: dict | None = None, first: int = 65, step: int = 5
) -> DataFrame:
    """The gender threshold curve with predictions read from count files, one path per gender.

    The first line of a file counts the predictions above ``first`` percent, and each further
    line those above ``step`` percent more.  Accuracies are the report's, else those of
    ``extra`` (by default ``MEASURED``), else null; ``accuracy_from`` says which."""
    pct = (F.lit(first - step) + F.col("position") * step).cast("int")
    counts = [
        read_count_series(spark, path).select(
            F.lit(gender).alias("gender"), pct.alias("threshold_pct"), F.col("count").alias("predictions")
        )
        for gender, path in files.items()
    ]
    segs = gender_segment_accuracy(report(spark, data_dir, report_file_for_period(period)), period)
    return with_accuracy(reduce(DataFrame.unionByName, counts), segs, MEASURED if extra is None else extra)


def choose_threshold(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, floor: float = 0.75) -> DataFrame:
    """Per gender, the threshold with the most predictions whose validated
    accuracy still meets ``floor``; on a tie the lower threshold."""
    curve = gender_threshold_curve(spark, data_dir, period)
    ok = curve.where(F.col("accuracy").isNotNull() & (round6("accuracy") >= F.lit(float(floor))))
    best = F.max(F.struct("predictions", (-F.col("threshold_pct")).alias("neg"), "threshold_pct", "accuracy"))
    return ok.groupBy("gender").agg(best.alias("b")).select(
        "gender", "b.threshold_pct", "b.predictions", "b.accuracy"
    )


def _ratio(a: str, b: str):
    return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))


def _class_rows() -> list[tuple[str, str]]:
    return [("gender", g) for g in GENDERS] + [("age", b) for b in BRACKETS]


def prediction_accuracy_curve_panel(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, thresholds=PANEL_THRESHOLDS) -> DataFrame:
    """Precision and recall of the latest predictions against the panel, per
    attribute, class and score threshold.

    Users are aggregated once into counts per (attribute, label, true class,
    highest threshold passed), a table of at most a few hundred rows kept in
    memory; the curve and the recall denominators both read it."""
    preds = predictions(spark, data_dir, period)
    truth = panel_truth(spark, data_dir).select("uid", "true_gender", "true_bracket")
    true_class = F.when(F.col("attribute") == "gender", F.col("true_gender")).when(
        F.col("attribute") == "age", F.col("true_bracket")
    )
    j = preds.join(truth, "uid", "left").select("attribute", "label", "score", true_class.alias("true_class"))
    tagged = j.withColumn("top", highest_level_passed("score", thresholds))
    counts = tagged.groupBy("attribute", "label", "true_class", "top").agg(F.count("*").alias("n")).persist()
    curve = cumulative_by_level(
        counts,
        ["attribute", "label"],
        "top",
        thresholds,
        {
            "predicted": F.sum("n"),
            "matched": F.sum(F.when(F.col("true_class").isNotNull(), F.col("n"))),
            "correct": F.sum(F.when(F.col("true_class") == F.col("label"), F.col("n"))),
        },
        key_values=_class_rows(),
        level_name="threshold_pct",
        tagged=True,
    ).withColumnRenamed("label", "class")
    relevant = counts.where(F.col("true_class").isNotNull()).groupBy(
        "attribute", F.col("true_class").alias("class")
    ).agg(F.sum("n").alias("relevant"))
    out = curve.join(relevant, ["attribute", "class"], "left")
    return out.select(
        "attribute", "class", "threshold_pct", "predicted", "matched", "correct",
        _ratio("correct", "matched").alias("precision"),
        _ratio("correct", "relevant").alias("recall"),
    )


def latest_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.latest_scores(tables.model_scores(spark, data_dir))


def label_shift_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, attribute and label of the latest predictions: users, share of
    the month's users, mean score and the model that produced them."""
    latest = latest_all_periods(spark, data_dir).where(F.col("label").isNotNull())
    agg = latest.groupBy("period", "attribute", "label").agg(
        F.count("*").alias("users"),
        F.avg(nan_to_null("score")).alias("mean_score"),
        F.min("model").alias("model"),
    )
    total = F.sum("users").over(Window.partitionBy("period", "attribute"))
    return agg.select(
        "period", "attribute", "label", F.col("users").cast("bigint"),
        F.try_divide(F.col("users").cast("double"), total.cast("double")).alias("share"),
        "mean_score", "model",
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate score deciles per month, attribute and predicted label.

    ``percentile_approx`` keeps a bounded sketch per group that merges
    map-side; with ``accuracy`` 10,000 the rank error is at most n/10,000."""
    latest = sc.usable(latest_all_periods(spark, data_dir))
    agg = latest.groupBy("period", "attribute", "label").agg(
        F.percentile_approx("score", list(DECILES), accuracy).alias("qs"),
        F.count("*").alias("n"),
    )
    qs = F.array(*[F.lit(q) for q in DECILES])
    return agg.select(
        "period", "attribute", "label",
        F.posexplode(qs).alias("i", "q"), "qs", "n",
    ).select("period", "attribute", "label", "q", F.col("qs")[F.col("i")].alias("score_q"), F.col("n").cast("bigint"))


def score_calibration(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Isotonic (monotone least-squares) map from score to panel-observed
    correctness, per attribute.

    Users are first aggregated per distinct score (rounded to six decimals, so
    at most a million points per attribute whatever the user count); Spark
    ML's isotonic regression then fits the weighted points.
    """
    from pyspark.ml.regression import IsotonicRegression

    preds = predictions(spark, data_dir, period)
    truth = panel_truth(spark, data_dir).select("uid", "true_gender", "true_bracket")
    j = preds.join(truth, "uid").withColumn(
        "true_class",
        F.when(F.col("attribute") == "gender", F.col("true_gender")).when(
            F.col("attribute") == "age", F.col("true_bracket")
        ),
    ).where(F.col("true_class").isNotNull())
    points = j.groupBy("attribute", round6("score").alias("score")).agg(
        F.count("*").alias("users"),
        F.avg(F.when(F.col("true_class") == F.col("label"), 1.0).otherwise(0.0)).alias("rate"),
    ).withColumn("w", F.col("users").cast("double"))
    points = materialize(points)  # both fits and their results read them
    fits = []
    for attribute in ("gender", "age"):
        pts = points.where(F.col("attribute") == attribute)
        model = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="w", isotonic=True).fit(pts)
        fits.append(model.transform(pts).select(
            "attribute", "score", F.col("users").cast("bigint"), F.col("prediction").alias("calibrated")
        ))
    return fits[0].unionByName(fits[1])
