"""The monthly demographic profile and its scorecards.

A user's age label comes from the app vote (source ``cs``) when the vote
labels them, else from a confident model prediction (``pred``); gender labels
come from the model.  Sources never overlap, so coverage by source adds up.
Scorecards weight the validator's accuracy of each profile segment
(``profile_<class>_<source>``) by the profile's coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, GENDERS, SOURCES, age_share, bracket_position
from demolens.functions.dates import as_period, report_file_for_period
from demolens.functions.numeric import safe_ratio
from demolens.operators import scores as sc
from demolens.operators.stats import weighted_mean
from demolens.plans.common import DEFAULT_PERIOD, clean_until_end_of, predictions, report
from demolens.plans.vote import assign_bracket
from demolens.sources import tables

PROFILE_COLUMNS = ("uid", "attribute", "label", "source")


def merge_labels(cs_age: DataFrame, kept_predictions: DataFrame) -> DataFrame:
    """One label per (uid, attribute): clean-supply age wins over the model's;
    gender comes from the model.

    A single full outer join on (uid, attribute) reads each input once; the
    vote and the predictions are both expensive, so neither is used twice."""
    cs = cs_age.select("uid", F.lit("age").alias("attribute"), F.col("bracket").alias("cs_label"))
    pred = kept_predictions.select("uid", "attribute", F.col("label").alias("pred_label"))
    both = cs.join(pred, ["uid", "attribute"], "full")
    has_cs = F.col("cs_label").isNotNull()
    return both.select(
        "uid",
        "attribute",
        F.when(has_cs, F.col("cs_label")).otherwise(F.col("pred_label")).alias("label"),
        F.when(has_cs, F.lit("cs")).otherwise(F.lit("pred")).alias("source"),
    )


def merge_profile(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, vote_threshold: float = 0.66, thresholds: dict | None = None) -> DataFrame:
    """The month's profile: one age and one gender label per user with its source."""
    cs = assign_bracket(spark, data_dir, period, vote_threshold)
    kept = sc.threshold_predictions(predictions(spark, data_dir, period), thresholds)
    return merge_labels(cs, kept)


def class_source_grid(spark: SparkSession) -> DataFrame:
    """Every (attribute, class, source) of the profile: 16 rows."""
    rows = [("gender", g, s) for g in GENDERS for s in SOURCES] + [("age", b, s) for b in BRACKETS for s in SOURCES]
    return spark.createDataFrame(rows, "attribute string, class string, source string").coalesce(1)


def source_counts(profile: DataFrame) -> DataFrame:
    """Profile users per (attribute, class, source), zero-filled over the full grid.

    A profile holds one row per (uid, attribute), so counting rows counts
    distinct users without a distinct aggregate's extra shuffle."""
    spark = profile.sparkSession
    counts = profile.groupBy("attribute", F.col("label").alias("class"), "source").agg(F.count("*").alias("n"))
    return class_source_grid(spark).join(counts, ["attribute", "class", "source"], "left").select(
        "attribute", "class", "source", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("coverage")
    )


def profile_source_counts(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Profile coverage per attribute, class and source: the scorecards' weights."""
    return source_counts(merge_profile(spark, data_dir, period))


def source_mix(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """How each bracket's coverage splits between clean supply and model."""
    counts = profile_source_counts(spark, data_dir, period).where(F.col("attribute") == "age")
    wide = counts.groupBy(F.col("class").alias("bracket")).pivot("source", list(SOURCES)).agg(F.sum("coverage"))
    total = F.sum(F.col("cs") + F.col("pred")).over(Window.partitionBy())
    return wide.select(
        "bracket",
        F.col("cs").cast("bigint"),
        F.col("pred").cast("bigint"),
        safe_ratio("cs", total).alias("cs_share"),
        safe_ratio("pred", total).alias("pred_share"),
        safe_ratio("cs", F.col("cs") + F.col("pred")).alias("ratio"),
        safe_ratio(F.col("cs") + F.col("pred"), total).alias("bratio"),
    )


def profile_matrix(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Twelve rows (bracket, source): profile coverage ``N`` and the validator's
    true-bracket shares ``p18..p65`` of segment ``profile_B_S`` (null if absent).

    The profile is aggregated once here; every scorecard derives from these
    twelve rows with windows and grouping sets, never by joining them with
    themselves, so the profile is computed a single time per query."""
    counts = profile_source_counts(spark, data_dir, period).where(F.col("attribute") == "age").select(
        F.col("class").alias("bracket"), "source", F.col("coverage").alias("N")
    )
    rows = report(spark, data_dir, report_file_for_period(period))
    segs = rows.where(F.col("filename").rlike("^profile_(18|25|35|45|55|65)_(cs|pred)$")).select(
        F.regexp_extract("filename", "^profile_([0-9]{2})_", 1).alias("bracket"),
        F.regexp_extract("filename", "_(cs|pred)$", 1).alias("source"),
        *[age_share(b).alias(f"p{b}") for b in BRACKETS],
    )
    return counts.join(segs, ["bracket", "source"], "left")


def _confusion(matrix: DataFrame, weight_by: str) -> DataFrame:
    """Long confusion rows ``(bracket, source, true_bracket, p, N, Nj, T, weight)``.

    ``Nj`` (the true bracket's coverage from the same source) and ``T`` (all
    coverage) come from windows over the 72 rows."""
    if weight_by not in ("true_bracket", "claimed_bracket"):
        raise ValueError("weight_by is 'true_bracket' or 'claimed_bracket'")
    long = matrix.unpivot(["bracket", "source", "N"], [f"p{b}" for b in BRACKETS], "true_bracket", "p").select(
        "bracket", "source", "N", F.substring("true_bracket", 2, 2).alias("true_bracket"), "p"
    )
    same = F.col("bracket") == F.col("true_bracket")
    nj = F.max(F.when(same, F.col("N"))).over(Window.partitionBy("source", "true_bracket"))
    total = F.sum(F.when(F.col("true_bracket") == BRACKETS[0], F.col("N"))).over(Window.partitionBy())
    long = long.withColumn("Nj", nj).withColumn("T", total)
    w = F.col("Nj") if weight_by == "true_bracket" else F.col("N")
    return long.withColumn("weight", F.try_divide(F.col("p") * w, F.col("T").cast("double")))


def weighted_confusion(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, weight_by: str = "true_bracket") -> DataFrame:
    """Coverage-weighted confusion of claimed against true bracket per source.

    ``weight_by='true_bracket'`` weights a cell by the true bracket's coverage;
    ``'claimed_bracket'`` by the claimed one's.  Diagonal cells agree."""
    return confusion_weights(profile_matrix(spark, data_dir, period), weight_by)


def confusion_weights(matrix: DataFrame, weight_by: str = "true_bracket") -> DataFrame:
    """``weighted_confusion`` over a matrix of (bracket, source, N, p18..p65) rows."""
    return _confusion(matrix, weight_by).select("bracket", "source", "true_bracket", "weight")


def profile_validation(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Blended accuracy per bracket across the two sources, weighted
    true-positive rate, overall accuracy and average TPR (which equal each other
    when nothing is missing)."""
    return validate_matrix(profile_matrix(spark, data_dir, period))


def validate_matrix(matrix: DataFrame) -> DataFrame:
    """``profile_validation`` over a matrix of (bracket, source, N, p18..p65) rows."""
    conf = _confusion(matrix, "true_bracket")
    conf = conf.withColumn("tc", F.sum("weight").over(Window.partitionBy("true_bracket")))
    diag = conf.where(F.col("bracket") == F.col("true_bracket"))
    cs, pred = F.col("source") == "cs", F.col("source") == "pred"
    per = diag.groupBy("bracket").agg(
        F.max(F.when(cs, F.col("N"))).alias("n_cs"),
        F.max(F.when(pred, F.col("N"))).alias("n_pred"),
        F.max(F.when(cs, F.col("p"))).alias("acc_cs"),
        F.max(F.when(pred, F.col("p"))).alias("acc_pred"),
        F.max(F.when(cs, F.col("weight"))).alias("w_cs"),
        F.max(F.when(pred, F.col("weight"))).alias("w_pred"),
        F.first("tc").alias("tc"),
        F.first("T").alias("T"),
    )
    n_cs, n_pred = F.col("n_cs"), F.col("n_pred")
    ratio = safe_ratio(n_cs, n_cs + n_pred)
    rows = per.select(
        "bracket",
        ratio.alias("ratio"),
        safe_ratio(n_cs + n_pred, "T").alias("bratio"),
        (F.col("acc_cs") * ratio + F.col("acc_pred") * (F.lit(1.0) - ratio)).alias("blended_accuracy"),
        "tc",
        F.try_divide(F.col("w_cs") + F.col("w_pred"), F.col("tc")).alias("tpr"),
    )
    everything = Window.partitionBy()
    return rows.select(
        "*",
        F.sum(F.col("bratio") * F.col("blended_accuracy")).over(everything).alias("overall_accuracy"),
        F.sum(F.col("tc") * F.col("tpr")).over(everything).alias("average_tpr"),
    )


def binary_age_accuracy(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, split: str = "35") -> DataFrame:
    """Accuracy per source once brackets collapse to younger (below ``split``)
    and older."""
    if split not in BRACKETS:
        raise ValueError(f"split must be one of {BRACKETS}")
    cut = BRACKETS.index(split)
    young, old = BRACKETS[:cut], BRACKETS[cut:]

    def side_sum(group):
        expr = None
        for b in group:
            expr = F.col(f"p{b}") if expr is None else expr + F.col(f"p{b}")
        return expr

    matrix = profile_matrix(spark, data_dir, period)
    hit = F.when(bracket_position("bracket") < cut, side_sum(young)).otherwise(side_sum(old))
    return matrix.groupBy("source").agg(
        weighted_mean(hit, "N").alias("accuracy"),
        F.sum("N").cast("bigint").alias("coverage"),
    )


def gender_balance(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Female and male profile coverage and their ratio, per source and overall
    (the row with a null source)."""
    # Gender labels of the profile come from the model alone, so the vote is not needed here.
    kept = sc.threshold_predictions(predictions(spark, data_dir, period)).where(F.col("attribute") == "gender")
    profile = kept.select("uid", "label", F.lit("pred").alias("source"))
    counts = source_counts(profile.withColumn("attribute", F.lit("gender"))).where(F.col("attribute") == "gender")
    out = counts.groupingSets([["source"], []], "source").agg(
        F.sum(F.when(F.col("class") == "f", F.col("coverage"))).alias("female"),
        F.sum(F.when(F.col("class") == "m", F.col("coverage"))).alias("male"),
    )
    return out.select(
        "source", F.col("female").cast("bigint"), F.col("male").cast("bigint"),
        safe_ratio("female", "male").alias("female_to_male"),
    )


def _with_total(rows: DataFrame, keys: list[str], shares: list[str]) -> DataFrame:
    """Rows plus a total row (keys null) whose accuracy is the coverage-weighted
    mean and whose coverage is the sum, in one grouping-sets aggregate."""
    detail = F.grouping_id() == 0
    return rows.groupingSets([keys, []], *keys).agg(
        F.when(detail, F.first("accuracy")).otherwise(weighted_mean("accuracy", "coverage")).alias("accuracy"),
        F.sum("coverage").cast("bigint").alias("coverage"),
        *[F.when(detail, F.first(c)).alias(c) for c in shares],
    )


def age_scorecard(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Twelve rows (bracket, source) of validated accuracy, coverage and the
    segment's age mix, plus a total row (bracket and source null) with the
    coverage-weighted accuracy."""
    matrix = profile_matrix(spark, data_dir, period)
    own = F.lit(None).cast("double")
    for b in BRACKETS:
        own = F.when(F.col("bracket") == b, F.col(f"p{b}")).otherwise(own)
    shares = [f"p{b}" for b in BRACKETS]
    rows = matrix.select("bracket", "source", own.alias("accuracy"), F.col("N").alias("coverage"), *shares)
    return _with_total(rows, ["bracket", "source"], shares).select(
        "bracket", "source", "accuracy", "coverage", *shares
    )


def gender_scorecard(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Four rows (gender, source) of validated accuracy and coverage, plus a
    total row with the coverage-weighted accuracy."""
    counts = profile_source_counts(spark, data_dir, period).where(F.col("attribute") == "gender").select(
        F.col("class").alias("gender"), "source", "coverage"
    )
    rows = report(spark, data_dir, report_file_for_period(period))
    segs = rows.where(F.col("filename").rlike("^profile_[fm]_(cs|pred)$")).select(
        F.regexp_extract("filename", "^profile_([fm])_", 1).alias("gender"),
        F.regexp_extract("filename", "_(cs|pred)$", 1).alias("source"),
        "f", "m",
    )
    j = counts.join(segs, ["gender", "source"], "left").select(
        "gender", "source",
        F.when(F.col("gender") == "f", F.col("f")).otherwise(F.col("m")).alias("accuracy"),
        "coverage",
    )
    return _with_total(j, ["gender", "source"], []).select("gender", "source", "accuracy", "coverage")


def compare_scorecards(spark: SparkSession, data_dir: str, old_period="2025-11-01", new_period=DEFAULT_PERIOD) -> DataFrame:
    """Change in validated accuracy and coverage of the age scorecard between
    two months (the total rows match each other)."""
    old = age_scorecard(spark, data_dir, old_period).select(
        "bracket", "source", F.col("accuracy").alias("acc_old"), F.col("coverage").alias("cov_old")
    )
    new = age_scorecard(spark, data_dir, new_period).select(
        F.col("bracket").alias("b2"), F.col("source").alias("s2"),
        F.col("accuracy").alias("acc_new"), F.col("coverage").alias("cov_new"),
    )
    cond = old["bracket"].eqNullSafe(new["b2"]) & old["source"].eqNullSafe(new["s2"])
    j = old.join(new, cond, "full")
    return j.select(
        F.coalesce("bracket", "b2").alias("bracket"),
        F.coalesce("source", "s2").alias("source"),
        "acc_old", "acc_new", "cov_old", "cov_new",
        (F.col("acc_new") - F.col("acc_old")).alias("acc_change"),
        (F.col("cov_new") - F.col("cov_old")).cast("bigint").alias("cov_change"),
    )


def compare_gender_scorecards(spark: SparkSession, data_dir: str, old_period="2025-11-01", new_period=DEFAULT_PERIOD) -> DataFrame:
    """Change in validated accuracy and coverage of the gender scorecard between
    two months (the total rows match each other)."""
    old = gender_scorecard(spark, data_dir, old_period).select(
        "gender", "source", F.col("accuracy").alias("acc_old"), F.col("coverage").alias("cov_old")
    )
    new = gender_scorecard(spark, data_dir, new_period).select(
        F.col("gender").alias("g2"), F.col("source").alias("s2"),
        F.col("accuracy").alias("acc_new"), F.col("coverage").alias("cov_new"),
    )
    cond = old["gender"].eqNullSafe(new["g2"]) & old["source"].eqNullSafe(new["s2"])
    return old.join(new, cond, "full").select(
        F.coalesce("gender", "g2").alias("gender"),
        F.coalesce("source", "s2").alias("source"),
        "acc_old", "acc_new", "cov_old", "cov_new",
        (F.col("acc_new") - F.col("acc_old")).alias("acc_change"),
        (F.col("cov_new") - F.col("cov_old")).cast("bigint").alias("cov_change"),
    )


def user_countries(good: DataFrame) -> DataFrame:
    """Each user's country: that of the observation with a country and the
    latest ``seen_at``, then latest ``loaded_at``, then smallest country text.
    ``min`` over a struct of negated times keeps the aggregate partial."""
    key = F.struct(
        (-F.unix_micros("seen_at")).alias("a"), (-F.unix_micros("loaded_at")).alias("b"), F.col("country")
    )
    return good.where(F.col("country").isNotNull()).groupBy("uid").agg(F.min(key).alias("k")).select(
        "uid", F.col("k.country").alias("country")
    )


def country_coverage(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Profile users per country, attribute, label and source."""
    profile = merge_profile(spark, data_dir, period)
    countries = user_countries(clean_until_end_of(spark, data_dir, period))
    return profile.join(countries, "uid", "left").groupBy("country", "attribute", "label", "source").agg(
        F.count("*").cast("bigint").alias("users")
    )


def change_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer match of two profiles on (uid, attribute)."""
    o = old.select("uid", "attribute", F.col("label").alias("old_label"), F.col("source").alias("old_source"), F.col("period").alias("old_period"))
    n = new.select("uid", "attribute", F.col("label").alias("new_label"), F.col("source").alias("new_source"), F.col("period").alias("new_period"))
    return o.join(n, ["uid", "attribute"], "full")


def profile_change_summary(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, new_profile: DataFrame | None = None) -> DataFrame:
    """How (uid, attribute) pairs moved between the published profile and the
    month's new profile."""
    old = tables.published_profile(spark, data_dir)
    if new_profile is None:
        new_profile = merge_profile(spark, data_dir, period).withColumn("period", F.lit(as_period(period)))
    return change_pairs(old, new_profile).groupBy(
        "attribute", "old_label", "old_source", "new_label", "new_source"
    ).agg(F.count("*").cast("bigint").alias("users"))


def upsert_profile(current: DataFrame, new: DataFrame) -> DataFrame:
    """Merge a month's profile into the profile table by (uid, attribute),
    recording the change: ``new``, ``changed``, ``same`` or ``kept`` (only in the
    table).  Applying the same month again yields the same labels."""
    pairs = change_pairs(current, new)
    has_new = F.col("new_label").isNotNull()
    change = (
        F.when(~has_new, F.lit("kept"))
        .when(F.col("old_label").isNull(), F.lit("new"))
        .when((F.col("old_label") != F.col("new_label")) | (F.col("old_source") != F.col("new_source")), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return pairs.select(
        "uid", "attribute",
        F.when(has_new, F.col("new_label")).otherwise(F.col("old_label")).alias("label"),
        F.when(has_new, F.col("new_source")).otherwise(F.col("old_source")).alias("source"),
        F.when(has_new, F.col("new_period")).otherwise(F.col("old_period")).alias("period"),
        change.alias("change"),
    )
