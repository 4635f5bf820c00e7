"""App coverage and the accuracy of app declarations.

These jobs answer "how many users can we label in each bracket if we trust
only apps above a given validated accuracy?" and describe how app accuracy is
spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, age_share
from demolens.functions.dates import period_of_report_file
from demolens.operators import observations as obs
from demolens.operators import reach
from demolens.operators.curves import COVERAGE_LEVELS, cumulative_by_level
from demolens.operators.joins import bounded_broadcast
from demolens.operators.lineage import materialize
from demolens.operators.ratings import app_segments
from demolens.operators.stats import box_stats, weighted_histogram
from demolens.plans.common import DEFAULT_REPORT, report
from demolens.session import new_output_dir
from demolens.sources import tables


def bundle_coverage_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct users per month, app and declared bracket (ages 18 to 99), also
    written as one headerless CSV per month to ``out_dir`` (by default a new
    folder under the session's warehouse)."""
    good = obs.good_rows(tables.app_observations(spark, data_dir), with_bracket=True)
    counts = materialize(reach.bundle_coverage(good))
    write_coverage_files(counts, out_dir or f"{new_output_dir(spark, data_dir)}/coverage_files")
    return counts


def write_coverage_files(coverage: DataFrame, out_dir: str) -> None:
    """Write one headerless CSV of ``bundle, bracket, coverage`` per period
    under ``out_dir/period=YYYY-MM-DD/``.  Each period is one file, written by
    one task: a period holds one row per app and bracket, which grows with the
    number of apps, not users."""
    (
        coverage.select("period", "bundle", "bracket", "coverage")
        .repartition("period")
        .sortWithinPartitions("bundle", "bracket")
        .write.mode("overwrite")
        .partitionBy("period")
        .option("header", "false")
        .csv(out_dir)
    )


def read_coverage_files(spark: SparkSession, path: str) -> DataFrame:
    """Read coverage files written by ``write_coverage_files`` (or any headerless
    ``bundle, bracket, coverage`` CSV), keeping the bracket as text."""
    return spark.read.csv(path, schema="bundle string, bracket string, coverage long", header=False)


def app_accuracy(report_rows: DataFrame) -> DataFrame:
    """App segments with ``accuracy = f*fB + m*mB`` for the bracket they claim."""
    segs = app_segments(report_rows)
    acc = F.lit(None).cast("double")
    for b in BRACKETS:
        acc = F.when(F.col("bracket") == b, age_share(b)).otherwise(acc)
    return segs.select("filename", "bundle", "bracket", "cnt", acc.alias("accuracy"))


def accuracy_with_coverage(spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT) -> DataFrame:
    """App segments of a report paired with their coverage in the report's month;
    pairs on one side only drop out."""
    segs = app_accuracy(report(spark, data_dir, report_file))
    period = period_of_report_file(report_file)
    good = obs.good_rows(tables.app_observations(spark, data_dir, period=period), with_bracket=True)
    cov = reach.bundle_coverage(good).select("bundle", "bracket", "coverage")
    return segs.join(cov, ["bundle", "bracket"])


def bundle_accuracy_coverage_curve(
    spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT, levels=COVERAGE_LEVELS
) -> DataFrame:
    """Per bracket and accuracy level: users covered by apps whose accuracy for
    that bracket is strictly above the level.  A user covered by two passing
    apps counts twice, as coverage is summed per app."""
    pairs = accuracy_with_coverage(spark, data_dir, report_file)
    curve = cumulative_by_level(
        pairs,
        ["bracket"],
        "accuracy",
        levels,
        {"coverage": F.sum("coverage")},
        key_values={"bracket": BRACKETS},
    )
    return curve.select("bracket", "level_pct", "coverage")


def bracket_mix_by_level(
    spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT, levels=COVERAGE_LEVELS
) -> DataFrame:
    """At each accuracy level, how covered users split across brackets."""
    curve = bundle_accuracy_coverage_curve(spark, data_dir, report_file, levels)
    total = F.sum("coverage").over(Window.partitionBy("level_pct"))
    return curve.select(
        "level_pct",
        "bracket",
        "coverage",
        F.try_divide(F.col("coverage").cast("double"), total.cast("double")).alias("share"),
    )


def weighted_accuracy_histogram(
    spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT, bins: int = 10
) -> DataFrame:
    """Histogram of app accuracy per bracket over ten equal bins of the
    bracket's own range, weighted by validator-matched users."""
    pairs = accuracy_with_coverage(spark, data_dir, report_file).where(F.col("accuracy").isNotNull())
    return weighted_histogram(pairs, "bracket", "accuracy", "cnt", bins)


def accuracy_box_stats(spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT) -> DataFrame:
    """Quartiles, whiskers and outlier count of app accuracy per bracket, over
    every app segment of the report (unweighted)."""
    segs = app_accuracy(report(spark, data_dir, report_file)).where(F.col("accuracy").isNotNull())
    return box_stats(segs, "bracket", "accuracy")


def matched_by_bracket(spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT) -> DataFrame:
    """Validator-matched users per bracket, summed over app segments (0 when none)."""
    rows = report(spark, data_dir, report_file).where(F.col("filename").startswith("bndle_"))
    sums = rows.select(
        *[
            F.sum(F.when(F.col("filename").endswith(f"_{b}"), F.col("cnt"))).alias(b)
            for b in BRACKETS
        ]
    )
    stack = ", ".join(f"'{b}', `{b}`" for b in BRACKETS)
    return sums.selectExpr(f"stack({len(BRACKETS)}, {stack}) as (bracket, matched)").select(
        "bracket", F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched")
    )


def top_bundles_by_reach(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` apps with most distinct users per month and declared bracket;
    ties by bundle text.  A top-k report, so the limit is the feature."""
    cov = reach.bundle_coverage(obs.good_rows(tables.app_observations(spark, data_dir), with_bracket=True))
    w = Window.partitionBy("period", "bracket").orderBy(F.col("coverage").desc(), F.col("bundle").asc())
    ranked = cov.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("period", "bracket", F.col("rank").cast("int"), "bundle", "coverage")


def approx_bundle_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per month, app and bracket, for dashboards."""
    good = obs.good_rows(tables.app_observations(spark, data_dir), with_bracket=True)
    return reach.approx_bundle_coverage(good)


def approx_user_reach_by_bracket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per month and declared bracket across apps."""
    good = obs.good_rows(tables.app_observations(spark, data_dir), with_bracket=True)
    return reach.approx_users_by_bracket(good)


def incremental_app_reach(spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT) -> DataFrame:
    """Per bracket, apps from the most accurate down: the users each covers, how
    many of them no better app covers, and the users covered so far.

    A user's best app is found among their own apps only, so the most popular
    app is spread over all tasks by user."""
    order = Window.partitionBy("bracket").orderBy(F.desc("accuracy"), "bundle")
    segs = app_accuracy(report(spark, data_dir, report_file)).where("accuracy is not null")
    segs = segs.select("bundle", "bracket", F.round("accuracy", 6).alias("accuracy"))
    segs = segs.withColumn("place", F.row_number().over(order))
    good = obs.good_rows(
        tables.app_observations(spark, data_dir, period=period_of_report_file(report_file)), with_bracket=True
    )
    users = good.select("uid", "bundle", "bracket").distinct().join(bounded_broadcast(segs), ["bundle", "bracket"])
    best = F.min("place").over(Window.partitionBy("uid", "bracket"))
    apps = users.withColumn("is_new", F.col("place") == best).groupBy("bracket", "bundle", "accuracy").agg(
        F.count("*").alias("coverage"), F.count_if("is_new").alias("new_users")
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return apps.select(
        "bracket", "bundle", F.row_number().over(order).alias("rank"), "accuracy", "coverage", "new_users",
        F.sum("new_users").over(so_far).alias("reach"),
    )
