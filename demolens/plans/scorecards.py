"""Scorecards beyond the month's own: of supplied counts, and per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, age_share
from demolens.functions.dates import report_file_for_period
from demolens.functions.numeric import safe_ratio
from demolens.operators.stats import weighted_mean
from demolens.plans.common import DEFAULT_PERIOD, clean_until_end_of, panel_truth, report
from demolens.plans.profile import merge_profile, user_countries

COUNTS_SCHEMA = "attribute string, class string, source string, coverage bigint, accuracy double"
#: Coverage of an earlier month's profile, with the gender accuracies measured by hand.
EARLIER_COUNTS = (
    ("age", "18", "cs", 19856152, None), ("age", "18", "pred", 9232145, None),
    ("age", "25", "cs", 20990980, None), ("age", "25", "pred", 5987862, None),
    ("age", "35", "cs", 5225856, None), ("age", "35", "pred", 7761939, None),
    ("age", "45", "cs", 2635190, None), ("age", "45", "pred", 1434852, None),
    ("age", "55", "cs", 856716, None), ("age", "55", "pred", 776677, None),
    ("age", "65", "cs", 170142, None), ("age", "65", "pred", 743807, None),
    ("gender", "f", "cs", 46255469, 0.750), ("gender", "f", "pred", 38834086, 0.745),
    ("gender", "m", "cs", 40543329, 0.752), ("gender", "m", "pred", 23111589, 0.720),
)


def with_totals(rows: DataFrame, group: list[str], keys: list[str], counts: list[str]) -> DataFrame:
    """Rows plus one per ``group`` with null ``keys``: summed ``counts`` and the
    mean ``accuracy`` by coverage of the rows that have one."""
    detail = F.grouping_id() == 0
    return rows.groupingSets([group + keys, group], *group, *keys).agg(
        *[F.sum(c).alias(c) for c in counts],
        F.when(detail, F.first("accuracy")).otherwise(weighted_mean("accuracy", "coverage")).alias("accuracy"),
    )


def _own_share(name: Column) -> Column:
    out = F.when(name == "f", F.col("f")).when(name == "m", F.col("m"))
    for b in BRACKETS:
        out = out.when(name == b, age_share(b))
    return out


def scorecard_from_counts(
    spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, counts: DataFrame | None = None
) -> DataFrame:
    """Score coverage figures from outside against the month's report.

    ``counts`` has ``attribute``, ``class``, ``source``, ``coverage`` and perhaps
    ``accuracy``; by default those of an earlier month.  A row without an accuracy
    takes the report's for its profile segment.  One more row per attribute, with
    class and source null, holds the total."""
    if counts is None:
        counts = spark.createDataFrame(EARLIER_COUNTS, COUNTS_SCHEMA)
    elif "accuracy" not in counts.columns:
        counts = counts.withColumn("accuracy", F.lit(None).cast("double"))
    name = "^profile_(f|m|18|25|35|45|55|65)_(cs|pred)$"
    segs = report(spark, data_dir, report_file_for_period(period)).where(F.col("filename").rlike(name))
    segs = segs.withColumn("class", F.regexp_extract("filename", name, 1)).select(
        F.when(F.col("class").isin("f", "m"), "gender").otherwise("age").alias("attribute"),
        "class",
        F.regexp_extract("filename", name, 2).alias("source"),
        _own_share(F.col("class")).alias("reported"),
    )
    rows = counts.join(segs, ["attribute", "class", "source"], "left").withColumn(
        "accuracy", F.coalesce("accuracy", "reported")
    )
    return with_totals(rows, ["attribute"], ["class", "source"], ["coverage"])


def country_scorecard(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Profile coverage and panel accuracy per country, attribute, label and
    source, with a total (label and source null) per country and attribute.

    The panel stands in for the report, which has no figures per country.  The
    country is where the store last saw the user."""
    truth = panel_truth(spark, data_dir).where("true_gender is not null and true_bracket is not null")
    countries = user_countries(clean_until_end_of(spark, data_dir, period))
    users = (
        merge_profile(spark, data_dir, period)
        .join(countries, "uid", "left")
        .join(truth.select("uid", "true_gender", "true_bracket"), "uid", "left")
    )
    true_label = F.when(F.col("attribute") == "gender", F.col("true_gender")).otherwise(F.col("true_bracket"))
    rows = users.groupBy("country", "attribute", "label", "source").agg(
        F.count("*").alias("coverage"),
        F.count("true_gender").alias("matched"),
        F.count_if(true_label == F.col("label")).alias("correct"),
    )
    rows = rows.withColumn("accuracy", safe_ratio("correct", "matched"))
    return with_totals(rows, ["country", "attribute"], ["label", "source"], ["coverage", "matched"]).select(
        "country", "attribute", "label", "source", "coverage", "matched", "accuracy"
    )
