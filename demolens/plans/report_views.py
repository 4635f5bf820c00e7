"""Jobs over the validator's reports alone: marginals, name parsing, label
quality and model threshold curves.

Reports grow with the number of apps and segments, not users, so these jobs
are light; they still run as ordinary Spark plans so that a year of reports
for every app is no different from one month.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, age_share, own_class_share
from demolens.functions.dates import period_of_report_file, report_tag
from demolens.functions.names import FIELDS, segment_fields
from demolens.operators.ratings import bundle_ratings as rate_apps
from demolens.operators.stats import weighted_mean
from demolens.plans.common import DEFAULT_REPORT, panel_truth, report
from demolens.sources import report as rpt
from demolens.sources import tables
from demolens.sources.report import line_count, line_share

MARGINAL_COLUMNS = tuple(f"p{b}" for b in BRACKETS)


def with_marginals(rows: DataFrame) -> DataFrame:
    """Add ``p18..p65``: each bracket's share over both genders (not renormalised)."""
    return rows.select("*", *[age_share(b).alias(f"p{b}") for b in BRACKETS])


def read_segment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report's lines as typed rows, one per report and segment."""
    return rpt.report_rows(spark, data_dir).select("file_name", *rpt.STAT_COLUMNS)


def segment_age_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported segment's share in each age bracket, gender summed out."""
    rows = rpt.report_rows(spark, data_dir)
    return with_marginals(rows).select("file_name", "filename", "cnt", *MARGINAL_COLUMNS)


def segment_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marginals in long form: one share per (segment, true bracket)."""
    wide = segment_age_marginals(spark, data_dir)
    return wide.unpivot(
        ["file_name", "filename", "cnt"], list(MARGINAL_COLUMNS), "true_bracket", "share"
    ).select(
        "file_name",
        "filename",
        F.substring("true_bracket", 2, 2).alias("true_bracket"),
        "share",
        "cnt",
    )


def parse_names(df: DataFrame, col: str = "filename") -> DataFrame:
    """Add the family and typed key fields of each segment name."""
    fields = segment_fields(col)
    return df.select("*", fields["family"].alias("family"), *[fields[f].alias(f) for f in FIELDS])


def parse_segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family and typed key fields of every distinct segment name in the reports."""
    names = rpt.report_rows(spark, data_dir).select("filename").distinct()
    return parse_names(names).select("filename", "family", *FIELDS)


def largest_segments(
    spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT, k: int = 5
) -> DataFrame:
    """The ``k`` segments with the largest matched count in each name family
    (names of no family form their own group); ties by name."""
    rows = parse_names(report(spark, data_dir, report_file)).select("family", "filename", "cnt")
    w = Window.partitionBy("family").orderBy(F.col("cnt").desc_nulls_last(), F.col("filename").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("family", F.col("rank").cast("int"), "filename", "cnt")


def weighted_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report: coverage-weighted accuracy of its age profile segments
    (``profile_B_S``), the scorecard's overall figure."""
    rows = parse_names(rpt.report_rows(spark, data_dir)).where(
        (F.col("family") == "profile") & F.col("bracket").isNotNull()
    )
    acc = own_class_share("bracket")
    rows = rows.select("file_name", "cnt", acc.alias("accuracy"))
    has = F.col("accuracy").isNotNull()
    return rows.groupBy("file_name").agg(
        weighted_mean("accuracy", "cnt").alias("overall"),
        F.coalesce(F.sum(F.when(has, F.col("cnt"))), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(has).cast("bigint").alias("segments"),
    )


def _sum_or_null(term, window):
    """Sum over ``window`` that is null as soon as one term is null."""
    return F.when(F.count_if(term.isNull()).over(window) == 0, F.sum(term).over(window))


def training_label_quality(spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT) -> DataFrame:
    """Precision and recall of each training-sample bracket (``age_B_samp``)."""
    rows = with_marginals(report(spark, data_dir, report_file)).where(
        F.col("filename").rlike("^age_(18|25|35|45|55|65)_samp$")
    )
    rows = rows.withColumn("bracket", F.regexp_extract("filename", "^age_([0-9]{2})_samp$", 1))
    everything = Window.partitionBy()
    rows = rows.select(
        "*", *[_sum_or_null(F.col("cnt") * F.col(f"p{b}"), everything).alias(f"den{b}") for b in BRACKETS]
    )
    own = F.lit(None).cast("double")
    den = F.lit(None).cast("double")
    for b in BRACKETS:
        own = F.when(F.col("bracket") == b, F.col(f"p{b}")).otherwise(own)
        den = F.when(F.col("bracket") == b, F.col(f"den{b}")).otherwise(den)
    return rows.select(
        "bracket",
        "cnt",
        own.alias("precision"),
        F.try_divide(F.col("cnt") * own, den).alias("recall"),
    )


def _prior(rows: DataFrame, report_file: str, country: str = "us") -> DataFrame:
    name = f"age_demo_{report_tag(period_of_report_file(report_file))}_{country}"
    return rows.where(F.col("filename") == name).select(
        *[F.col(f"p{b}").alias(f"pi{b}") for b in BRACKETS]
    ).limit(1)


def age_threshold_curve(spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT) -> DataFrame:
    """Accuracy and prior-adjusted recall of each predicted-age segment
    (``age_B_D_T``) of the report's own date: recall = p_B*pi_B / sum_j p_j*pi_j with pi the population mix."""
    rows = with_marginals(report(spark, data_dir, report_file))
    tag = report_tag(period_of_report_file(report_file))
    preds = parse_names(rows).where(
        (F.col("family") == "age_pred") & (F.date_format("report_date", "yyMMdd") == tag)
    )
    prior = _prior(rows, report_file)
    joined = preds.join(F.broadcast(prior), how="left")
    acc = F.lit(None).cast("double")
    num = F.lit(None).cast("double")
    for b in BRACKETS:
        acc = F.when(F.col("bracket") == b, F.col(f"p{b}")).otherwise(acc)
        num = F.when(F.col("bracket") == b, F.col(f"p{b}") * F.col(f"pi{b}")).otherwise(num)
    dot = None
    for b in BRACKETS:
        term = F.col(f"p{b}") * F.col(f"pi{b}")
        dot = term if dot is None else dot + term
    return joined.select(
        "bracket",
        "threshold_pct",
        "cnt",
        acc.alias("accuracy"),
        F.try_divide(num, dot).alias("recall"),
    )


def curve_regressions(spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT) -> DataFrame:
    """Threshold steps where a higher model threshold lowers accuracy or recall
    of a bracket, comparing with the previous threshold whose value is known."""
    curve = age_threshold_curve(spark, data_dir, report_file)
    long = curve.unpivot(["bracket", "threshold_pct"], ["accuracy", "recall"], "metric", "value").where(
        F.col("value").isNotNull()
    )
    w = Window.partitionBy("bracket", "metric").orderBy("threshold_pct")
    steps = long.select(
        "bracket",
        "metric",
        "threshold_pct",
        F.lag("threshold_pct").over(w).alias("previous_pct"),
        F.lag("value").over(w).alias("previous"),
        F.col("value").alias("current"),
    )
    return steps.where(F.round("current", 6) < F.round("previous", 6)).select(
        "bracket",
        "metric",
        "threshold_pct",
        F.col("previous_pct").cast("int"),
        "previous",
        "current",
        (F.col("previous") - F.col("current")).alias("drop"),
    )


def bundle_ratings(spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT) -> DataFrame:
    """Credibility rating of every (app, bracket) in a report."""
    return rate_apps(report(spark, data_dir, report_file)).select("bundle", "bracket", "rating")


def population_age_mix(spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT) -> DataFrame:
    """Age mix of the population from the report's population segment and
    from US panel users of 18 or more, side by side."""
    rows = with_marginals(report(spark, data_dir, report_file))
    prior = _prior(rows, report_file)
    panel = panel_truth(spark, data_dir).where(
        (F.col("country") == "us") & F.col("true_bracket").isNotNull()
    )
    counts = panel.groupBy(F.col("true_bracket").alias("bracket")).agg(F.count("*").alias("panel_users"))
    brackets = spark.createDataFrame([(b,) for b in BRACKETS], "bracket string").coalesce(1)
    share = F.lit(None).cast("double")
    for b in BRACKETS:
        share = F.when(F.col("bracket") == b, F.col(f"pi{b}")).otherwise(share)
    total = F.sum("panel_users").over(Window.partitionBy())
    return (
        brackets.join(counts, "bracket", "left")
        .join(F.broadcast(prior), how="left")
        .select(
            "bracket",
            share.alias("report_share"),
            F.coalesce(F.col("panel_users"), F.lit(0)).cast("bigint").alias("panel_users"),
        )
        .withColumn("panel_share", F.try_divide(F.col("panel_users").cast("double"), total.cast("double")))
    )


def _field(parts, i: int):
    """Field ``i`` (0-based) of a split line; null past the end of a short line."""
    return F.get(parts, i)


def report_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report file: how its lines fared when read.  Counts blank lines,
    header lines, lines that the reader skips for another reason (cut short, too
    long or without a segment name), good lines, good lines whose count or one of
    whose shares the reader takes as missing, and segments listed more than once
    (``segments`` counts distinct names)."""
    lines = tables.validator_lines(spark, data_dir)
    parts = F.split(F.col("line"), "\t", -1)
    whole, name = F.size(parts) == 17, _field(parts, 1)
    blank = F.trim(F.col("line")) == ""
    header = whole & (name == "filename")
    good = whole & ~name.isin("filename", "")
    bad_cnt = good & line_count(_field(parts, 2)).isNull()
    bad_shares = good & reduce(or_, [line_share(_field(parts, i)).isNull() for i in range(3, 17)])
    per_file = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(header).alias("header"),
        F.count_if(~blank & ~header & ~good).alias("malformed"),
        F.count_if(good).alias("good"),
        F.count_if(bad_cnt).alias("bad_cnt"),
        F.count_if(bad_shares).alias("bad_shares"),
        F.count_distinct(F.when(good, name)).alias("segments"),
    )
    return per_file.select(
        "file_name",
        *[F.col(c).cast("bigint") for c in ("lines", "blank", "header", "malformed", "good", "bad_cnt", "bad_shares", "segments")],
        (F.col("good") - F.col("segments")).cast("bigint").alias("repeated"),
    )



def bundle_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and bracket, the change in credibility rating from one month's
    report to the next, to spot apps whose declarations turned unreliable.
    One row per (period, bundle, bracket) rated in that month and in the month
    before; pairs rated in only one of two consecutive months have no row."""
    ratings = rate_apps(rpt.report_rows(spark, data_dir)).select("period", "bundle", "bracket", "rating")
    w = Window.partitionBy("bundle", "bracket").orderBy("period")
    steps = ratings.select(
        "period", "bundle", "bracket", "rating",
        F.lag("period").over(w).alias("previous_period"),
        F.lag("rating").over(w).alias("previous_rating"),
    )
    return steps.where(F.col("previous_period") == F.add_months("period", -1)).select(
        "period", "bundle", "bracket", "previous_rating", "rating",
        (F.col("rating") - F.col("previous_rating")).alias("change"),
    )
