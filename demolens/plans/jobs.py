"""Jobs that store tables: ingestion, the monthly refresh and restatements.

Every stored table is partitioned by ``period``.  A run for one month replaces
exactly that month, also when it has no rows left; a run over all months
replaces the table.  Either happens at once, when all rows are written, so a run
that stops midway changes nothing.  Outputs go under ``out_dir``; without one,
each run has a new folder under the session's warehouse.  Jobs that share an
``out_dir`` must not run at the same time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.dates import (
    MICROS_PER_DAY,
    as_period,
    month_end_micros,
    period_bounds,
    period_of,
    report_file_for_period,
)
from demolens.operators import observations as obs
from demolens.operators import scores as sc
from demolens.operators import vote as vt
from demolens.operators.ratings import bundle_ratings as rate_apps
from demolens.plans.common import DEFAULT_PERIOD, predictions
from demolens.plans.profile import change_pairs, merge_labels, upsert_profile
from demolens.session import new_output_dir
from demolens.sources import report as rpt
from demolens.sources import tables
from demolens.sources.published import PublishedTable

CLEAN = "clean_observations"
QUARANTINE = "quarantine"
RATINGS = "bundle_ratings"
PROFILE = "profile"
PROFILE_TABLE = "profile_table"
AT_CLOSE = "at_close"

_RAW = "uid long, bundle string, age int, country string, seen_at timestamp, loaded_at timestamp, batch_id string"
SCHEMAS = {
    CLEAN: "uid long, bundle string, age int, bracket string, country string, seen_at timestamp, loaded_at timestamp, "
    "batch_id string, period date",
    QUARANTINE: f"{_RAW}, reason string, period date",
    RATINGS: "period date, bundle string, bracket string, rating double",
    PROFILE: "uid long, attribute string, label string, source string, period date",
}


def _out(spark: SparkSession, data_dir: str, out_dir: str | None) -> str:
    return (out_dir or new_output_dir(spark, data_dir)).rstrip("/")


def stored_table(spark: SparkSession, out: str, name: str) -> PublishedTable:
    """One of the tables that the jobs keep under ``out``."""
    return PublishedTable(spark, f"{out}/{name}", SCHEMAS[name])


def ingest(raw: DataFrame, out: str, period=None) -> None:
    """Write clean observations and quarantined rows of one month, or of all."""
    spark = raw.sparkSession
    stored_table(spark, out, CLEAN).publish(obs.clean_observations(raw), period)
    bad = obs.quarantine(raw).withColumn("period", period_of("seen_at"))
    stored_table(spark, out, QUARANTINE).publish(bad, period)


def ingest_observations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the user-store feed, quarantine bad rows with a reason, merge
    copies and store clean observations by month; returns the stored table."""
    out = _out(spark, data_dir, out_dir)
    ingest(tables.app_observations(spark, data_dir), out)
    return stored_table(spark, out, CLEAN).read()


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rows, copies, rejected rows by reason, minors, late rows and users."""
    raw = tables.app_observations(spark, data_dir).withColumn("period", period_of("seen_at"))
    a, b = F.col("age"), F.col("bundle")
    late = F.unix_micros("loaded_at") >= month_end_micros("period")
    # Copies are counted per observation, then observations per user, then users: no row is multiplied.
    seen = raw.groupBy("period", *obs.OBSERVATION_KEY).agg(F.count("*").alias("rows"), F.count_if(late).alias("late"))
    rows_if = lambda condition: F.sum(F.when(condition, F.col("rows")).otherwise(0))
    counts = {
        "rows": F.sum("rows"),
        "copies": F.sum(F.col("rows") - 1),
        "bad_bundle": rows_if(b.isNull() | (b == "")),
        "null_age": rows_if(a.isNull()),
        "bad_age": rows_if((a < obs.MIN_AGE) | (a > obs.MAX_AGE)),
        "under_18": rows_if(a.between(13, 17)),
        "late": F.sum("late"),
    }
    users = seen.groupBy("period", "uid").agg(*[count.alias(name) for name, count in counts.items()])
    return users.groupBy("period").agg(*[F.sum(name).alias(name) for name in counts], F.count("uid").alias("users"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean observations that reached the store after their month closed, by
    month and whole days late."""
    clean = obs.clean_observations(tables.app_observations(spark, data_dir))
    boundary = month_end_micros("period")
    late = clean.where(F.unix_micros("loaded_at") >= boundary).withColumn(
        "days_late", F.floor((F.unix_micros("loaded_at") - boundary) / MICROS_PER_DAY).cast("int")
    )
    return late.groupBy("period", "days_late").agg(
        F.count("*").cast("bigint").alias("rows"), F.count_distinct("uid").cast("bigint").alias("users")
    )


def all_report_ratings(spark: SparkSession, data_dir: str, periods=None) -> DataFrame:
    """Ratings of every report (or of the reports of ``periods``) tagged with
    the report's period."""
    rows = rpt.report_rows(spark, data_dir)
    if periods is not None:
        rows = rows.where(F.col("file_name").isin([report_file_for_period(p) for p in periods]))
    return rate_apps(rows).select("period", "bundle", "bracket", "rating")


def write_bundle_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None, periods=None) -> DataFrame:
    """Store app ratings partitioned by period; rerunning a period replaces only
    that period.  Returns the stored table."""
    out = _out(spark, data_dir, out_dir)
    for period in [None] if periods is None else periods:
        rated = all_report_ratings(spark, data_dir, None if period is None else [period])
        stored_table(spark, out, RATINGS).publish(rated, period)
    return stored_table(spark, out, RATINGS).read()


def refresh_period(
    spark: SparkSession,
    data_dir: str,
    out: str,
    period=DEFAULT_PERIOD,
    loaded_before: dt.datetime | None = None,
    vote_threshold: float = vt.DEFAULT_VOTE_THRESHOLD,
) -> DataFrame:
    """Rebuild one month: ingest its rows, store its ratings, vote, threshold
    predictions, merge and store the profile partition.  ``loaded_before``
    limits the feed to rows that had arrived by then (the month as it looked
    when it closed)."""
    p = as_period(period)
    raw = tables.app_observations(spark, data_dir, period=p)
    if loaded_before is not None:
        raw = raw.where(F.col("loaded_at") < F.lit(loaded_before))
    ingest(raw, out, p)
    stored_table(spark, out, RATINGS).publish(all_report_ratings(spark, data_dir, [p]), p)

    clean = stored_table(spark, out, CLEAN).read(p)
    ratings = stored_table(spark, out, RATINGS).read(p)
    scores = vt.user_bracket_scores(vt.declarations(clean), ratings)
    cs = vt.assign_bracket(scores, vote_threshold)
    kept = sc.threshold_predictions(predictions(spark, data_dir, p))
    profile = stored_table(spark, out, PROFILE)
    profile.publish(merge_labels(cs, kept), p)
    return profile.read(p)


def monthly_profile_refresh(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, out_dir: str | None = None) -> DataFrame:
    """The monthly entry point: ingest, store ratings, vote, threshold
    predictions, merge, and publish the month's profile partition."""
    return refresh_period(spark, data_dir, _out(spark, data_dir, out_dir), period)


def profile_upsert(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, out_dir: str | None = None) -> DataFrame:
    """Merge the month's profile into the published profile by (uid, attribute),
    recording what changed, and store the merged table (a rerun writes the same
    table)."""
    out = _out(spark, data_dir, out_dir)
    new = refresh_period(spark, data_dir, out, period)
    merged = upsert_profile(tables.published_profile(spark, data_dir), new)
    merged.write.mode("overwrite").parquet(f"{out}/{PROFILE_TABLE}")
    return spark.read.parquet(f"{out}/{PROFILE_TABLE}")


def restate_period(
    spark: SparkSession,
    data_dir: str,
    period="2025-11-01",
    out_dir: str | None = None,
    closed_after_days: int = 2,
) -> DataFrame:
    """Restate a closed month once late rows have arrived.

    The month is first built as it stood when it closed (rows loaded within
    ``closed_after_days`` of its end), then rebuilt from every row seen in it;
    only that month's stored partitions are replaced.  Returns, per attribute,
    how many users' labels the restatement added, changed, kept or dropped.
    """
    out = _out(spark, data_dir, out_dir)
    _, end = period_bounds(period)
    # The month as it closed has tables of its own; the live ones never hold it.
    as_closed, before = f"{out}/{AT_CLOSE}", end + dt.timedelta(days=closed_after_days)
    closed = refresh_period(spark, data_dir, as_closed, period, loaded_before=before)
    restated = refresh_period(spark, data_dir, out, period)
    pairs = change_pairs(closed, restated)
    change = (
        F.when(F.col("new_label").isNull(), F.lit("dropped"))
        .when(F.col("old_label").isNull(), F.lit("added"))
        .when((F.col("old_label") != F.col("new_label")) | (F.col("old_source") != F.col("new_source")), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return pairs.groupBy("attribute", change.alias("change")).agg(F.count("*").cast("bigint").alias("users"))
