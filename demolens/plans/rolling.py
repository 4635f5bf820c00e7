"""Daily, weekly and four-weekly users of every app, kept up to date from newly loaded rows.

Two tables are stored by month: a sketch of each app's users per day, and the figures. Sketches are
exact while small, and they merge: new rows are added to the sketches of their own days only, and a
week's users come from seven sketches. So old observations are never read again, and rows that are
loaded twice change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demolens.functions.dates import utc_day
from demolens.operators.lineage import materialize
from demolens.operators.observations import good_rows
from demolens.session import new_output_dir
from demolens.sources import tables
from demolens.sources.published import PublishedTable

WEEK, MONTH = 7, 28  # days that the figures look back, their own included
FIGURES = {"day_users": 1, "week_users": WEEK, "month_users": MONTH}


def _sketches(spark: SparkSession, out: str) -> PublishedTable:
    return PublishedTable(spark, f"{out}/app_day_sketches", "bundle string, day date, users binary, period date")


def _figures(spark: SparkSession, out: str) -> PublishedTable:
    columns = ", ".join(f"{name} long" for name in FIGURES)
    return PublishedTable(spark, f"{out}/app_reach", f"bundle string, day date, {columns}, period date")


def rolling_figures(sketches: DataFrame, last_day: dt.date) -> DataFrame:
    """Per app and day, its users on that day and in the 7 and 28 days that end with it, from one
    sketch (``users``) per ``bundle`` and ``day``; for days up to ``last_day`` with users among the 28.

    A window holds the days of one app, however many users it has."""
    days = Window.partitionBy("bundle").orderBy("day")
    # A day also stands for those after it without users, up to the next one or until it is out of sight.
    until = F.least(F.date_sub(F.lead("day").over(days), 1), F.date_add("day", MONTH - 1), F.lit(last_day))
    filled = sketches.where(F.col("day") <= F.lit(last_day)).withColumn("until", until)
    filled = filled.select("bundle", F.explode(F.sequence("day", "until")).alias("at"), "day", "users")
    filled = filled.select("bundle", F.col("at").alias("day"), F.when(F.col("at") == F.col("day"), F.col("users")).alias("users"))
    by_day = Window.partitionBy("bundle").orderBy(F.unix_date("day"))

    def users(length: int) -> F.Column:
        merged = F.theta_union_agg("users").over(by_day.rangeBetween(1 - length, 0))
        return F.coalesce(F.theta_sketch_estimate(merged), F.lit(0))

    return filled.select("bundle", "day", *[users(length).alias(name) for name, length in FIGURES.items()])


def _month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_to_reach(raw: DataFrame, out: str) -> None:
    """Bring the stored sketches and figures up to date with newly loaded rows of the user store."""
    spark = raw.sparkSession
    sketches, figures = _sketches(spark, out), _figures(spark, out)
    good = good_rows(raw).withColumn("day", utc_day("seen_at"))
    new = materialize(good.groupBy("bundle", "day", "period").agg(F.theta_sketch_agg("uid").alias("users")))
    # One row per month.
    changed = new.groupBy("period").agg(F.min("day").alias("first"), F.max("day").alias("last")).orderBy("period").collect()
    if not changed:
        return
    known = sketches.read().agg(F.max("day")).first()[0]
    for month in changed:
        both = sketches.read(month.period).unionByName(new.where(F.col("period") == F.lit(month.period)))
        sketches.publish(both.groupBy("bundle", "day").agg(F.theta_union_agg("users").alias("users")), month.period)
    last_day = max(changed[-1].last, known or changed[-1].last)
    # Days whose figures may have changed: those that look back on a changed day, and new ones.
    spans = [(month.first, min(last_day, month.last + dt.timedelta(MONTH - 1))) for month in changed]
    if known and known < last_day:
        spans.append((known + dt.timedelta(1), last_day))
    months = {_month(first + dt.timedelta(i)) for first, last in spans for i in range((last - first).days + 1)}
    for month in sorted(months):
        end = _month(month + dt.timedelta(31))
        seen = sketches.read().where(F.col("period").between(F.lit(_month(month - dt.timedelta(1))), F.lit(month)))
        seen = seen.where(F.col("day") > F.lit(month - dt.timedelta(MONTH)))
        own = rolling_figures(seen, min(last_day, end - dt.timedelta(1)))
        figures.publish(own.where(F.col("day") >= F.lit(month)), month)


def rolling_app_reach(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Approximate users of every app on each day, and in the 7 and 28 days that end with it.

    Adds the rows of the user store in ``data_dir`` to what ``out_dir`` holds, and returns all
    figures.  Figures up to 4,096 users are exact."""
    out = out_dir or new_output_dir(spark, data_dir)
    add_to_reach(tables.app_observations(spark, data_dir), out)
    return _figures(spark, out).read().drop("period")
