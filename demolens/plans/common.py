"""Defaults shared by the jobs and small builders of their inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.dates import as_period, period_bounds, report_file_for_period
from demolens.operators import observations as obs
from demolens.operators import scores as sc
from demolens.sources import report as rpt
from demolens.sources import tables

# The month the jobs describe unless told otherwise, and its report.
DEFAULT_PERIOD = "2025-12-01"
DEFAULT_REPORT = report_file_for_period(DEFAULT_PERIOD)


def report(spark: SparkSession, data_dir: str, file_name: str = DEFAULT_REPORT) -> DataFrame:
    """Typed, deduplicated segment rows of one report file."""
    return rpt.report_rows(spark, data_dir, file_name)


def report_of_period(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    return report(spark, data_dir, report_file_for_period(period))


def good_in_period(
    spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, with_bracket: bool = False
) -> DataFrame:
    """Good user-store rows seen in a month (copies kept)."""
    raw = tables.app_observations(spark, data_dir, period=period)
    return obs.good_rows(raw, with_bracket=with_bracket)


def good_until_end_of(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, with_bracket=False) -> DataFrame:
    """Good user-store rows seen up to the end of a month (copies kept)."""
    _, end = period_bounds(period)
    raw = tables.app_observations(spark, data_dir, until=end)
    return obs.good_rows(raw, with_bracket=with_bracket)


def clean_until_end_of(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Good observations seen up to the end of a month, copies merged into the
    earliest load, so that a copy sent again later cannot win by its load time."""
    _, end = period_bounds(period)
    return obs.clean_observations(tables.app_observations(spark, data_dir, until=end))


def predictions(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Latest usable model prediction per (uid, attribute) of a month."""
    return sc.latest_predictions(tables.model_scores(spark, data_dir, period))


def panel_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel users with their true gender (f/m or null) and true bracket (age
    18 or more, 65 and over in '65'; null otherwise)."""
    from demolens.functions.brackets import bracket_of_age

    p = tables.panel_members(spark, data_dir)
    return p.select(
        "uid",
        F.when(F.col("gender").isin("f", "m"), F.col("gender")).alias("true_gender"),
        bracket_of_age("age", max_age=None).alias("true_bracket"),
        "country",
        "age",
    )


def period_date(period) -> dt.date:
    return as_period(period)
