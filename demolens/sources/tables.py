"""Readers for the input tables.

Every table is one Parquet dataset under a data folder: ``<data_dir>/<name>.parquet``.
Readers select only the columns a job uses so that Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.dates import period_bounds

APP_OBSERVATIONS = "app_observations"
PANEL_MEMBERS = "panel_members"
MODEL_SCORES = "model_scores"
PUBLISHED_PROFILE = "published_profile"
VALIDATOR_LINES = "validator_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def app_observations(
    spark: SparkSession, data_dir: str, period: str | dt.date | None = None, until=None
) -> DataFrame:
    """Raw user-store rows; with ``period`` only rows seen in that UTC month,
    with ``until`` only rows seen before that instant.  Both bounds reach the
    Parquet scan as pushed filters."""
    df = read_table(spark, data_dir, APP_OBSERVATIONS)
    if period is not None:
        lo, hi = period_bounds(period)
        df = df.where((F.col("seen_at") >= F.lit(lo)) & (F.col("seen_at") < F.lit(hi)))
    if until is not None:
        df = df.where(F.col("seen_at") < F.lit(until))
    return df


def panel_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PANEL_MEMBERS)


def model_scores(spark: SparkSession, data_dir: str, period: str | dt.date | None = None) -> DataFrame:
    """Model output; with ``period`` only the rows describing that month."""
    df = read_table(spark, data_dir, MODEL_SCORES)
    if period is not None:
        lo, _ = period_bounds(period)
        df = df.where(F.col("period") == F.lit(lo.date()))
    return df


def published_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PUBLISHED_PROFILE)


def validator_lines(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """The validator's report files as text lines; optionally one file."""
    df = read_table(spark, data_dir, VALIDATOR_LINES)
    if file_name is not None:
        df = df.where(F.col("file_name") == F.lit(file_name))
    return df
