"""User-store observations: validation, brackets, copies and periods.

A raw row is one sighting of a user declaring an age in an app.  A row is bad
when its bundle is null or empty or its age is null or outside 13..99; bad rows
go to quarantine with a reason.  Good rows get a bracket (null for 13..17) and a
period, the first day of the UTC month of ``seen_at``.  Rows equal in uid,
bundle, age, country and seen_at are one observation: copies re-delivered or
re-sent later merge into it, keeping the earliest ``loaded_at`` and its batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demolens.functions.brackets import bracket_of_age
from demolens.functions.dates import period_of

OBSERVATION_KEY = ("uid", "bundle", "age", "country", "seen_at")
MIN_AGE, MAX_AGE = 13, 99

CLEAN_COLUMNS = (
    "uid",
    "bundle",
    "age",
    "bracket",
    "country",
    "seen_at",
    "loaded_at",
    "batch_id",
    "period",
)


def rejection_reason() -> Column:
    """Why a raw row is rejected, or null for a good row (first reason wins)."""
    b, a = F.col("bundle"), F.col("age")
    return (
        F.when(b.isNull(), F.lit("null_bundle"))
        .when(b == "", F.lit("empty_bundle"))
        .when(a.isNull(), F.lit("null_age"))
        .when((a < MIN_AGE) | (a > MAX_AGE), F.lit("age_out_of_range"))
    )


def is_good() -> Column:
    b, a = F.col("bundle"), F.col("age")
    return b.isNotNull() & (b != "") & a.isNotNull() & a.between(MIN_AGE, MAX_AGE)


def good_rows(raw: DataFrame, with_bracket: bool = False) -> DataFrame:
    """Good raw rows with ``bracket`` and ``period`` added; copies are kept.

    Jobs that only need distinct sets (users per app, votes) read these and
    deduplicate on their own keys, which is cheaper than merging copies first.
    """
    out = raw.where(is_good()).withColumn("bracket", bracket_of_age("age")).withColumn(
        "period", period_of("seen_at")
    )
    if with_bracket:
        out = out.where(F.col("bracket").isNotNull())
    return out


def quarantine(raw: DataFrame) -> DataFrame:
    """Bad raw rows with the reason they were rejected."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def clean_observations(raw: DataFrame) -> DataFrame:
    """One row per distinct good observation, copies merged into the earliest load.

    The merge is a hash aggregate on the observation key, unless ``batch_id`` is
    used, which takes a sort; its partial (map-side) step collapses re-delivered
    copies before the shuffle.
    """
    first = F.min(F.struct("loaded_at", "batch_id")).alias("first")
    merged = raw.where(is_good()).groupBy(*OBSERVATION_KEY).agg(F.min("loaded_at").alias("loaded_at"), first)
    return merged.select(
        "uid",
        "bundle",
        "age",
        bracket_of_age("age").alias("bracket"),
        "country",
        "seen_at",
        "loaded_at",
        F.col("first.batch_id").alias("batch_id"),
        period_of("seen_at").alias("period"),
    )
