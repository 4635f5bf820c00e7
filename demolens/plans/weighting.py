"""Weights that give the validator's panel the make-up of the population."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, GENDERS
from demolens.functions.dates import report_tag
from demolens.plans.common import DEFAULT_PERIOD, clean_until_end_of, panel_truth, report_of_period
from demolens.plans.profile import user_countries

TOLERANCE = 1e-11


def solvable(members: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> bool:
    """Whether factors above 0 exist that give ``members`` the shares ``rows`` and ``columns``.

    They do if any set of rows needs less than the columns where it has members offer, or just as
    much if no other row has members there. There are twelve rows at most, so all sets are tried."""
    for chosen in range(1, 2 ** len(rows) - 1):
        inside = np.array([chosen >> i & 1 == 1 for i in range(len(rows))])
        reached = members[inside].any(axis=0)
        room = columns[reached].sum() - rows[inside].sum()
        alone = not members[~inside][:, reached].any()
        if room < -1e-12 or (abs(room) <= 1e-12 and not alone) or (alone and room > 1e-12):
            return False
    return True


def rake(members: np.ndarray, rows: np.ndarray, columns: np.ndarray, steps: int = 1_000_000) -> np.ndarray | None:
    """The weight of a member of each cell of the table ``members`` (counts): a factor of its row times
    one of its column, with weighted shares ``rows`` and ``columns`` and a mean weight of 1.
    None if there are no such weights."""
    if not solvable(members, rows, columns):
        return None
    total, down = members.sum(), np.ones(len(columns))
    for _ in range(steps):
        across = rows * total / (members @ down)
        down = columns * total / (across @ members)
        if np.abs(across * (members @ down) / total - rows).max() < TOLERANCE:
            return np.outer(across, down)
    raise ArithmeticError(f"panel weights did not settle in {steps} steps")


def member_weights(members: DataFrame, mix: dict[tuple[str, str], float], countries: dict[str, float]) -> DataFrame:
    """A ``weight`` for every one of ``members`` (``uid, gender, bracket, country``) that meets the ``mix`` of
    gender and bracket and the mix of ``countries``; both are given as shares or counts.

    Members of a group with no share are left out. Only the count of each group is gathered: twelve
    groups by the countries there are."""
    spark = members.sparkSession
    none = spark.createDataFrame([], members.select("uid").schema.add("weight", "double"))
    counts = {
        ((r.gender, r.bracket), r.country): r["count"]
        for r in members.groupBy("gender", "bracket", "country").count().collect()
        if mix.get((r.gender, r.bracket), 0) > 0 and countries.get(r.country, 0) > 0
    }
    if not counts:
        return none
    groups, places = sorted({g for g, _ in counts}), sorted({c for _, c in counts})
    table = np.array([[counts.get((g, c), 0) for c in places] for g in groups], float)
    rows, columns = np.array([mix[g] for g in groups], float), np.array([countries[c] for c in places], float)
    weights = rake(table, rows / rows.sum(), columns / columns.sum())
    if weights is None:
        return none
    cells = [(*g, c, float(weights[i, j])) for i, g in enumerate(groups) for j, c in enumerate(places) if table[i, j]]
    cells = spark.createDataFrame(cells, "gender string, bracket string, country string, weight double")
    return members.join(F.broadcast(cells), ["gender", "bracket", "country"]).select("uid", "weight")


def weight_panel(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Panel members of known gender and age with the weight that makes the panel speak for all users.

    The weighted panel has the gender and age mix that the month's report gives for the population,
    and the countries of all users seen up to the end of the month. There are no rows if the report
    lacks that segment or one of its shares, or if no weights meet both mixes."""
    panel = panel_truth(spark, data_dir).select("uid", F.col("true_gender").alias("gender"), F.col("true_bracket").alias("bracket"), "country")
    known = panel.where("gender IS NOT NULL AND bracket IS NOT NULL")
    segment = report_of_period(spark, data_dir, period).where(F.col("filename") == f"age_demo_{report_tag(period)}_us").first()
    shares = [] if segment is None else [segment[c] for c in (*GENDERS, *(f"{g}{b}" for g in GENDERS for b in BRACKETS))]
    if not shares or None in shares:
        return member_weights(known, {}, {})
    mix = {(g, b): segment[g] * segment[f"{g}{b}"] for g in GENDERS for b in BRACKETS}
    users = user_countries(clean_until_end_of(spark, data_dir, period)).groupBy("country").count()
    return member_weights(known, mix, {r.country: r["count"] for r in users.collect()})
