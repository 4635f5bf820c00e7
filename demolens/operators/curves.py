"""Threshold sweeps: how a measure accumulates above each level of a grid.

Instead of repeating every row once per level it passes (a theta join that
multiplies the data by the grid size), each row is tagged with the highest
level it passes, rows are aggregated per tag, and the small aggregate is summed
over all tags at or above each level.  The expensive part is one ordinary
aggregate; the sweep itself runs on at most groups x levels rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.numeric import above_level

# Level grids in percent used by the reports.
COVERAGE_LEVELS = tuple(range(70, 100, 5))  # app accuracy levels 70..95
MODEL_THRESHOLDS = tuple(range(65, 95, 5))  # model score thresholds 65..90
VOTE_THRESHOLDS = tuple(range(66, 84, 2))  # app-vote rating thresholds 66..82
PANEL_THRESHOLDS = tuple(range(50, 100, 5))  # panel check thresholds 50..95


def threshold_grid(spark: SparkSession, start: int, stop: int, step: int, name: str = "level_pct") -> DataFrame:
    """Integer levels ``start, start+step, ... <= stop`` in percent."""
    if not all(isinstance(v, int) for v in (start, stop, step)):
        raise TypeError("levels are whole percentages")
    return spark.range(start, stop + 1, step, numPartitions=1).select(F.col("id").cast("int").alias(name))


def levels_frame(spark: SparkSession, levels: Sequence[int], name: str = "level_pct") -> DataFrame:
    return spark.createDataFrame([(int(v),) for v in levels], f"{name} int").coalesce(1)


def highest_level_passed(value: str | Column, levels: Sequence[int]) -> Column:
    """The highest level (percent) that ``value`` is strictly above after
    rounding to six decimals; null when it passes none."""
    expr = None
    for lvl in sorted(levels, reverse=True):
        cond = above_level(value, lvl)
        expr = F.when(cond, F.lit(lvl)) if expr is None else expr.when(cond, F.lit(lvl))
    return expr


def cumulative_by_level(
    df: DataFrame,
    keys: Sequence[str],
    value: str | Column,
    levels: Sequence[int],
    measures: dict[str, Column],
    key_values: dict[str, Sequence] | None = None,
    level_name: str = "level_pct",
    tagged: bool = False,
) -> DataFrame:
    """Per key and level: each measure summed over rows whose ``value`` passes
    the level.  ``measures`` are aggregate expressions (count, sum) evaluated per
    (keys, highest level passed); they must be additive.  ``key_values`` lists
    every key combination to report (missing ones get 0), either as a dict of
    values per key (all combinations) or as a list of key tuples; by default
    the observed keys are used."""
    spark = df.sparkSession
    top = (F.col(value) if isinstance(value, str) else value) if tagged else highest_level_passed(value, levels)
    rows = df.withColumn("_top", top).where(F.col("_top").isNotNull())
    per_tag = rows.groupBy(*keys, "_top").agg(*[m.alias(n) for n, m in measures.items()])

    grid = levels_frame(spark, levels, level_name)
    if isinstance(key_values, dict):
        import itertools

        key_values = list(itertools.product(*[key_values[k] for k in keys]))
    if key_values is not None:
        schema = ", ".join(f"{k} {per_tag.schema[k].dataType.simpleString()}" for k in keys)
        kdf = spark.createDataFrame([tuple(r) for r in key_values], schema).coalesce(1)
        frame = kdf.crossJoin(grid)
    else:
        frame = per_tag.select(*keys).distinct().crossJoin(grid)
    cond = [frame[k].eqNullSafe(per_tag[k]) for k in keys] + [per_tag["_top"] >= frame[level_name]]
    joined = frame.join(per_tag, cond, "left")
    return joined.groupBy(*[frame[k] for k in keys], frame[level_name]).agg(
        *[F.coalesce(F.sum(per_tag[n]), F.lit(0)).cast("bigint").alias(n) for n in measures]
    )

