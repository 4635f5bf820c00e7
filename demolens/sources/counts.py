"""Exported count files: one number per line, without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_count_series(spark: SparkSession, path: str) -> DataFrame:
    """The counts of a file as ``position`` (from 1) and ``count``.

    The position is that among lines with text; blank lines and a missing last line end change
    nothing.  Counts may be written as decimals, such as ``7000000.0``; any other text is an error.
    A file is read whole, by one task: it holds a line for each step of a curve."""
    lines = F.filter(F.split("value", r"\r\n|\r|\n"), lambda line: line.rlike(r"\S"))
    counts = spark.read.text(path, wholetext=True).select(F.posexplode(lines).alias("place", "line"))
    number = F.regexp_replace("line", r"^\s+|\s+$", "").try_cast("decimal(38, 6)")
    whole = F.when(number == F.floor(number), number.cast("long"))
    wrong = F.raise_error(F.concat(F.lit("not a count: "), "line")).cast("long")
    return counts.select((F.col("place") + 1).alias("position"), F.coalesce(whole, wrong).alias("count"))
