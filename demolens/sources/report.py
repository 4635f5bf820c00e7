"""The validator's report: one row per segment with its matched count and its
gender and age mix.

A good report line has 17 tab-separated fields::

    app_id  filename  cnt  f  m  f18 f25 f35 f45 f55 f65  m18 m25 m35 m45 m55 m65

``fB`` are age shares among the segment's women and ``mB`` among its men.
Parsing is forgiving the way the validator's files need: lines with another
number of fields, header lines and lines without a segment name are skipped; a
count that is not all digits (``NA``, ``1,204``, ``-``, empty) becomes null, as
does a share that is not a finite decimal number, and an ``app_id`` that is
empty or ``nan``.  White space around a number does not matter.  A segment
listed twice in one file keeps the line with the larger count, then the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demolens.functions.brackets import BRACKETS
from demolens.functions.dates import report_period
from demolens.sources import tables

SHARE_COLUMNS: tuple[str, ...] = ("f", "m") + tuple(f"f{b}" for b in BRACKETS) + tuple(
    f"m{b}" for b in BRACKETS
)
STAT_COLUMNS: tuple[str, ...] = ("app_id", "filename", "cnt") + SHARE_COLUMNS

SEGMENT_STATS_SCHEMA = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in SHARE_COLUMNS]
)


_DECIMAL = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _bare(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+", "")


def line_count(text: Column) -> Column:
    """A line's count of matched users; null unless it is a plain whole number."""
    return F.when(text.rlike(r"^\s*[0-9]+\s*$"), _bare(text).try_cast("bigint"))


def line_share(text: Column) -> Column:
    """A share on a line; null unless it is a finite decimal number."""
    value = F.when(text.rlike(_DECIMAL), _bare(text).try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def parse_report_lines(lines: DataFrame) -> DataFrame:
    """Turn raw report lines (``file_name, line_no, line``) into typed segment
    rows, one per (file_name, filename).  The result keeps ``file_name`` and the
    report's ``period``."""
    parts = F.split(F.col("line"), "\t", -1)
    raw = lines.select("file_name", "line_no", parts.alias("p")).where(F.size("p") == 17)
    p = F.col("p")
    app = p[0]
    typed = raw.select(
        "file_name",
        "line_no",
        F.when(~F.lower(app).isin("nan", ""), app).alias("app_id"),
        p[1].alias("filename"),
        line_count(p[2]).alias("cnt"),
        *[line_share(p[i + 3]).alias(c) for i, c in enumerate(SHARE_COLUMNS)],
    ).where(~F.col("filename").isin("filename", ""))
    return dedup_segments(typed).withColumn("period", report_period("file_name"))


def dedup_segments(stats: DataFrame, keys=("file_name", "filename")) -> DataFrame:
    """Keep one row per segment: the largest count, then the earliest line.  Reports grow with the number of apps, not users,
    so ranking each segment's copies with a window is cheap; Spark plans the
    rank-1 filter as a window group limit."""
    w = Window.partitionBy(*keys).orderBy(F.col("cnt").desc_nulls_last(), "line_no")
    out = stats.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")
    return out.drop("line_no")


def report_rows(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Segment rows of one report file, or of every report when ``file_name`` is None."""
    return parse_report_lines(tables.validator_lines(spark, data_dir, file_name))


def read_segment_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read report files kept as headerless tab-separated text (one segment per
    line) into the same typed rows as ``parse_report_lines``.  ``file_name`` is
    the base name of the file each line came from."""
    text = spark.read.text(path)
    lines = text.select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    return parse_report_lines(lines)
