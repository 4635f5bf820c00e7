"""Delivery of a month's profile as numbered text files with a manifest."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.operators.ordinals import number_rows
from demolens.plans.common import DEFAULT_PERIOD, period_date
from demolens.plans.profile import PROFILE_COLUMNS, merge_profile
from demolens.session import new_output_dir

MANIFEST_SCHEMA = "file_no long, rows long, first_row_no long, last_row_no long"


def write_numbered_files(rows: DataFrame, folder: str, columns: Iterable[str]) -> None:
    """Write ``rows`` (with ``row_no`` and ``file_no``) to ``folder``, replacing what was delivered there.

    ``files/file_no=N`` holds one headerless tab-separated file of ``columns`` by rising row number,
    written by one task. ``manifest`` holds one file with a line for each of them: its number, its
    rows, and the first and last row number. The manifest is empty until all files are there."""
    spark = rows.sparkSession

    def write_manifest(lines: DataFrame) -> None:
        # One line per file, so one task can write them all.
        ordered = lines.repartition(1).sortWithinPartitions("file_no")
        ordered.write.mode("overwrite").option("sep", "\t").csv(f"{folder}/manifest")

    write_manifest(spark.createDataFrame([], MANIFEST_SCHEMA))
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    dealt = rows.repartitionByRange("file_no").sortWithinPartitions("file_no", "row_no")
    # "static" also removes files that this delivery does not have.
    files = dealt.select("file_no", line.alias("line")).write.mode("overwrite").option("partitionOverwriteMode", "static")
    files.partitionBy("file_no").text(f"{folder}/files")
    write_manifest(
        rows.groupBy("file_no").agg(
            F.count("*").alias("rows"), F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last_row_no")
        )
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.csv(f"{folder}/manifest", schema=MANIFEST_SCHEMA, sep="\t")


def deliver_profile_files(
    spark: SparkSession,
    data_dir: str,
    period=DEFAULT_PERIOD,
    rows_per_file: int = 10_000,
    out_dir: str | None = None,
    start: int | None = None,
    stop: int | None = None,
    exclude: Iterable[int] = (),
) -> DataFrame:
    """Deliver the month's profile, ordered by user and attribute, and return the delivered rows with their numbers.

    Row numbers start from 1, and each file holds the next ``rows_per_file`` of them.  ``start``
    and ``stop`` deliver only a part, as Python slices a list, and ``exclude`` leaves out row
    numbers; rows keep their numbers and files.  Files go to ``out_dir/period=<month>``."""
    if rows_per_file < 1:
        raise ValueError("a file has a row at least")
    numbered = number_rows(merge_profile(spark, data_dir, period), "uid", "attribute")
    file_no = F.floor((F.col("row_no") - 1) / rows_per_file) + 1
    rows = numbered.slice(start, stop, exclude).select("row_no", file_no.alias("file_no"), *PROFILE_COLUMNS)
    write_numbered_files(rows, f"{out_dir or new_output_dir(spark, data_dir)}/period={period_date(period)}", PROFILE_COLUMNS)
    return rows
