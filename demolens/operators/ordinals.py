"""Row numbers and slices by position, for tables of any size.

A window without partitions would number all rows in one task.  Here the rows are dealt out by
ranges of their order, and each partition's count tells where the next one's numbers begin.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demolens.operators.lineage import materialize


@dataclass(frozen=True)
class NumberedRows:
    """Rows with their numbers in column ``name``, from 1 to ``count`` without gaps."""

    rows: DataFrame
    count: int
    name: str

    def slice(self, start: int | None = None, stop: int | None = None, exclude: Iterable[int] = ()) -> DataFrame:
        """The rows at places ``start`` to ``stop``, as Python slices a list, without the row numbers in ``exclude``.

        Places count from 0, negative ones from the end, and places past either end are fine:
        ``slice(stop=n)`` takes the first n rows, ``slice(n)`` skips them, ``slice(stop=-n)`` drops
        the last n.  Rows keep their numbers.
        """
        first, end, _ = slice(start, stop).indices(self.count)
        kept = self.rows.where(F.col(self.name).between(first + 1, end))
        exclude = sorted(set(exclude))
        return kept.where(~F.col(self.name).isin(exclude)) if exclude else kept


def number_rows(df: DataFrame, *order: str | Column, name: str = "row_no") -> NumberedRows:
    """Number the rows of ``df`` from 1 in the given order.

    The order should tell all rows apart, or the numbers of equal ones differ from run to run;
    equal ones also share a task.  The sorted rows are written to the checkpoint folder once, so
    that counting and numbering see the same partitions.  An existing column ``name`` is replaced.
    """
    spark = df.sparkSession
    placed = materialize(df.drop(name).repartitionByRange(*order).sortWithinPartitions(*order))
    in_part = F.spark_partition_id()
    counts = {r.part: r["count"] for r in placed.groupBy(in_part.alias("part")).count().collect()}
    parts = sorted(counts)
    before = [0, *accumulate(counts[part] for part in parts)]
    # Spark's increasing ids hold the partition above bit 33 and the row's place in it below.
    # So the difference to the row's number is the same for a whole partition: one small row each.
    shifts = [(part, start + 1 - (part << 33)) for part, start in zip(parts, before, strict=False)]
    shifts = spark.createDataFrame(shifts, "`_part` int, `_shift` long")
    marked = placed.select("*", F.monotonically_increasing_id().alias("_id"), in_part.alias("_part"))
    rows = marked.join(F.broadcast(shifts), "_part").withColumn(name, F.col("_id") + F.col("_shift"))
    return NumberedRows(rows.select(*(F.col(f"`{c}`") for c in placed.columns), name), before[-1], name)
