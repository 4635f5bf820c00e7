"""Row numbers and slices by position."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demolens.operators.ordinals import number_rows


def test_numbers_equal_a_sort_of_a_million_rows(spark):
    rows = spark.range(1_000_000).select((F.xxhash64("id") % 1000).alias("key"), "id")
    numbered = number_rows(rows, F.desc("key"), "id")
    assert numbered.count == 1_000_000
    plan = numbered.rows._jdf.queryExecution().toString()
    assert "Window" not in plan and "PythonUDF" not in plan
    numbered.rows.createOrReplaceTempView("numbered")
    wrong = spark.sql(
        """SELECT count(*) FROM (SELECT row_no, row_number() OVER (ORDER BY key DESC, id) AS expected FROM numbered)
           WHERE row_no != expected"""
    )
    assert wrong.first()[0] == 0
    assert numbered.rows.groupBy(F.spark_partition_id()).count().count() > 1


@pytest.mark.parametrize(
    ("start", "stop"), [(None, 3), (3, None), (None, -3), (-3, None), (2, 5), (8, 99), (99, None), (None, 0), (None, -99), (-99, 2)]
)
def test_slices_equal_those_of_a_list(spark, start, stop):
    letters = list("jihgfedcba")
    numbered = number_rows(spark.createDataFrame([(x, "clash") for x in letters], "letter string, row_no string"), "letter")
    got = numbered.slice(start, stop).orderBy("row_no").collect()
    assert [r.letter for r in got] == sorted(letters)[start:stop]
    assert all(r.row_no == ord(r.letter) - ord("a") + 1 for r in got)


def test_excluded_places_and_no_rows(spark):
    numbered = number_rows(spark.range(6), "id")
    assert [r.id for r in numbered.slice(exclude=[1, 4, 4, 70]).orderBy("row_no").collect()] == [1, 2, 4, 5]
    empty = number_rows(spark.range(0), "id")
    assert empty.count == 0 and empty.slice(stop=5).count() == 0
