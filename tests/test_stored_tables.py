"""Stored tables after reruns, coverage files, and ties between copies."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from demolens.plans import coverage, jobs, profile, report_views, vote
from demolens.sources.published import PublishedTable
from tests.helpers import one_hot, same_mix, ts, write_tables

NOVEMBER, DECEMBER = ts(2025, 11, 10), ts(2025, 12, 10)


def test_a_rerun_replaces_its_month_even_with_nothing(spark):
    out = tempfile.mkdtemp(prefix="run-")
    report = [same_mix("bndle_app.a_25", 100, one_hot("25", 0.9))]
    rows = [(1, "app.a", 27, "us", NOVEMBER, NOVEMBER, "b"), (2, "app.a", 27, "us", DECEMBER, DECEMBER, "b")]
    rows.append((3, "", 27, "us", DECEMBER, DECEMBER, "b"))
    full = write_tables(spark, app_observations=rows, validator_lines=report)
    assert jobs.ingest_observations(spark, full, out).count() == 2
    assert jobs.monthly_profile_refresh(spark, full, "2025-12-01", out).count() == 1
    empty = write_tables(spark, app_observations=rows[:1])
    assert jobs.monthly_profile_refresh(spark, empty, "2025-12-01", out).count() == 0
    months = lambda table: [str(r.period) for r in jobs.stored_table(spark, out, table).read().collect()]
    assert months(jobs.CLEAN) == ["2025-11-01"] and months(jobs.QUARANTINE) == months(jobs.RATINGS) == []


def test_a_stop_midway_leaves_the_old_months(spark):
    table = PublishedTable(spark, tempfile.mkdtemp(prefix="run-"), "uid long, period date")
    assert table.read().count() == table.read("2025-11-01").count() == 0
    months = spark.range(1, 4).select(F.col("id").alias("uid"), F.expr("add_months(date'2025-09-01', cast(id as int))").alias("period"))
    rows = lambda period=None: sorted((r.uid, str(r.period)) for r in table.read(period).collect())
    table.publish(months)
    before = [(1, "2025-10-01"), (2, "2025-11-01"), (3, "2025-12-01")]
    assert rows() == before and rows("2025-11-20") == before[1:2]
    broken = spark.range(50_000).select(F.when(F.col("id") == 49_999, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("uid"))
    for period in ("2025-11-01", None):
        with pytest.raises(Exception, match="stop"):
            table.publish(broken.withColumn("period", F.lit("2025-11-01").cast("date")), period)
        assert rows() == before
    reader = table.read("2025-11-01")
    table.publish(months.limit(1), "2025-11-15")
    table.publish(months.limit(0), "2025-12-01")
    assert rows() == [(1, "2025-10-01"), (1, "2025-11-01")] and rows("2025-12-01") == []
    assert [r.uid for r in reader.collect()] == [2]  # it began before the month changed
    table.publish(months.limit(0))
    assert rows() == []


def test_empty_inputs_give_no_rows(spark):
    folder = write_tables(spark)
    assert jobs.ingest_observations(spark, folder).count() == 0
    assert jobs.write_bundle_ratings(spark, folder).count() == 0
    assert jobs.monthly_profile_refresh(spark, folder).count() == 0


def test_one_coverage_file_without_header_per_month(spark):
    out = tempfile.mkdtemp(prefix="run-")
    rows = [(u, "app.a", 27, "us", seen, seen, "b") for u in (1, 2) for seen in (NOVEMBER, DECEMBER)]
    folder = write_tables(spark, app_observations=rows)
    assert coverage.bundle_coverage_export(spark, folder, out).count() == 2
    for month in ("2025-11-01", "2025-12-01"):
        (path,) = glob.glob(f"{out}/period={month}/*.csv")
        assert open(path).read() == "app.a,25,2\n"


def test_a_copy_sent_again_does_not_win_a_tie(spark):
    later = ts(2025, 12, 20)
    rows = [
        (1, "app.a", 27, "ca", DECEMBER, ts(2025, 12, 11), "b"),
        (1, "app.b", 41, "us", DECEMBER, ts(2025, 12, 12), "b"),
        (1, "app.a", 27, "ca", DECEMBER, later, "again"),
    ]
    folder = write_tables(spark, app_observations=rows)
    assert [r.bracket for r in vote.user_store_age_labels(spark, folder).collect()] == ["35"]
    clean = jobs.obs.clean_observations(spark.read.parquet(f"{folder}/app_observations.parquet"))
    assert [r.country for r in profile.user_countries(clean).collect()] == ["us"]


def test_age_curve_takes_only_the_report_date(spark):
    names = ["age_25_251231_70", "age_25_251130_70", "age_demo_251231_us"]
    folder = write_tables(spark, validator_lines=[same_mix(n, 10 + i, one_hot("25", 0.5)) for i, n in enumerate(names)])
    (row,) = report_views.age_threshold_curve(spark, folder).collect()
    assert row.cnt == 10
