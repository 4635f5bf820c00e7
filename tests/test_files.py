"""Round trips through files: report text files and coverage CSVs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from demolens.plans import coverage
from demolens.sources.report import parse_report_lines, read_segment_stats
from tests.helpers import lines_table, one_hot, report_line, same_mix


def test_report_text_files_read_like_report_lines(spark):
    rows = [
        same_mix("bndle_app.a_25", 120, one_hot("25", 0.8)),
        same_mix("bndle_app.a_25", 100, one_hot("25", 0.8)),
        same_mix("age_18_samp", "NA", one_hot("18", 0.6)),
        ("acc_check_251231.tsv", ""),
        ("acc_check_251231.tsv", report_line("label_66_18", 5, 0.5, one_hot("18"), one_hot("18")).rsplit("\t", 2)[0]),
        same_mix("profile_18_cs", 9, one_hot("18", 0.7), file_name="acc_check_251130.tsv"),
    ]
    folder = tempfile.mkdtemp(prefix="run-")
    for name in {f for f, _ in rows}:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(line for f, line in rows if f == name) + "\n")
    from_files = read_segment_stats(spark, folder)
    lines = spark.createDataFrame(lines_table(rows), "file_name string, line_no bigint, line string")
    from_table = parse_report_lines(lines)
    key = ["file_name", "filename"]
    assert sorted(map(tuple, from_files.orderBy(key).collect())) == sorted(map(tuple, from_table.orderBy(key).collect()))
    assert from_files.count() == 3


def test_coverage_files_round_trip(spark):
    cov = spark.createDataFrame(
        [("2025-11-01", "app.a", "18", 3), ("2025-12-01", "app.a", "18", 5), ("2025-12-01", "app_b.x", "65", 1)],
        "period string, bundle string, bracket string, coverage long",
    ).withColumn("period", F.to_date("period"))
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "coverage")
    coverage.write_coverage_files(cov, out)
    months = sorted(d for d in os.listdir(out) if d.startswith("period="))
    assert months == ["period=2025-11-01", "period=2025-12-01"]
    for m in months:
        files = [f for f in os.listdir(os.path.join(out, m)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(out, m, files[0])) as fh:
            assert not fh.readline().startswith("bundle")
    back = coverage.read_coverage_files(spark, os.path.join(out, "period=2025-12-01"))
    assert sorted(map(tuple, back.collect())) == [("app.a", "18", 5), ("app_b.x", "65", 1)]
