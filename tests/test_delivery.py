"""Numbered profile files, their manifest, and count files keyed by line position."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from demolens.plans import delivery, predictions, profile
from demolens.sources.counts import read_count_series
from tests.conftest import data_dir
from tests.helpers import same_mix, ts, write_tables


def delivered(folder: str) -> dict[int, list[str]]:
    files = {}
    for path in glob.glob(f"{folder}/files/file_no=*/part-*"):
        number = int(path.split("file_no=")[1].split("/")[0])
        assert number not in files
        files[number] = open(path).read().splitlines()
    return files


def test_files_and_manifest_hold_the_profile_in_order(spark):
    d, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-")
    expected = sorted(tuple(r) for r in profile.merge_profile(spark, d).collect())
    lines = ["\t".join(map(str, r)) for r in expected]
    folder = f"{out}/period=2025-12-01"
    got = delivery.deliver_profile_files(spark, d, rows_per_file=7, out_dir=out).orderBy("row_no").collect()
    assert [tuple(r)[2:] for r in got] == expected and [r.row_no for r in got] == list(range(1, len(lines) + 1))
    assert delivered(folder) == {1 + i // 7: lines[i : i + 7] for i in range(0, len(lines), 7)}
    manifest = [tuple(r) for r in delivery.read_manifest(spark, folder).collect()]
    assert manifest == [(n, len(x), 7 * n - 6, 7 * n - 7 + len(x)) for n, x in sorted(delivered(folder).items())]
    # A part of it, delivered again to the same place, leaves no old files.
    got = delivery.deliver_profile_files(spark, d, rows_per_file=7, out_dir=out, start=5, stop=16, exclude=[7]).collect()
    assert sorted(r.row_no for r in got) == [6, *range(8, 17)]
    assert delivered(folder) == {1: lines[5:6], 2: lines[7:14], 3: lines[14:16]}
    assert delivery.read_manifest(spark, folder).count() == 3


@pytest.mark.parametrize("text", ["5\n7000000.0\n3", "5\n7000000.0\n3\n", "\n5\r\n\r\n 7000000.0\t\n \n3\n\n"])
def test_counts_are_keyed_by_line(spark, text):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "counts.txt")
    open(path, "w", newline="").write(text)
    assert [tuple(r) for r in read_count_series(spark, path).collect()] == [(1, 5), (2, 7_000_000), (3, 3)]


@pytest.mark.parametrize("text", ["5\nmany\n", "5\n2.5\n", "nan"])
def test_other_text_is_an_error(spark, text):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "counts.txt")
    open(path, "w").write(text)
    with pytest.raises(Exception, match="not a count"):
        read_count_series(spark, path).collect()


def test_measured_accuracies_fill_the_gaps_of_the_report(spark):
    flat = [1 / 6] * 6
    report = [same_mix("gender_251231_f_us_65", 10, flat, f=0.7), same_mix("gender_251231_m_us_90", 10, flat, f=0.1)]
    seen = ts(2026, 1, 2)
    scores = [(u, ts(2025, 12, 1).date(), "gender", "f", 0.95, "m", seen) for u in range(3)]
    folder = write_tables(spark, validator_lines=report, model_scores=scores)
    out = tempfile.mkdtemp(prefix="run-")
    for gender, counts in (("f", "9\n8\n7\n6\n5\n4"), ("m", "3.0\n2\n1\n1\n0\n0\n0\n")):
        open(f"{out}/{gender}", "w").write(counts)
    got = predictions.gender_curve_from_counts(spark, folder, {g: f"{out}/{g}" for g in "fm"})
    rows = {(r.gender, r.threshold_pct): (r.predictions, r.accuracy, r.accuracy_from) for r in got.collect()}
    assert len(rows) == 13 and rows["f", 70] == (8, None, None) and rows["m", 95] == (0, None, None)
    assert rows["f", 65] == (9, pytest.approx(0.7), "report") and rows["f", 90] == (4, 0.79, "extra")
    assert rows["m", 90] == (0, pytest.approx(0.9), "report")
    curve = predictions.gender_threshold_curve(spark, folder, extra=predictions.MEASURED).collect()
    assert {(r.gender, r.threshold_pct): (r.predictions, r.accuracy) for r in curve}["f", 90] == (3, 0.79)
