"""Column expressions on small hand-built rows, with worked values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, age_share, bracket_of_age, bracket_position, neighbour_rating
from demolens.functions.dates import period_of, report_file_for_period, utc_day
from demolens.functions.names import FIELDS, extract_app_bundle, segment_fields
from demolens.functions.numeric import above_level

SHARES = "f double, m double, " + ", ".join(f"f{b} double" for b in BRACKETS) + ", " + ", ".join(
    f"m{b} double" for b in BRACKETS
)


def test_marginals_sum_gender_out(spark):
    row = (0.6, 0.4, 0.10, 0.70, 0.10, 0.05, 0.05, 0.0, 0.20, 0.50, 0.20, 0.05, 0.0, 0.05)
    df = spark.createDataFrame([row], SHARES)
    got = df.select(*[age_share(b).alias(b) for b in BRACKETS]).first()
    assert [round(got[b], 6) for b in BRACKETS] == [0.14, 0.62, 0.14, 0.05, 0.03, 0.02]


def test_marginals_null_share_gives_null(spark):
    row = (0.6, 0.4, None, 0.70, 0.10, 0.05, 0.05, 0.0, 0.20, 0.50, 0.20, 0.05, 0.0, 0.05)
    df = spark.createDataFrame([row], SHARES)
    got = df.select(age_share("18").alias("p"), age_share("25").alias("q")).first()
    assert got["p"] is None and round(got["q"], 6) == 0.62


@pytest.mark.parametrize(
    "bracket, expected",
    [("25", 0.8 + 0.2 * (0.1 + 0.05)), ("18", 0.1 + 0.2 * 0.8), ("65", 0.0 + 0.2 * 0.02)],
)
def test_neighbour_rating(spark, bracket, expected):
    shares = dict(zip(BRACKETS, [0.1, 0.8, 0.05, 0.03, 0.02, 0.0]))
    df = spark.createDataFrame([(bracket,)], "b string")
    got = df.select(neighbour_rating("b", lambda x: F.lit(shares[x])).alias("r")).first()["r"]
    assert got == pytest.approx(expected)


def test_brackets_of_ages(spark):
    ages = [12, 13, 17, 18, 24, 25, 64, 65, 99, 100, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(bracket_of_age("age")).collect()]
    assert got == [None, None, None, "18", "18", "25", "55", "65", "65", None, None]
    open_ended = [r[0] for r in df.select(bracket_of_age("age", max_age=None)).collect()]
    assert open_ended[9] == "65"
    pos = [r[0] for r in spark.createDataFrame([("35",), ("x",)], "b string").select(bracket_position("b")).collect()]
    assert pos == [2, None]


def test_above_level_rounds_to_six_decimals(spark):
    values = [0.7, 0.7000000000000001, 0.7000004, 0.7000006, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(above_level("v", 70)).collect()]
    assert got == [False, False, False, True, False]


def test_calendar_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2025-12-01 00:30:00 UTC' AS ts")
        row = df.select(utc_day("ts").alias("d"), period_of("ts").alias("p")).first()
        assert str(row["d"]) == "2025-12-01" and str(row["p"]) == "2025-12-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert report_file_for_period("2025-12-01") == "acc_check_251231.tsv"
    assert report_file_for_period("2024-02-10") == "acc_check_240229.tsv"


def test_segment_names(spark):
    names = [
        "bndle_com.x_y.z_25",
        "age_35_samp",
        "age_demo_251231_us",
        "age_65_251231_65",
        "gender_251231_f_us_80",
        "label_66_18",
        "profile_45_cs",
        "profile_m_pred",
        "age_65_251332_70",
        "bndle__18",
        "Age_35_samp",
        "label_66_19",
    ]
    df = spark.createDataFrame([(n,) for n in names], "filename string")
    fields = segment_fields("filename")
    rows = {r["filename"]: r for r in df.select("filename", fields["family"].alias("family"), *[fields[f].alias(f) for f in FIELDS]).collect()}
    assert rows["bndle_com.x_y.z_25"]["bundle"] == "com.x_y.z" and rows["bndle_com.x_y.z_25"]["bracket"] == "25"
    assert rows["age_35_samp"]["family"] == "sample"
    assert rows["age_demo_251231_us"]["country"] == "us" and str(rows["age_demo_251231_us"]["report_date"]) == "2025-12-31"
    assert rows["age_65_251231_65"]["family"] == "age_pred" and rows["age_65_251231_65"]["threshold_pct"] == 65
    assert rows["gender_251231_f_us_80"]["gender"] == "f"
    assert rows["label_66_18"]["family"] == "vote" and rows["label_66_18"]["threshold_pct"] == 66
    assert rows["profile_45_cs"]["source"] == "cs" and rows["profile_m_pred"]["gender"] == "m"
    for bad in ("age_65_251332_70", "bndle__18", "Age_35_samp", "label_66_19"):
        assert all(rows[bad][f] is None for f in ("family",) + FIELDS), bad
    b = spark.createDataFrame([("bndle_com.app_18",), ("bndle_18",)], "n string").select(extract_app_bundle("n")).collect()
    assert [r[0] for r in b] == ["com.app", ""]
