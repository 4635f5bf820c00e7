"""Jobs on small tables the tests build, with dirty rows and worked values."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS
from demolens.operators import observations as obs
from demolens.operators import scores as sc
from demolens.operators.curves import cumulative_by_level
from demolens.operators.stats import box_stats, weighted_histogram
from demolens.plans import coverage, learning, profile, report_views, segments, vote
from demolens.sources.report import parse_report_lines
from tests.helpers import lines_table, one_hot, report_line, same_mix, ts, write_tables

REPORT = "acc_check_251231.tsv"


def test_report_lines_are_parsed_forgivingly(spark):
    shares = one_hot("25", 0.8)
    good = report_line("bndle_com.a_25", 120, 0.5, shares, shares)
    rows = [
        (REPORT, good),
        (REPORT, report_line("bndle_com.a_25", 100, 0.5, shares, shares)),  # a repeated segment, smaller count
        (REPORT, ""),  # blank
        (REPORT, "app_id\tfilename\tcnt\tf\tm\t" + "\t".join(f"f{b}" for b in BRACKETS) + "\t" + "\t".join(f"m{b}" for b in BRACKETS)),
        (REPORT, good.rsplit("\t", 3)[0]),  # cut short
        (REPORT, report_line("bndle_com.b_18", "1,204", 0.5, shares, shares)),
        (REPORT, report_line("bndle_com.c_18", "NA", 0.5, ["nan", "", 0.1, 0.1, 0.1, 0.1], shares, app_id="nan")),
    ]
    lines = spark.createDataFrame(lines_table(rows), "file_name string, line_no bigint, line string")
    got = {r["filename"]: r for r in parse_report_lines(lines).collect()}
    assert set(got) == {"bndle_com.a_25", "bndle_com.b_18", "bndle_com.c_18"}
    assert got["bndle_com.a_25"]["cnt"] == 120
    assert got["bndle_com.b_18"]["cnt"] is None
    c = got["bndle_com.c_18"]
    assert c["cnt"] is None and c["app_id"] is None and c["f18"] is None and c["f25"] is None and c["f35"] == 0.1
    assert str(got["bndle_com.a_25"]["period"]) == "2025-12-01"


def test_vote_examples(spark):
    """0.83 for 25 against 0.50 + 0.45 for 35 gives 35 with 0.95; a tie goes to
    the younger bracket; a top score of exactly 0.66 gives no label."""
    seen = ts(2025, 12, 5, 10)
    mix = {
        ("a", "25"): [0.1, 0.8, 0.05, 0.03, 0.02, 0.0],  # rates 0.83
        ("b", "35"): one_hot("35", 0.5),
        ("c", "35"): one_hot("35", 0.45),
        ("d", "18"): one_hot("18", 0.7),
        ("e", "25"): one_hot("25", 0.7),
        ("f", "45"): one_hot("45", 0.66),
        ("g", "55"): [None] * 6,  # null rating: does not vote
    }
    lines = [same_mix(f"bndle_app.{k}_{b}", 100, s) for (k, b), s in mix.items()]
    age_of = {"18": 20, "25": 30, "35": 40, "45": 50, "55": 60}
    declare = [(1, "a", "25"), (1, "b", "35"), (1, "c", "35"), (2, "d", "18"), (2, "e", "25"),
               (3, "f", "45"), (4, "g", "55"), (1, "b", "35")]
    obs_rows = [(u, f"app.{k}", age_of[b], "us", seen, seen, "b1") for u, k, b in declare]
    folder = write_tables(spark, app_observations=obs_rows, validator_lines=lines)
    scores = {(r.uid, r.bracket): (r.score, r.votes) for r in vote.user_bracket_scores(spark, folder).collect()}
    assert scores[(1, "35")] == (0.95, 2) and scores[(1, "25")] == (0.83, 1)
    assert (4, "55") not in scores
    labels = {r.uid: (r.bracket, r.score) for r in vote.assign_bracket(spark, folder).collect()}
    assert labels == {1: ("35", 0.95), 2: ("18", 0.7)}


def test_box_stats_and_histogram(spark):
    df = spark.createDataFrame([("x", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    r = box_stats(df, "g", "v").first()
    assert (r.n, r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)
    h = spark.createDataFrame([("x", 0.0, 1), ("x", 0.25, 2), ("x", 0.5, 3), ("x", 1.0, 4), ("y", 0.3, 5)], "g string, v double, w long")
    bins = {(r.g, r.bin): r for r in weighted_histogram(h, "g", "v", "w", 4).collect()}
    assert [bins[("x", k)].weight for k in (1, 2, 3, 4)] == [1, 2, 3, 4]
    assert sum(bins[("y", k)].weight for k in (1, 2, 3, 4)) == 5
    assert bins[("y", 1)].lower == pytest.approx(-0.2) and bins[("y", 4)].upper == pytest.approx(0.8)


def _matrix(spark, cells):
    rows = []
    for b in BRACKETS:
        for s in ("cs", "pred"):
            n, shares = cells.get((b, s), (0, [0.0] * 6))
            rows.append((b, s, n, *shares))
    return spark.createDataFrame(rows, "bracket string, source string, N long, " + ", ".join(f"p{b} double" for b in BRACKETS))


def test_confusion_weighting_and_tpr(spark):
    cells = {
        ("18", "cs"): (100, [0.8, 0.2, 0, 0, 0, 0]),
        ("18", "pred"): (300, [0.6, 0.4, 0, 0, 0, 0]),
        ("25", "cs"): (400, [0.1, 0.9, 0, 0, 0, 0]),
        ("25", "pred"): (200, [0.3, 0.7, 0, 0, 0, 0]),
    }
    cells = {k: (n, [float(x) for x in v]) for k, (n, v) in cells.items()}
    m = _matrix(spark, cells)
    for weight_by, totals in (("true_bracket", (0.36, 0.66)), ("claimed_bracket", (0.36, 0.64))):
        w = profile.confusion_weights(m, weight_by).groupBy("true_bracket").agg(F.sum("weight").alias("t"))
        got = {r.true_bracket: r.t for r in w.collect()}
        assert got["18"] == pytest.approx(totals[0]) and got["25"] == pytest.approx(totals[1])
    v = {r.bracket: r for r in profile.validate_matrix(m).collect()}
    assert v["18"].tpr == pytest.approx(0.722222, abs=1e-6) and v["25"].tpr == pytest.approx(0.757576, abs=1e-6)
    assert v["18"].average_tpr == pytest.approx(0.76) and v["18"].overall_accuracy == pytest.approx(0.76)


def test_observations_quarantine_and_copies(spark):
    t0, t1, t2 = ts(2025, 12, 1, 1), ts(2025, 12, 1, 2), ts(2025, 12, 9, 2)
    raw = spark.createDataFrame(
        [
            (1, "app", 30, "us", t0, t1, "b2"),
            (1, "app", 30, "us", t0, t1, "b2"),  # re-delivered copy
            (1, "app", 30, "us", t0, t2, "b9"),  # re-sent days later
            (1, "app", 30, None, t0, t2, "b9"),  # null country is its own observation
            (2, None, 30, "us", t0, t1, "b2"),
            (3, "", 30, "us", t0, t1, "b2"),
            (4, "app", None, "us", t0, t1, "b2"),
            (5, "app", 999, "us", t0, t1, "b2"),
            (6, "app", 15, "us", t0, t1, "b2"),
        ],
        "uid bigint, bundle string, age int, country string, seen_at timestamp, loaded_at timestamp, batch_id string",
    )
    clean = {(r.uid, r.country): r for r in obs.clean_observations(raw).collect()}
    assert clean[(1, "us")].batch_id == "b2" and clean[(1, "us")].bracket == "25"
    assert clean[(1, None)].batch_id == "b9"
    assert clean[(6, "us")].bracket is None
    reasons = sorted((r.uid, r.reason) for r in obs.quarantine(raw).collect())
    assert reasons == [(2, "null_bundle"), (3, "empty_bundle"), (4, "null_age"), (5, "age_out_of_range")]


def test_latest_prediction_hides_older_ones(spark):
    p = dt.date(2025, 12, 1)
    rows = [
        (1, p, "age", "25", 0.9, "m1", ts(2026, 1, 2)),
        (1, p, "age", None, 0.9, "m1", ts(2026, 1, 4)),  # latest, unusable
        (2, p, "age", "35", 0.9, "m1", ts(2026, 1, 2)),
        (2, p, "age", "45", float("nan"), "m1", ts(2026, 1, 1)),
        (3, p, "gender", "f", 0.8, "m1", ts(2026, 1, 2)),  # exactly on the threshold
        (3, p, "gender", "f", 0.8, "m1", ts(2026, 1, 2)),  # copy
    ]
    df = spark.createDataFrame(rows, "uid bigint, period date, attribute string, label string, score double, model string, scored_at timestamp")
    latest = sc.latest_predictions(df)
    assert sorted((r.uid, r.label) for r in latest.collect()) == [(2, "35"), (3, "f")]
    kept = sc.threshold_predictions(latest)
    assert [r.uid for r in kept.collect()] == [2]


def test_sample_members_is_uniform_subset(spark):
    members = spark.createDataFrame(
        [("big", u) for u in range(500)] + [("small", u) for u in range(7)], "filename string, uid bigint"
    )
    a = segments.sample_members(members, n=50, seed=3).collect()
    b = segments.sample_members(members, n=50, seed=3).collect()
    c = segments.sample_members(members, n=50, seed=4).collect()
    count = {}
    for r in a:
        count[r.filename] = count.get(r.filename, 0) + 1
    assert count == {"big": 50, "small": 7}
    assert len(set(a)) == len(a) and sorted(a) == sorted(b) and sorted(a) != sorted(c)


def test_tfidf_matches_brute_force(spark):
    random.seed(7)
    base = ts(2025, 12, 1)
    rows = []
    for u in range(30):
        for _ in range(random.randint(1, 6)):
            app = random.choice(["a", "b", "c", "d"])
            seen = base + dt.timedelta(hours=random.randint(0, 50))
            rows.append((u, app, 30, "us", seen, seen, "b"))
    rows.append((99, "only", 30, "us", base, base, "b"))
    raw = spark.createDataFrame(rows, "uid bigint, bundle string, age int, country string, seen_at timestamp, loaded_at timestamp, batch_id string")
    got = {(r.uid, r.bundle): (r.tf, r.weight) for r in learning.tfidf(obs.good_rows(raw)).collect()}
    sightings = {}
    for u, app, _, _, seen, _, _ in rows:
        sightings.setdefault((u, app), set()).add(seen)
    users = {u for u, _ in sightings}
    df = {}
    for (u, app) in sightings:
        df[app] = df.get(app, 0) + 1
    raw_w = {k: len(v) * math.log(len(users) / df[k[1]]) for k, v in sightings.items()}
    for u in users:
        keys = [k for k in raw_w if k[0] == u]
        norm = math.sqrt(sum(raw_w[k] ** 2 for k in keys))
        for k in keys:
            want = raw_w[k] / norm if norm > 0 else 0.0
            assert got[k][0] == len(sightings[k]) and got[k][1] == pytest.approx(want)


def test_cumulative_by_level_matches_brute_force(spark):
    random.seed(11)
    rows = [(random.choice(["x", "y"]), round(random.random(), 6), random.randint(1, 9)) for _ in range(300)]
    rows += [("x", 0.7, 5), ("x", None, 4)]
    df = spark.createDataFrame(rows, "k string, v double, w long")
    levels = (50, 60, 70, 80)
    got = {(r.k, r.level_pct): r.total for r in cumulative_by_level(
        df, ["k"], "v", levels, {"total": F.sum("w")}, key_values={"k": ["x", "y", "z"]}).collect()}
    for k in ("x", "y", "z"):
        for lvl in levels:
            want = sum(w for kk, v, w in rows if kk == k and v is not None and round(v, 6) > lvl / 100)
            assert got[(k, lvl)] == want


def _pava(points):
    blocks = []
    for x, y, w in sorted(points):
        blocks.append([y * w, w, [x]])
        while len(blocks) > 1 and blocks[-2][0] / blocks[-2][1] > blocks[-1][0] / blocks[-1][1]:
            s, ww, xs = blocks.pop()
            blocks[-1][0] += s
            blocks[-1][1] += ww
            blocks[-1][2] += xs
    return {x: s / ww for s, ww, xs in blocks for x in xs}


def test_score_calibration_matches_brute_force(spark):
    random.seed(5)
    p = dt.date(2025, 12, 1)
    scores, panel = [], []
    for u in range(200):
        s = round(random.random(), 2)
        truth = "f" if random.random() < 0.5 else "m"
        label = truth if random.random() < s else ("m" if truth == "f" else "f")
        scores.append((u, p, "gender", label, s, "m1", ts(2026, 1, 2)))
        panel.append((u, truth, 30, "us", ts(2025, 11, 1)))
    folder = write_tables(spark, model_scores=scores, panel_members=panel)
    from demolens.plans.predictions import score_calibration

    got = {(r.attribute, r.score): (r.users, r.calibrated) for r in score_calibration(spark, folder).collect()}
    pts = {}
    for (u, _, _, label, s, _, _), (_, truth, _, _, _) in zip(scores, panel):
        y, n = pts.get(s, (0, 0))
        pts[s] = (y + (label == truth), n + 1)
    want = _pava([(x, y / n, n) for x, (y, n) in pts.items()])
    for x, (y, n) in pts.items():
        assert got[("gender", x)][0] == n and got[("gender", x)][1] == pytest.approx(want[x])


def test_matched_by_bracket_and_box_stats_on_report(spark):
    lines = [
        same_mix("bndle_app.a_18", 10, one_hot("18", 0.9)),
        same_mix("bndle_app.b_18", None, one_hot("18", 0.5)),
        same_mix("bndle_app.c_25", 7, one_hot("25", 0.4)),
        same_mix("label_66_18", 99, one_hot("18", 0.9)),
    ]
    folder = write_tables(spark, validator_lines=lines)
    got = {r.bracket: r.matched for r in coverage.matched_by_bracket(spark, folder).collect()}
    assert got == {"18": 10, "25": 7, "35": 0, "45": 0, "55": 0, "65": 0}
    names = {r.filename: r.family for r in report_views.parse_segment_names(spark, folder).collect()}
    assert names["label_66_18"] == "vote"


def test_line_quality_agrees_with_the_reader(spark):
    flat = [1 / 6] * 6
    good = same_mix("age_25_samp", 10, flat)[1]
    fields = good.split("\t")
    changed = lambda i, text: "\t".join([*fields[:i], text, *fields[i + 1 :]])
    lines = [good, changed(2, " 12 "), changed(2, "1,204"), changed(2, "9" * 30), changed(5, "inf"), changed(5, "nan"), changed(5, " 0.5")]
    lines += [changed(1, ""), changed(1, "filename"), "", good[:40]]
    folder = write_tables(spark, validator_lines=[("acc_check_251231.tsv", line) for line in lines])
    (row,) = report_views.report_line_quality(spark, folder).collect()
    found = (row.lines, row.blank, row.header, row.malformed, row.good, row.bad_cnt, row.bad_shares, row.segments, row.repeated)
    assert found == (11, 1, 1, 2, 7, 2, 2, 1, 6)
