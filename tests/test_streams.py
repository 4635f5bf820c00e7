"""Streams over a landing folder the test fills: results equal the batch jobs
however the feed is cut into micro-batches, and across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from demolens.operators import observations as obs
from demolens.operators import reach
from demolens.operators import vote as vt
from demolens.operators.ratings import bundle_ratings
from demolens.sources.report import parse_report_lines
from demolens.streaming import observations as st
from tests.helpers import OBS_SCHEMA, lines_table, one_hot, same_mix, ts


def _feed_rows(n_users: int = 60, seed: int = 3):
    """Made-up sightings with copies, late rows, minors and bad rows."""
    random.seed(seed)
    base = ts(2025, 11, 20)
    apps = ["app.a", "app.b", "app.c", "app.d"]
    rows = []
    for u in range(n_users):
        for _ in range(random.randint(1, 4)):
            seen = base + dt.timedelta(hours=random.randint(0, 24 * 30))
            lag = dt.timedelta(hours=random.randint(1, 30)) if random.random() < 0.85 else dt.timedelta(days=random.randint(5, 40))
            age = random.choice([19, 22, 27, 33, 41, 52, 60, 70, 15, None, 150])
            bundle = random.choice(apps + [None, ""]) if random.random() < 0.1 else random.choice(apps)
            row = (u, bundle, age, random.choice(["us", "ca", None]), seen, seen + lag, "b")
            rows.append(row)
            if random.random() < 0.2:
                rows.append(row)  # re-delivered copy
            if random.random() < 0.1:
                rows.append(row[:5] + (seen + lag + dt.timedelta(days=3), "late"))  # re-sent later
    # One sighting five months late, and one dated years ahead.
    rows.append((1, "app.a", 41, "us", ts(2025, 6, 20), ts(2025, 12, 1, 5), "b"))
    rows.append((2, "app.b", 27, "us", ts(2030, 1, 1), ts(2025, 11, 21, 5), "b"))
    rows = [r[:6] + (f"ustore_{r[5]:%Y%m%d_%H}",) for r in rows]
    return rows


def _stage(spark, rows, files: int) -> str:
    """Write the feed as ``files`` Parquet files in load order, oldest first
    (older modification times), the way a landing folder fills up."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([
        ("uid", pa.int64()), ("bundle", pa.string()), ("age", pa.int32()), ("country", pa.string()),
        ("seen_at", pa.timestamp("us", tz="UTC")), ("loaded_at", pa.timestamp("us", tz="UTC")), ("batch_id", pa.string()),
    ])
    landing = tempfile.mkdtemp(prefix="run-")
    rows = sorted(rows, key=lambda r: r[5])
    step = max(1, -(-len(rows) // files))
    for k, i in enumerate(range(0, len(rows), step)):
        chunk = rows[i:i + step]
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in chunk], schema=schema)
        path = os.path.join(landing, f"feed-{k:04d}.parquet")
        pq.write_table(table, path)
        stamp = 1_700_000_000 + 10 * k
        os.utime(path, (stamp, stamp))
    return landing


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


@pytest.fixture(scope="module")
def feed(spark):
    rows = _feed_rows()
    return rows, spark.createDataFrame(rows, OBS_SCHEMA)


@pytest.mark.parametrize("files_per_batch", [1, 4, 100])
def test_ingest_stream_equals_batch_however_cut(spark, feed, files_per_batch):
    rows, raw = feed
    landing = _stage(spark, rows, files=12)
    out, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    st.ingest_stream(st.read_feed(spark, landing, files_per_batch), out, ckpt)
    assert _same(st.read_clean(spark, out), obs.clean_observations(raw).select(*obs.CLEAN_COLUMNS))
    bad = spark.read.parquet(f"{out}/quarantine").select("uid", "reason")
    assert _same(bad, obs.quarantine(raw).select("uid", "reason"))


def test_ingest_stream_resumes_without_loss_or_repeats(spark, feed):
    rows, raw = feed
    full = _stage(spark, rows, files=10)
    names = sorted(os.listdir(full))
    landing = tempfile.mkdtemp(prefix="run-")
    out, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for part in (names[:4], names[4:]):
        for n in part:
            os.link(os.path.join(full, n), os.path.join(landing, n))
        st.ingest_stream(st.read_feed(spark, landing, 2), out, ckpt)
    assert _same(st.read_clean(spark, out), obs.clean_observations(raw).select(*obs.CLEAN_COLUMNS))


def test_coverage_and_daily_streams_equal_batch(spark, feed):
    rows, raw = feed
    landing = _stage(spark, rows, files=8)
    out, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    st.coverage_stream(st.read_feed(spark, landing, 3), out, ckpt)
    want = reach.bundle_coverage(obs.good_rows(raw, with_bracket=True)).select("period", "bundle", "bracket", "coverage")
    assert _same(st.read_coverage(spark, out), want)

    st.ingest_stream(st.read_feed(spark, landing, 3), out, ckpt)
    st.daily_streams(st.read_feed(spark, landing, 3), st.read_clean_feed(spark, f"{out}/clean"), out, ckpt)
    clean = obs.clean_observations(raw).where("bracket is not null").withColumn("day", F.to_date("seen_at"))
    deadline = F.unix_micros(F.to_timestamp(F.date_add("day", 1))) + F.lit(48 * 3_600_000_000)
    on_time = F.unix_micros("loaded_at") < deadline
    want = clean.groupBy("day", "bracket").agg(
        F.count_if(on_time).alias("declarations"),
        F.count_distinct(F.when(on_time, F.col("uid"))).alias("users"),
        F.count_if(~on_time).alias("late_dropped"),
    )
    assert _same(st.read_daily(spark, out), want)


def test_vote_stream_equals_batch_vote(spark, feed):
    rows, raw = feed
    lines = [same_mix(f"bndle_{a}_{b}", 10, one_hot(b, 0.5 + 0.05 * i)) for i, a in enumerate(["app.a", "app.b", "app.c"]) for b in ("18", "25", "35", "45", "55", "65")]
    report = parse_report_lines(spark.createDataFrame(lines_table(lines), "file_name string, line_no bigint, line string"))
    ratings = bundle_ratings(report)
    landing = _stage(spark, rows, files=8)
    out, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    period = dt.date(2025, 12, 1)
    st.vote_stream(st.read_feed(spark, landing, 2), ratings, period, out, ckpt)
    good = obs.good_rows(raw, with_bracket=True).where(F.col("period") == F.lit(period))
    want = vt.assign_bracket(vt.user_bracket_scores(vt.declarations(good), ratings))
    assert _same(st.read_votes(spark, out), want)


def test_replayed_batches_change_nothing(spark, feed):
    rows, _ = feed
    landing = _stage(spark, rows, files=6)
    out, ckpt = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")

    def run():
        st.coverage_stream(st.read_feed(spark, landing, 2), out, ckpt)
        st.daily_streams(st.read_feed(spark, landing, 2), st.read_clean_feed(spark, f"{out}/clean"), out, ckpt)
        return [sorted(map(tuple, read(spark, out).collect()), key=str) for read in (st.read_coverage, st.read_daily)]

    st.ingest_stream(st.read_feed(spark, landing, 2), out, ckpt)
    before = run()
    # As after a stop before the last commit: its batch runs again.
    commits = os.path.join(ckpt, "coverage", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    # As after an ingestion batch ran again: the same rows in files with new names.
    for folder, _, names in os.walk(os.path.join(out, "clean")):
        for name in names:
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, name), os.path.join(folder, f"part-again-{name}"))
                if os.path.exists(os.path.join(folder, f".{name}.crc")):
                    os.remove(os.path.join(folder, f".{name}.crc"))
    assert run() == before


def test_an_empty_feed_gives_no_votes(spark):
    landing, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([], OBS_SCHEMA).write.mode("append").parquet(landing)
    ratings = spark.createDataFrame([("app.a", "25", 0.9)], "bundle string, bracket string, rating double")
    st.vote_stream(st.read_feed(spark, landing), ratings, dt.date(2025, 12, 1), f"{out}/out", f"{out}/checkpoint")
    assert st.read_votes(spark, f"{out}/out").count() == 0
