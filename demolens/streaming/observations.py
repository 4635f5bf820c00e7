"""Structured Streaming over the user-store feed.

The feed arrives as Parquet files in a landing folder, in load order.  Four
streams keep outputs current as files arrive:

* ``ingest_stream``: validate, quarantine, merge copies and append clean
  observations (each exactly once, with its earliest load);
* ``coverage_stream``: distinct users per month, app and bracket;
* ``daily_stream``: on-time and late declarations per day and bracket;
* ``vote_stream``: users' clean-supply labels against a month's ratings.

Every stream keeps its state in Spark's state store under a checkpoint folder
(which must be shared by the cluster), so a stopped stream resumes where it
stopped.  Outputs written by ``foreachBatch`` go to a partition named after
the micro-batch (``epoch``) and replace it on write, so a batch that is
replayed after a failure rewrites its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demolens.functions.brackets import bracket_of_age
from demolens.functions.dates import day_start_micros, period_bounds, period_of, utc_day
from demolens.functions.numeric import round6
from demolens.operators import observations as obs
from demolens.operators import vote as vt
from demolens.operators.joins import bounded_broadcast

FEED_SCHEMA = (
    "uid bigint, bundle string, age int, country string, seen_at timestamp, "
    "loaded_at timestamp, batch_id string"
)
CLEAN_SCHEMA = (
    "uid bigint, bundle string, age int, bracket string, country string, seen_at timestamp, "
    "loaded_at timestamp, batch_id string, period date, epoch bigint"
)

COVERAGE_SCHEMA = "bundle string, bracket string, coverage bigint, period date, epoch bigint"
DAILY_COUNTS_SCHEMA = "day date, bracket string, declarations bigint, late_dropped bigint, epoch bigint"
VOTE_SCHEMA = "uid bigint, bracket string, total decimal(38,18), votes bigint, epoch bigint"
DAILY_USERS_SCHEMA = "day date, bracket string, users bigint, epoch bigint"

ON_TIME_HOURS = 48


def read_feed(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw rows; ``files_per_batch`` caps how
    many new files one micro-batch takes."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(landing_dir)


def read_clean_feed(spark: SparkSession, clean_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The clean observations written by ``ingest_stream``, as a stream of new rows."""
    reader = spark.readStream.schema(CLEAN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    # A replayed batch replaces its files, so some may be gone before they are read.
    return reader.option("ignoreMissingFiles", "true").parquet(clean_dir)


def _write_epoch(df: DataFrame, path: str, epoch: int, partition: str | None = "period") -> None:
    out = df.withColumn("epoch", F.lit(int(epoch)).cast("bigint"))
    cols = [partition, "epoch"] if partition else ["epoch"]
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _ensure_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty table at ``path`` unless one is there (appending nothing
    leaves an existing table untouched when a stream resumes)."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def _run(writer, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if until_done:
        q.awaitTermination()
    return q


def ingest_stream(
    feed: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    until_done: bool = True,
) -> list[StreamingQuery]:
    """Start the ingestion streams: clean observations to ``out_dir/clean`` and
    rejected rows to ``out_dir/quarantine``.

    Copies are merged by a stateful aggregation on the observation key that
    keeps the earliest ``(loaded_at, batch_id)``.  Each key also records the
    micro-batch time it was first and last seen; a batch appends only keys
    first seen in that batch, so every observation is written once.  The
    feed arrives in load order, so the first arrival is the earliest load.
    There is no watermark: a row counts however late it comes, and a row dated
    in the future costs no other row. Keys stay in the state store, on disk.
    """
    good = feed.where(obs.is_good()).withColumn("arrived", F.current_timestamp())
    merged = (
        good.groupBy(*obs.OBSERVATION_KEY)
        .agg(
            F.min(F.struct("loaded_at", "batch_id")).alias("first"),
            F.min("arrived").alias("first_arrival"),
            F.max("arrived").alias("last_arrival"),
        )
    )
    clean_path = f"{out_dir}/clean"

    def append_new(batch: DataFrame, epoch: int) -> None:
        new = batch.where(F.col("first_arrival") == F.col("last_arrival")).select(
            "uid",
            "bundle",
            "age",
            bracket_of_age("age").alias("bracket"),
            "country",
            "seen_at",
            F.col("first.loaded_at").alias("loaded_at"),
            F.col("first.batch_id").alias("batch_id"),
            period_of("seen_at").alias("period"),
        )
        _write_epoch(new, clean_path, epoch)

    q1 = _run(
        merged.writeStream.outputMode("update").foreachBatch(append_new),
        f"{checkpoint_dir}/clean",
        until_done,
    )
    bad = obs.quarantine(feed).withColumn("period", period_of("seen_at"))
    q2 = _run(
        bad.writeStream.format("parquet").partitionBy("period").option("path", f"{out_dir}/quarantine").outputMode("append"),
        f"{checkpoint_dir}/quarantine",
        until_done,
    )
    return [q1, q2]


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean observations written by ``ingest_stream``, without the batch column."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{out_dir}/clean").select(*obs.CLEAN_COLUMNS)


def coverage_stream(
    feed: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep distinct users per (period, bundle, bracket) current in
    ``out_dir/coverage``.

    Repeated sightings are dropped by a stateful deduplication on
    (period, bundle, bracket, uid), remembered for good;
    a stateful count then gives each touched key its new total.  Each batch
    writes those totals to its own partition, and ``read_coverage`` takes each
    key's largest, which is the latest: nothing written earlier is touched, and
    a replayed batch writes the same values again.
    """
    rows = obs.good_rows(feed, with_bracket=True)
    counts = (
        rows.dropDuplicates(["period", "bundle", "bracket", "uid"])
        .groupBy("period", "bundle", "bracket")
        .agg(F.count("*").alias("coverage"))
    )
    table = f"{out_dir}/coverage"
    _ensure_table(feed.sparkSession, table, COVERAGE_SCHEMA)

    def record(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch.select("bundle", "bracket", "coverage", "period"), table, epoch, partition=None)

    return _run(counts.writeStream.outputMode("update").foreachBatch(record), f"{checkpoint_dir}/coverage", until_done)


def read_coverage(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals written by ``coverage_stream``; they only ever grow."""
    log = spark.read.schema(COVERAGE_SCHEMA).parquet(f"{out_dir}/coverage")
    return log.groupBy("period", "bundle", "bracket").agg(F.max("coverage").alias("coverage"))


def _with_on_time(rows: DataFrame, on_time_hours: int) -> DataFrame:
    rows = rows.where(F.col("bracket").isNotNull()).withColumn("day", utc_day("seen_at"))
    deadline = day_start_micros(F.date_add("day", 1)) + F.lit(on_time_hours * 3_600_000_000)
    return rows.withColumn("on_time", F.unix_micros("loaded_at") < deadline)


def daily_streams(
    feed: DataFrame,
    clean: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    on_time_hours: int = ON_TIME_HOURS,
    until_done: bool = True,
) -> list[StreamingQuery]:
    """Daily declarations per bracket.

    A declaration is on time when it was loaded before the end of its UTC day
    plus ``on_time_hours``; later ones count as dropped.  The decision uses the
    row's own times, so it does not depend on how the stream is cut.

    Declarations are counted on ``clean`` (the output of ``ingest_stream``,
    each observation once with its earliest load); a stateful deduplication on
    the observation keeps files that ingestion wrote again from counting twice.
    Distinct on-time users are counted on the raw ``feed``: a user counts once
    any copy of their declaration arrived on time (which is when the earliest
    copy did), through a stateful deduplication on (day, bracket, uid).
    Both remember what they saw for good, on disk, so no row is ever too late.
    """
    spark = clean.sparkSession
    _ensure_table(spark, f"{out_dir}/daily_counts", DAILY_COUNTS_SCHEMA)
    _ensure_table(spark, f"{out_dir}/daily_users", DAILY_USERS_SCHEMA)

    def add_counts(batch: DataFrame, epoch: int) -> None:
        delta = batch.groupBy("day", "bracket").agg(
            F.count_if("on_time").alias("declarations"), F.count_if(~F.col("on_time")).alias("late_dropped")
        )
        _write_epoch(delta, f"{out_dir}/daily_counts", epoch, partition=None)

    def add_users(batch: DataFrame, epoch: int) -> None:
        delta = batch.groupBy("day", "bracket").agg(F.count("*").alias("users"))
        _write_epoch(delta, f"{out_dir}/daily_users", epoch, partition=None)

    counted = _with_on_time(clean.dropDuplicates(list(obs.OBSERVATION_KEY)), on_time_hours)
    q1 = _run(counted.writeStream.foreachBatch(add_counts), f"{checkpoint_dir}/daily_counts", until_done)
    firsts = (
        _with_on_time(obs.good_rows(feed, with_bracket=True), on_time_hours)
        .where("on_time")
        .dropDuplicates(["day", "bracket", "uid"])
    )
    q2 = _run(firsts.writeStream.foreachBatch(add_users), f"{checkpoint_dir}/daily_users", until_done)
    return [q1, q2]


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily table: the sum of every batch's increments."""
    counts = spark.read.schema(DAILY_COUNTS_SCHEMA).parquet(f"{out_dir}/daily_counts").groupBy("day", "bracket").agg(
        F.sum("declarations").alias("declarations"), F.sum("late_dropped").alias("late_dropped")
    )
    users = spark.read.schema(DAILY_USERS_SCHEMA).parquet(f"{out_dir}/daily_users").groupBy("day", "bracket").agg(
        F.sum("users").alias("users")
    )
    j = counts.join(users, ["day", "bracket"], "left")
    return j.select(
        "day",
        "bracket",
        F.col("declarations").cast("bigint"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.col("late_dropped").cast("bigint"),
    )


def vote_stream(
    feed: DataFrame,
    ratings: DataFrame,
    period: dt.date,
    out_dir: str,
    checkpoint_dir: str,
    until_done: bool = True,
) -> StreamingQuery:
    """Keep per-user bracket scores of a month current as declarations arrive.

    Each distinct (uid, bundle, bracket) of the month votes once (stateful
    deduplication), joined with the month's fixed ratings; a stateful sum per
    (uid, bracket) holds every user's scores.  Each batch writes the touched
    users' new totals to its own partition; ``read_votes`` takes each pair's
    latest total and labels users as the batch vote does."""
    lo, hi = period_bounds(period)
    rows = obs.good_rows(feed, with_bracket=True).where(
        (F.col("seen_at") >= F.lit(lo)) & (F.col("seen_at") < F.lit(hi))
    )
    rated = ratings.where(F.col("rating").isNotNull()).select("bundle", "bracket", "rating")
    votes = (
        rows.dropDuplicates(["uid", "bundle", "bracket"])
        .join(bounded_broadcast(rated), ["bundle", "bracket"])
    )
    scores = votes.groupBy("uid", "bracket").agg(
        F.sum(F.col("rating").cast("decimal(30,18)")).alias("total"), F.count("*").alias("votes")
    )

    def record(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch.select("uid", "bracket", "total", "votes"), f"{out_dir}/vote_scores", epoch, partition=None)

    return _run(scores.writeStream.outputMode("update").foreachBatch(record), f"{checkpoint_dir}/votes", until_done)


def read_votes(spark: SparkSession, out_dir: str, threshold: float = vt.DEFAULT_VOTE_THRESHOLD) -> DataFrame:
    """Labels from the latest score of each (uid, bracket) written by ``vote_stream``."""
    log = spark.read.schema(VOTE_SCHEMA).parquet(f"{out_dir}/vote_scores")
    latest = log.groupBy("uid", "bracket").agg(F.max_by("total", "epoch").alias("total"))
    scores = latest.select("uid", "bracket", round6("total").cast("double").alias("score"))
    return vt.assign_bracket(scores, threshold)


__all__ = [
    "FEED_SCHEMA",
    "coverage_stream",
    "daily_streams",
    "ingest_stream",
    "read_clean",
    "read_clean_feed",
    "read_coverage",
    "read_daily",
    "read_feed",
    "read_votes",
    "vote_stream",
]
