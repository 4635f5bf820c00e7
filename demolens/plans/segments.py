"""Segments sent to the validator, and a panel stand-in for the validator.

Each month we send member lists of named segments (apps by declared bracket,
model predictions above thresholds, vote winners above thresholds, the
profile by class and source).  The validator reports each segment's gender and
age mix among the members it can match.  ``audit_segments`` measures the same
mix on our own panel, in the report's layout, so reports can be checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, own_class_share
from demolens.functions.dates import report_file_for_period, report_tag
from demolens.functions.names import segment_name
from demolens.functions.numeric import round6, safe_ratio
from demolens.operators import scores as sc
from demolens.operators import vote as vt
from demolens.operators.curves import MODEL_THRESHOLDS, VOTE_THRESHOLDS
from demolens.operators.joins import bounded_broadcast
from demolens.operators.ratings import bundle_ratings
from demolens.plans.common import DEFAULT_PERIOD, good_in_period, panel_truth, report
from demolens.plans.report_views import parse_names
from demolens.sources import tables


def _passed(score: str, levels) -> F.Column:
    """The levels (two-digit text) that ``score`` passes, as an array; a user
    passes at most ``len(levels)`` of them."""
    arr = F.array(*[F.lit(int(t)) for t in levels])
    kept = F.filter(arr, lambda t: F.round(F.col(score), 6) > t / F.lit(100))
    return F.transform(kept, lambda t: F.lpad(t.cast("string"), 2, "0"))


def _some(*names: F.Column) -> F.Column:
    """The names that are not null, as an array."""
    return F.filter(F.array(*names), lambda name: name.isNotNull())


def latest_by_user(scores: DataFrame) -> DataFrame:
    """Per user of one month's scores, the latest ``age`` and ``gender`` prediction
    as structs of label and score, null when it is unusable."""

    def latest(attribute: str) -> F.Column:
        when = F.when(F.col("attribute") == attribute, F.col("scored_at"))
        return F.max_by(F.struct("label", "score"), when).alias(attribute)

    def usable(attribute: str) -> F.Column:
        label, score = F.col(f"{attribute}.label"), F.col(f"{attribute}.score")
        return F.when(label.isNotNull() & score.isNotNull() & ~F.isnan(score), F.col(attribute)).alias(attribute)

    return scores.groupBy("uid").agg(latest("age"), latest("gender")).select("uid", usable("age"), usable("gender"))


def segment_memberships(good: DataFrame, ratings: DataFrame, scores: DataFrame, tag: str, country: str = "us") -> DataFrame:
    """Member lists ``(filename, uid)`` of every segment family for one month.

    ``good`` are the month's good observations, ``ratings`` those of its report, ``scores``
    its model scores; ``tag`` is the month's YYMMDD.

    Observations and scores are each read once and meet by user.  Observations first shrink to
    one row per user, app and bracket.  Each of these names its own app segment; the first one of
    a user also names the segments that depend on the user as a whole.  The vote is a window over
    the user's rows, which can spill, so a user of very many apps is never held in one array."""
    declared = good.groupBy("uid", "bundle", "bracket").agg(F.max(F.col("country") == country).alias("local"))
    rated = ratings.where(F.col("rating").isNotNull()).select("bundle", "bracket", "rating")
    declared = declared.join(bounded_broadcast(rated), ["bundle", "bracket"], "left")
    user = Window.partitionBy("uid")
    rating = F.col("rating").cast("decimal(30,18)")
    sums = [F.sum(F.when(F.col("bracket") == b, rating)).over(user).alias(f"sum{b}") for b in BRACKETS]
    first = F.row_number().over(user.orderBy("bundle", "bracket")) == 1
    declared = declared.select("uid", "bundle", "bracket", first.alias("first"), F.max("local").over(user).alias("local"), *sums)
    best = F.greatest(*[vt.vote_code(round6(f"sum{b}").cast("double"), F.lit(b)) for b in BRACKETS])
    rows = declared.withColumn("code", best).join(latest_by_user(scores), "uid", "full")
    rows = rows.withColumns({"vote": vt.code_bracket("code"), "vote_score": vt.code_score("code")})

    def each_level(score: str, levels, *parts) -> F.Column:
        """A segment name for each level that the score passes; ``None`` among the parts stands for the level."""
        names = F.transform(_passed(score, levels), lambda t: F.concat_ws("_", *[t if p is None else p for p in parts]))
        return F.coalesce(names, F.array().cast("array<string>"))

    def profile_name(label: str, source: str, kept: F.Column) -> F.Column:
        return F.when(kept, segment_name("profile", F.col(label), F.lit(source)))

    def kept(attribute: str) -> F.Column:
        return round6(f"{attribute}.score") > sc.class_threshold(None, F.lit(attribute), f"{attribute}.label")

    by_vote = F.coalesce(round6("vote_score") > vt.DEFAULT_VOTE_THRESHOLD, F.lit(False))
    nothing = F.array().cast("array<string>")
    of_user = F.concat(
        each_level("age.score", MODEL_THRESHOLDS, F.lit("age"), F.col("age.label"), F.lit(tag), None),
        F.when(
            F.col("local"),
            each_level("gender.score", MODEL_THRESHOLDS, F.lit("gender"), F.lit(tag), F.col("gender.label"), F.lit(country), None),
        ).otherwise(nothing),
        each_level("vote_score", VOTE_THRESHOLDS, F.lit("label"), None, F.col("vote")),
        _some(
            profile_name("vote", "cs", by_vote),
            profile_name("age.label", "pred", ~by_vote & kept("age")),
            profile_name("gender.label", "pred", kept("gender")),
        ),
    )
    own = _some(F.when(F.col("bracket").isNotNull(), segment_name("bndle", F.col("bundle"), F.col("bracket"))))
    # A user without observations has only the row of the scores.
    is_first = F.coalesce("first", F.lit(True))
    return rows.select(F.explode(F.concat(own, F.when(is_first, of_user).otherwise(nothing))).alias("filename"), "uid")


def build_segment_memberships(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Member lists of the month's named segments, one row per (segment, user)."""
    ratings = bundle_ratings(report(spark, data_dir, report_file_for_period(period)))
    scores = tables.model_scores(spark, data_dir, period)
    return segment_memberships(good_in_period(spark, data_dir, period), ratings, scores, report_tag(period))


def matched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel users the validator stand-in can check: gender f or m and age 18 or more."""
    t = panel_truth(spark, data_dir)
    return t.where(F.col("true_gender").isNotNull() & F.col("true_bracket").isNotNull()).select(
        "uid", "true_gender", "true_bracket"
    )


def audit(members: DataFrame, known: DataFrame) -> DataFrame:
    """Each segment's gender and age mix among its checked members, in the
    report's 17-column layout.  Segments without a checked member get cnt 0
    and null shares.  One aggregate of 15 counters per segment; it is partial,
    so a very large segment is combined map-side."""
    j = members.join(known, "uid", "left")
    g, b = F.col("true_gender"), F.col("true_bracket")
    counts = j.groupBy("filename").agg(
        F.count("true_gender").alias("cnt"),
        F.count_if(g == "f").alias("nf"),
        F.count_if(g == "m").alias("nm"),
        *[F.count_if((g == "f") & (b == x)).alias(f"nf{x}") for x in BRACKETS],
        *[F.count_if((g == "m") & (b == x)).alias(f"nm{x}") for x in BRACKETS],
    )

    def within(n: str, of: str):
        return F.when(F.col("cnt") > 0, F.coalesce(safe_ratio(n, of), F.lit(0.0)))

    return counts.select(
        F.lit(None).cast("string").alias("app_id"),
        "filename",
        F.col("cnt").cast("bigint"),
        safe_ratio("nf", "cnt").alias("f"),
        safe_ratio("nm", "cnt").alias("m"),
        *[within(f"nf{x}", "nf").alias(f"f{x}") for x in BRACKETS],
        *[within(f"nm{x}", "nm").alias(f"m{x}") for x in BRACKETS],
    )


def audit_segments(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """The panel stand-in's report for the month's segments."""
    return audit(build_segment_memberships(spark, data_dir, period), matched_panel(spark, data_dir))


def panel_match_rate(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Share of each segment's members the panel can check."""
    members = build_segment_memberships(spark, data_dir, period)
    j = members.join(matched_panel(spark, data_dir).select("uid", F.lit(1).alias("hit")), "uid", "left")
    agg = j.groupBy("filename").agg(F.count("*").alias("members"), F.count("hit").alias("matched"))
    return agg.select(
        "filename", F.col("members").cast("bigint"), F.col("matched").cast("bigint"),
        safe_ratio("matched", "members").alias("match_rate"),
    )


def validator_reconciliation(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """The validator's reported accuracy of each segment against the panel
    stand-in's, for segments claiming a bracket or a gender."""

    def claimed(df: DataFrame) -> DataFrame:
        p = parse_names(df)
        cls = F.coalesce(F.col("bracket"), F.col("gender"))
        return p.where(cls.isNotNull()).select("filename", "cnt", own_class_share(cls).alias("acc"))

    rep = claimed(report(spark, data_dir, report_file_for_period(period))).select(
        "filename", F.col("cnt").alias("reported_cnt"), F.col("acc").alias("reported_accuracy")
    )
    pan = claimed(audit_segments(spark, data_dir, period)).select(
        "filename", F.col("cnt").alias("panel_cnt"), F.col("acc").alias("panel_accuracy")
    )
    return rep.join(pan, "filename").select(
        "filename", "reported_cnt", "panel_cnt", "reported_accuracy", "panel_accuracy",
        (F.col("panel_accuracy") - F.col("reported_accuracy")).alias("difference"),
    )


def sample_members(members: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """Uniform sample without replacement of ``min(n, size)`` members per segment.

    Every member gets a seeded pseudo-random key (a hash of seed, segment and
    uid) and each segment keeps its ``n`` smallest keys: all subsets of that
    size are equally likely, and the same seed gives the same sample.  The
    rank filter is planned as a window group limit, which trims each map
    partition to ``n`` rows per segment before the shuffle, so a segment with
    a third of all members does not land whole in one task.
    """
    keyed = members.withColumn("_k", F.xxhash64(F.lit(int(seed)), "filename", "uid"))
    w = Window.partitionBy("filename").orderBy("_k", "uid")
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).select("filename", "uid")


def sample_segment_members(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, n: int = 1000, seed: int = 0) -> DataFrame:
    """A seeded uniform sample of at most ``n`` members per segment for upload."""
    return sample_members(build_segment_memberships(spark, data_dir, period), n, seed)

