"""The app vote and its checks against the validator and the panel.

Per month, every (user, app, declared bracket) votes with the app's rating;
users whose top bracket scores above a threshold get a clean-supply age label.
The jobs here build the vote, sweep its threshold, and compare it with the
panel and with the earlier latest-declaration model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, age_share, bracket_position
from demolens.functions.dates import period_of_report_file, report_file_for_period
from demolens.functions.numeric import round6
from demolens.operators import scores as sc
from demolens.operators import vote as vt
from demolens.operators.curves import VOTE_THRESHOLDS, cumulative_by_level
from demolens.operators.joins import bounded_broadcast
from demolens.operators.ratings import bundle_ratings as rate_apps
from demolens.operators.ratings import panel_ratings as rate_apps_on_panel
from demolens.operators.stats import weighted_mean
from demolens.plans.common import (
    DEFAULT_PERIOD,
    DEFAULT_REPORT,
    good_in_period,
    clean_until_end_of,
    panel_truth,
    report,
)
from demolens.plans.report_views import parse_names
from demolens.sources import tables


def scores_for_period(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, ratings: DataFrame | None = None) -> DataFrame:
    """``(uid, bracket, score, votes)`` of a month, rated by that month's report
    unless ``ratings`` (``bundle, bracket, rating``) are given."""
    declared = vt.declarations(good_in_period(spark, data_dir, period, with_bracket=True))
    if ratings is None:
        ratings = rate_apps(report(spark, data_dir, report_file_for_period(period)))
    return vt.user_bracket_scores(declared, ratings)


def user_bracket_scores(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Per user and bracket, the summed ratings of the apps where the user
    declared that bracket, and how many apps voted."""
    return scores_for_period(spark, data_dir, period)


def assign_bracket(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, threshold: float | dict[str, float] = vt.DEFAULT_VOTE_THRESHOLD) -> DataFrame:
    """Clean-supply age label of every user whose winning bracket scores above
    ``threshold``: one for all brackets or one for each, such as
    ``threshold_map(vote_threshold_by_bracket(...))``."""
    return vt.assign_bracket(scores_for_period(spark, data_dir, period), threshold)


def threshold_map(chosen: DataFrame) -> dict[str, float]:
    """Thresholds by bracket from rows of ``bracket`` and ``threshold_pct``, at most one per bracket."""
    return {r.bracket: r.threshold_pct / 100 for r in chosen.select("bracket", "threshold_pct").collect()}


def segment_accuracy(report_rows: DataFrame) -> DataFrame:
    """The validator's accuracy of each vote segment: ``(bracket, threshold_pct, accuracy)``."""
    acc = F.lit(None).cast("double")
    for b in BRACKETS:
        acc = F.when(F.col("bracket") == b, age_share(b)).otherwise(acc)
    return parse_names(report_rows).where(F.col("family") == "vote").select(
        "bracket", "threshold_pct", acc.alias("accuracy")
    )


def label_threshold_curve(
    spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT, thresholds=VOTE_THRESHOLDS
) -> DataFrame:
    """Per bracket and rating threshold: users the vote labels, and the
    validator's accuracy of the matching ``label_T_B`` segment."""
    period = period_of_report_file(report_file)
    win = vt.winners(scores_for_period(spark, data_dir, period))
    cov = cumulative_by_level(
        win, ["bracket"], "score", thresholds, {"coverage": F.count("*")},
        key_values={"bracket": BRACKETS}, level_name="threshold_pct",
    )
    segs = segment_accuracy(report(spark, data_dir, report_file))
    return cov.join(segs, ["bracket", "threshold_pct"], "left").select(
        "bracket", "threshold_pct", "coverage", "accuracy"
    )


def vote_coverage_totals(spark: SparkSession, data_dir: str, report_file: str = DEFAULT_REPORT) -> DataFrame:
    """Users labelled by the vote at each threshold across brackets, with the
    coverage-weighted accuracy."""
    curve = label_threshold_curve(spark, data_dir, report_file)
    return curve.groupBy("threshold_pct").agg(
        F.sum("coverage").cast("bigint").alias("coverage"),
        weighted_mean("accuracy", "coverage").alias("accuracy"),
    )


def vote_accuracy_curve_panel(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, thresholds=VOTE_THRESHOLDS) -> DataFrame:
    """Labelled, panel-matched and correct users per bracket and threshold."""
    win = vt.winners(scores_for_period(spark, data_dir, period))
    truth = panel_truth(spark, data_dir).where(F.col("true_bracket").isNotNull()).select("uid", "true_bracket")
    checked = win.join(truth, "uid", "left")
    curve = cumulative_by_level(
        checked,
        ["bracket"],
        "score",
        thresholds,
        {
            "labelled": F.count("*"),
            "matched": F.count("true_bracket"),
            "correct": F.count_if(F.col("true_bracket") == F.col("bracket")),
        },
        key_values={"bracket": BRACKETS},
        level_name="threshold_pct",
    )
    return curve.select(
        "bracket", "threshold_pct", "labelled", "matched", "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("matched").cast("double")).alias("accuracy"),
    )


def vote_threshold_by_bracket(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD, floor: float = 0.75) -> DataFrame:
    """Per bracket, the rating threshold with the most vote labels whose panel
    accuracy still meets ``floor``; on a tie the lower threshold.  Brackets
    with no such threshold have no row."""
    curve = vote_accuracy_curve_panel(spark, data_dir, period)
    ok = curve.where(F.col("accuracy").isNotNull() & (F.round("accuracy", 6) >= F.lit(float(floor))))
    best = F.max(F.struct("labelled", (-F.col("threshold_pct")).alias("neg"), "threshold_pct", "accuracy"))
    return ok.groupBy("bracket").agg(best.alias("b")).select(
        "bracket", "b.threshold_pct", "b.labelled", "b.accuracy"
    )


def latest_declared_labels(good: DataFrame) -> DataFrame:
    """Each user's bracket from their latest declaration: latest ``seen_at``, then
    latest ``loaded_at``, then highest age.  A partial aggregate per uid."""
    last = F.max(F.struct("seen_at", "loaded_at", "age", "bracket", "bundle")).alias("l")
    return good.where(F.col("bracket").isNotNull()).groupBy("uid").agg(last).select(
        "uid", "l.bracket", "l.age", "l.bundle", "l.seen_at"
    )


def user_store_age_labels(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """The earlier model: every user labelled with the bracket of their latest
    age declaration in any app, seen up to the end of the month."""
    return latest_declared_labels(clean_until_end_of(spark, data_dir, period))


def _panel_check(labels: DataFrame, truth: DataFrame, model: str) -> DataFrame:
    j = labels.select("uid", "bracket").join(truth, "uid", "left")
    return j.agg(
        F.lit(model).alias("model"),
        F.count("*").alias("labelled"),
        F.count("true_bracket").alias("matched"),
        F.count_if(F.col("true_bracket") == F.col("bracket")).alias("correct"),
    )


def compare_label_models(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Coverage and panel accuracy of the latest-declaration model against the vote."""
    truth = panel_truth(spark, data_dir).where(F.col("true_bracket").isNotNull()).select("uid", "true_bracket")
    old = _panel_check(user_store_age_labels(spark, data_dir, period), truth, "latest_declared")
    new = _panel_check(assign_bracket(spark, data_dir, period), truth, "vote")
    both = old.unionByName(new)
    return both.select(
        "model",
        F.col("labelled").cast("bigint"),
        F.col("matched").cast("bigint"),
        F.col("correct").cast("bigint"),
        F.try_divide(F.col("correct").cast("double"), F.col("matched").cast("double")).alias("accuracy"),
    )


def unreachable_users(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Users the model scored in the month who have no usable age declaration,
    so the vote cannot label them."""
    scored = tables.model_scores(spark, data_dir, period).groupBy("uid").agg(
        F.count_distinct("attribute").cast("int").alias("scored_attributes")
    )
    declared = good_in_period(spark, data_dir, period, with_bracket=True).select("uid").distinct()
    return scored.join(declared, "uid", "left_anti")


def user_age_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who declared different brackets across apps in a month.

    Distinct brackets are counted through a six-bit mask (``bit_or``), so the
    aggregate needs only one distinct count (apps) and stays partial."""
    good = tables.app_observations(spark, data_dir)
    from demolens.operators.observations import good_rows

    rows = good_rows(good, with_bracket=True).select(
        "period", "uid", "bundle", bracket_position("bracket").alias("pos")
    )
    agg = rows.groupBy("period", "uid").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("pos"))).alias("mask"),
        F.count_distinct("bundle").alias("bundles"),
        F.min("pos").alias("lo"),
        F.max("pos").alias("hi"),
    )
    labels = F.array(*[F.lit(b) for b in BRACKETS])
    return agg.where(F.bit_count("mask") >= 2).select(
        "period",
        "uid",
        F.bit_count("mask").cast("int").alias("brackets"),
        F.col("bundles").cast("bigint"),
        F.element_at(labels, F.col("lo") + 1).alias("youngest"),
        F.element_at(labels, F.col("hi") + 1).alias("oldest"),
        (F.col("hi") - F.col("lo")).cast("int").alias("spread"),
    )


def bundle_accuracy_from_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, app and declared bracket: distinct declaring users, how many
    the panel can check (age 18 or more) and how many declared truly."""
    from demolens.operators.observations import good_rows

    rows = good_rows(tables.app_observations(spark, data_dir), with_bracket=True)
    members = rows.select("period", "bundle", "bracket", "uid").distinct()
    truth = panel_truth(spark, data_dir).where(F.col("true_bracket").isNotNull()).select("uid", "true_bracket")
    j = members.join(truth, "uid", "left")
    agg = j.groupBy("period", "bundle", "bracket").agg(
        F.count("*").alias("members"),
        F.count("true_bracket").alias("matched"),
        F.count_if(F.col("true_bracket") == F.col("bracket")).alias("correct"),
    )
    return agg.select(
        "period", "bundle", "bracket",
        F.col("members").cast("bigint"), F.col("matched").cast("bigint"), F.col("correct").cast("bigint"),
        F.try_divide(F.col("correct").cast("double"), F.col("matched").cast("double")).alias("accuracy"),
    )


def bundle_bracket_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app: how declared brackets map to panel-true brackets (distinct users)."""
    from demolens.operators.observations import good_rows

    rows = good_rows(tables.app_observations(spark, data_dir), with_bracket=True)
    members = rows.select("bundle", F.col("bracket").alias("declared_bracket"), "uid").distinct()
    truth = panel_truth(spark, data_dir).where(F.col("true_bracket").isNotNull()).select("uid", "true_bracket")
    return members.join(truth, "uid").groupBy("bundle", "declared_bracket", "true_bracket").agg(
        F.count("*").cast("bigint").alias("users")
    )


def panel_ratings(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """App ratings from panel-validated shares, by the same neighbour rule."""
    declared = vt.declarations(good_in_period(spark, data_dir, period, with_bracket=True))
    truth = panel_truth(spark, data_dir).where(F.col("true_bracket").isNotNull()).select("uid", "true_bracket")
    return rate_apps_on_panel(declared, truth)


def profile_source_conflicts(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Users whose clean-supply age label disagrees with a confident model prediction."""
    from demolens.plans.common import predictions

    cs = assign_bracket(spark, data_dir, period)
    pred = sc.threshold_predictions(predictions(spark, data_dir, period)).where(F.col("attribute") == "age")
    j = cs.select("uid", F.col("bracket").alias("cs_bracket"), F.col("score").alias("cs_score")).join(
        pred.select("uid", F.col("label").alias("pred_bracket"), F.col("score").alias("pred_score")), "uid"
    )
    return j.where(F.col("cs_bracket") != F.col("pred_bracket")).select(
        "uid", "cs_bracket", "cs_score", "pred_bracket", "pred_score",
        F.abs(bracket_position("cs_bracket") - bracket_position("pred_bracket")).cast("int").alias("gap"),
    )


def _month_view(spark: SparkSession, data_dir: str, period, other_period, threshold: float) -> DataFrame:
    """Per user with a declaration in the month: the vote's label, whether any
    declared app is rated, and whether the other month's ratings would label them.

    Both sets of ratings are summed in one pass over the month's declarations."""
    own, other = (
        rate_apps(report(spark, data_dir, report_file_for_period(p))).select("bundle", "bracket", F.col("rating").alias(name))
        for p, name in ((period, "own"), (other_period, "other"))
    )
    ratings = own.join(other, ["bundle", "bracket"], "full")
    declared = vt.declarations(good_in_period(spark, data_dir, period, with_bracket=True))
    total = lambda c: round6(F.sum(F.col(c).cast("decimal(30,18)"))).cast("double")
    scores = declared.join(bounded_broadcast(ratings), ["bundle", "bracket"], "left").groupBy("uid", "bracket").agg(
        total("own").alias("own"), total("other").alias("other")
    )
    best = scores.groupBy("uid").agg(F.max(vt.vote_code("own")).alias("own"), F.max(vt.vote_code("other")).alias("other"))
    passes = lambda c: F.coalesce(round6(vt.code_score(c)) > F.lit(float(threshold)), F.lit(False))
    return best.select(
        "uid",
        F.when(passes("own"), vt.code_bracket("own")).alias("label"),
        F.col("own").isNotNull().alias("rated"),
        passes("other").alias("other_labels"),
    )


def explain_coverage_change(
    spark: SparkSession, data_dir: str, old_period="2025-11-01", new_period=DEFAULT_PERIOD, threshold: float = vt.DEFAULT_VOTE_THRESHOLD
) -> DataFrame:
    """Users the vote labels in both months (``kept``), in the old one only
    (``lost``) or the new one only (``gained``), by bracket, with the cause.

    The cause lies in the month without the label, and is the first that holds:
    ``no_declaration``; ``unrated`` (no declared app has a rating); ``ratings``
    (the other month's ratings would give a label); else ``declarations``."""
    old, new = (
        _month_view(spark, data_dir, p, q, threshold).select("uid", F.struct("label", "rated", "other_labels").alias(name))
        for p, q, name in ((old_period, new_period, "old"), (new_period, old_period, "new"))
    )
    had, has = F.col("old.label").isNotNull(), F.col("new.label").isNotNull()
    without = F.when(had, F.col("new")).otherwise(F.col("old"))
    cause = (
        F.when(had & has, F.lit(None))
        .when(without.isNull(), "no_declaration")
        .when(~without["rated"], "unrated")
        .when(without["other_labels"], "ratings")
        .otherwise("declarations")
    )
    change = F.when(had & has, "kept").when(had, "lost").otherwise("gained")
    return old.join(new, "uid", "full").where(had | has).groupBy(
        change.alias("change"), F.coalesce("old.label", "new.label").alias("bracket"), cause.alias("cause")
    ).agg(F.count("*").alias("users"))
