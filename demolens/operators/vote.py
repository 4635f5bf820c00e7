"""The app vote: clean-supply age labels from rated app declarations.

Each distinct (user, app, declared bracket) votes once with the app's rating
for that bracket.  A user's score for a bracket is the sum of its votes; the
winner is the bracket with the highest score (the younger one on a tie), and
the user is labelled when the winner's score is strictly above a threshold.
A winner that fails the threshold does not fall back to the runner-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS, bracket_position
from demolens.functions.numeric import round6
from demolens.operators.joins import bounded_broadcast

DEFAULT_VOTE_THRESHOLD = 0.66


def declarations(good: DataFrame) -> DataFrame:
    """Distinct ``(uid, bundle, bracket)`` of good bracketed rows.

    The distinct is a hash aggregate whose partial step runs before the
    shuffle, so a user or app with very many sightings collapses map-side."""
    return good.where(F.col("bracket").isNotNull()).select("uid", "bundle", "bracket").distinct()


def user_bracket_scores(declared: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(uid, bracket, score, votes)``: summed ratings of the apps in which the
    user declared the bracket, rounded to six decimals.

    Ratings are summed as exact decimals so that the result does not depend
    on the order rows meet in; pairs without a rating (or with a null one) do
    not vote.
    """
    rated = ratings.where(F.col("rating").isNotNull()).select("bundle", "bracket", "rating")
    votes = declared.join(bounded_broadcast(rated), ["bundle", "bracket"])
    return votes.groupBy("uid", "bracket").agg(
        round6(F.sum(F.col("rating").cast("decimal(30,18)"))).cast("double").alias("score"),
        F.count("*").alias("votes"),
    )


def vote_code(score: str | Column, bracket: str | Column = "bracket") -> Column:
    """A bracket's score (a multiple of 1e-6) and the bracket packed into one long
    that orders by score, then by youth: ``score * 1e6 * 8 + (7 - position)``."""
    score = F.col(score) if isinstance(score, str) else score
    return F.round(score * F.lit(1_000_000)).cast("long") * F.lit(8) + (F.lit(7) - bracket_position(bracket))


def code_bracket(code: str) -> Column:
    labels = F.array(*[F.lit(b) for b in BRACKETS])
    return F.element_at(labels, (F.lit(8) - F.pmod(F.col(code), F.lit(8))).cast("int"))


def code_score(code: str) -> Column:
    return F.floor(F.col(code) / F.lit(8)) / F.lit(1_000_000.0)


def winners(scores: DataFrame) -> DataFrame:
    """Each user's top bracket and its score; ties go to the younger bracket.

    ``max`` of a packed long is a hash aggregate with a fixed-width buffer, combined
    map-side, so a user with very many votes never needs a sort."""
    best = scores.groupBy("uid").agg(F.max(vote_code("score")).alias("code"))
    return best.select("uid", code_bracket("code").alias("bracket"), code_score("code").alias("score"))


def assign_bracket(scores: DataFrame, threshold: float | dict[str, float] = DEFAULT_VOTE_THRESHOLD) -> DataFrame:
    """Users whose winning score, rounded to six decimals, is strictly above ``threshold``.

    ``threshold`` may name one for each bracket; brackets it lacks have the default."""
    if isinstance(threshold, dict):
        own = F.create_map(*[x for b in BRACKETS for x in (F.lit(b), F.lit(float(threshold.get(b, DEFAULT_VOTE_THRESHOLD))))])
        return winners(scores).where(round6("score") > own[F.col("bracket")])
    return winners(scores).where(round6("score") > F.lit(float(threshold)))
