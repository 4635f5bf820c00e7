"""Age brackets, genders and the share arithmetic of validator reports.

A report row holds a segment's gender split (``f``, ``m``) and the age split
within each gender (``f18`` .. ``f65``, ``m18`` .. ``m65``).  Summing gender
out gives the segment's share in bracket ``B``: ``f * fB + m * mB``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The six age brackets, named by their lower bound, youngest first:
# 18-24, 25-34, 35-44, 45-54, 55-64, 65 and over.
BRACKETS: tuple[str, ...] = ("18", "25", "35", "45", "55", "65")
# Gender classes of the profile.
GENDERS: tuple[str, ...] = ("f", "m")
# Label sources: clean supply (the app vote) and the model's prediction.
SOURCES: tuple[str, ...] = ("cs", "pred")

# Upper bound of each bracket (inclusive); the last one is open unless capped.
_UPPER = {"18": 24, "25": 34, "35": 44, "45": 54, "55": 64}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bracket_of_age(age: str | Column, max_age: int | None = 99) -> Column:
    """Bracket label of an age; null below 18 and above ``max_age``."""
    a = _col(age)
    expr = None
    for b in BRACKETS:
        lo = int(b)
        hi = _UPPER.get(b, max_age)
        cond = a >= lo if hi is None else (a >= lo) & (a <= hi)
        expr = F.when(cond, F.lit(b)) if expr is None else expr.when(cond, F.lit(b))
    return expr


def bracket_position(bracket: str | Column) -> Column:
    """Position 0..5 of a bracket label in youngest-first order; null otherwise."""
    pairs = []
    for i, b in enumerate(BRACKETS):
        pairs += [F.lit(b), F.lit(i)]
    return F.create_map(*pairs)[_col(bracket)]


def bracket_table(spark: SparkSession) -> DataFrame:
    """The six brackets with their positions, a fixed six-row dimension."""
    return spark.createDataFrame(
        [(b, i) for i, b in enumerate(BRACKETS)], "bracket string, position int"
    )


def age_share(bracket: str, prefix: str = "") -> Column:
    """Share of a segment in ``bracket`` over both genders: ``f*fB + m*mB``."""
    f, m = F.col(f"{prefix}f"), F.col(f"{prefix}m")
    return f * F.col(f"{prefix}f{bracket}") + m * F.col(f"{prefix}m{bracket}")


def own_class_share(cls: str | Column, prefix: str = "") -> Column:
    """Share of a segment in the class it claims: a bracket, or ``f``/``m``."""
    c = _col(cls)
    expr = F.when(c == "f", F.col(f"{prefix}f")).when(c == "m", F.col(f"{prefix}m"))
    for b in BRACKETS:
        expr = expr.when(c == b, age_share(b, prefix))
    return expr


def neighbour_rating(bracket: str | Column, share_of, weight: float = 0.2) -> Column:
    """Credibility of a declared bracket: own share plus ``weight`` times the
    shares of the adjacent brackets (the first and last have one neighbour).

    ``share_of`` maps a bracket label to the Column holding that bracket's share.
    """
    c = _col(bracket)
    expr = None
    for i, b in enumerate(BRACKETS):
        nbrs = [share_of(BRACKETS[j]) for j in (i - 1, i + 1) if 0 <= j < len(BRACKETS)]
        nsum = nbrs[0] if len(nbrs) == 1 else nbrs[0] + nbrs[1]
        value = share_of(b) + F.lit(weight) * nsum
        expr = F.when(c == b, value) if expr is None else expr.when(c == b, value)
    return expr
