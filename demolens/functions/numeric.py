"""Numeric helpers: NaN handling, guarded ratios and threshold comparisons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null so that aggregates skip it and comparisons fail."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def round6(c: str | Column) -> Column:
    """Round to six decimals, the precision scores and shares are compared at."""
    return F.round(_col(c), 6)


def above_level(value: str | Column, level_pct: int | Column) -> Column:
    """True when ``value`` rounded to six decimals is strictly above ``level_pct``/100.

    Rounding first makes a value that sits on a level (for example 0.70 stored as
    0.7000000000000001) fail the test instead of depending on float noise.  A null
    value never passes.
    """
    lvl = F.lit(level_pct) if isinstance(level_pct, int) else level_pct
    return F.coalesce(round6(value) > lvl / F.lit(100), F.lit(False))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when the denominator is zero or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
