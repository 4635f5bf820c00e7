"""Segment names: the composite keys of validator reports.

Families (``B`` a bracket, ``G`` f or m, ``T`` a two-digit threshold in percent,
``D`` a YYMMDD date, ``C`` a two-letter country, ``S`` cs or pred)::

    bndle_<bundle>_B      users who declared bracket B in an app
    age_B_samp            training sample of bracket B
    age_demo_D_C          the population
    age_B_D_T             model age B with score above T/100
    gender_D_G_C_T        model gender G with score above T/100
    label_T_B             app-vote winners B with score above T/100
    profile_B_S           published age profile by bracket and source
    profile_G_S           published gender profile by gender and source
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demolens.functions.brackets import BRACKETS as BRACKET_LABELS

_B = "(18|25|35|45|55|65)"
_G = "([fm])"
_T = "([0-9]{2})"
_D = "([0-9]{6})"
_C = "([a-z]{2})"
_S = "(cs|pred)"

# Whole-name patterns per family, with the fields each capture group holds.
FAMILY_PATTERNS: dict[str, tuple[str, tuple[str, ...]]] = {
    "bndle": (f"^bndle_(.+)_{_B}$", ("bundle", "bracket")),
    "sample": (f"^age_{_B}_samp$", ("bracket",)),
    "population": (f"^age_demo_{_D}_{_C}$", ("report_date", "country")),
    "age_pred": (f"^age_{_B}_{_D}_{_T}$", ("bracket", "report_date", "threshold_pct")),
    "gender_pred": (
        f"^gender_{_D}_{_G}_{_C}_{_T}$",
        ("report_date", "gender", "country", "threshold_pct"),
    ),
    "vote": (f"^label_{_T}_{_B}$", ("threshold_pct", "bracket")),
    "profile_age": (f"^profile_{_B}_{_S}$", ("bracket", "source")),
    "profile_gender": (f"^profile_{_G}_{_S}$", ("gender", "source")),
}

FIELDS = ("bracket", "gender", "report_date", "country", "threshold_pct", "bundle", "source")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _typed(field: str, text: Column) -> Column:
    if field == "report_date":
        return F.try_to_date(F.concat(F.lit("20"), text), "yyyyMMdd")
    if field == "threshold_pct":
        return text.cast("int")
    return text


def segment_fields(name: str | Column) -> dict[str, Column]:
    """Typed key columns of a segment name: ``family`` plus every field in
    ``FIELDS``.  A name that matches no family (or carries an impossible date)
    gets nulls everywhere."""
    n = _col(name)
    per_family = {}
    for fam, (pattern, fields) in FAMILY_PATTERNS.items():
        values = {f: _typed(f, F.regexp_extract(n, pattern, i + 1)) for i, f in enumerate(fields)}
        ok = n.rlike(pattern)
        if "report_date" in values:
            ok = ok & values["report_date"].isNotNull()
        per_family[fam] = (ok, values)

    def pick(field: str | None) -> Column:
        expr = None
        for fam, (ok, values) in per_family.items():
            if field is None:
                v = F.lit("profile" if fam.startswith("profile") else fam)
            elif field in values:
                v = values[field]
            else:
                continue
            expr = F.when(ok, v) if expr is None else expr.when(ok, v)
        return expr

    out = {"family": pick(None)}
    for field in FIELDS:
        out[field] = pick(field)
    out["report_date"] = out["report_date"].cast("date")
    out["threshold_pct"] = out["threshold_pct"].cast("int")
    return out


def extract_app_bundle(name: str | Column) -> Column:
    """App bundle inside an app segment name: the name without its first six
    (``bndle_``) and last three (``_B``) characters."""
    n = _col(name)
    return n.substr(F.lit(7), F.greatest(F.length(n) - 9, F.lit(0)))


def app_segment_bracket(name: str | Column) -> Column:
    """Bracket an app segment claims: its last two characters, when a bracket."""
    n = _col(name)
    tail = n.substr(F.length(n) - 1, F.lit(2))
    return F.when(tail.isin(*BRACKET_LABELS), tail)


def segment_name(*parts: str | Column) -> Column:
    """Join name parts with ``_`` (text parts are literals); the inverse of the
    family patterns, used to name the segments sent to the validator."""
    return F.concat_ws("_", *[F.lit(p) if isinstance(p, str) else p for p in parts])
