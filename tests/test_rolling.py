"""Rolling reach against exact counts, after one load and after several."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from demolens.plans import rolling
from demolens.sources import tables
from tests.conftest import data_dir


def exact(rows) -> dict[tuple[str, dt.date], tuple[int, int, int]]:
    seen = defaultdict(lambda: defaultdict(set))
    for r in rows:
        if r.bundle and r.age is not None and 13 <= r.age <= 99:
            seen[r.bundle][r.seen_at.astimezone(dt.timezone.utc).date()].add(r.uid)
    last = max(day for days in seen.values() for day in days)
    out = {}
    for bundle, days in seen.items():
        for day in {d + dt.timedelta(i) for d in days for i in range(28)}:
            if day <= last:
                back = [days.get(day - dt.timedelta(i), set()) for i in range(28)]
                out[bundle, day] = tuple(len(set().union(*back[:n])) for n in (1, 7, 28))
    return out


def figures(df) -> dict:
    return {(r.bundle, r.day): (r.day_users, r.week_users, r.month_users) for r in df.collect()}


def test_equals_exact_counts_after_one_load_and_after_late_rows(spark):
    raw = tables.app_observations(spark, data_dir("odd"))
    expected = exact(raw.collect())
    assert figures(rolling.rolling_app_reach(spark, data_dir("odd"))) == expected
    out = tempfile.mkdtemp(prefix="run-")
    # Loads as they arrive, a gap of some weeks among them, then one of them again and rows that come late.
    late = F.xxhash64("uid") % 7 == 0
    parts = [("2025-10-01", "2025-11-03"), ("2025-12-01", "2026-09-01"), ("2025-12-01", "2026-09-01"), ("2025-11-03", "2025-12-01")]
    for first, end in parts:
        rolling.add_to_reach(raw.where(~late & (F.col("seen_at") >= first) & (F.col("seen_at") < end)), out)
    rolling.add_to_reach(raw.where(late), out)
    rolling.add_to_reach(raw.limit(0), out)
    assert figures(rolling._figures(spark, out).read()) == expected
