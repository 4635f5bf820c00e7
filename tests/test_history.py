"""Label history, added month by month, against spans found from all months at once."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from demolens.plans import history, profile
from tests.conftest import data_dir

LABELS = "uid long, attribute string, label string, source string"


def by_hand(months: dict[dt.date, list[tuple]]) -> set[tuple]:
    spans: dict[tuple, list] = {}
    for month, rows in sorted(months.items()):
        for uid, attribute, label, source in rows:
            own = spans.setdefault((uid, attribute), [])
            if not own or own[-1][:2] != (label, source):
                own.append((label, source, month))
    ends = lambda own: [x[2] for x in own[1:]] + [None]
    return {(*key, *span, end) for key, own in spans.items() for span, end in zip(own, ends(own), strict=True)}


def test_months_added_one_by_one(spark):
    rng = random.Random(3)
    months = {}
    for m in (7, 8, 9, 11, 12):
        pairs = [(u, a) for u in range(40) for a in ("age", "gender") if rng.random() < 0.7]
        months[dt.date(2025, m, 1)] = [(u, a, rng.choice("xy"), rng.choice(["cs", "pred"])) for u, a in pairs]
    months[dt.date(2025, 10, 1)] = []
    table = history.history_table(spark, tempfile.mkdtemp(prefix="run-"))
    assert history.read_history(table).count() == 0
    for month in sorted(months):
        history.add_month(table, spark.createDataFrame(months[month], LABELS), month)
    got = [tuple(r) for r in history.read_history(table).collect()]
    assert len(got) == len(set(got)) and set(got) == by_hand(months)
    last = max(months)
    months[last] = months[last][::2]
    for _ in range(2):  # a restated last month replaces the old one
        history.add_month(table, spark.createDataFrame(months[last], LABELS), last)
        assert {tuple(r) for r in history.read_history(table).collect()} == by_hand(months)


def test_only_new_months_are_computed(spark, monkeypatch):
    computed, merge = [], profile.merge_profile
    monkeypatch.setattr(history, "merge_profile", lambda spark, d, month: computed.append(month) or merge(spark, d, month))
    out, d = tempfile.mkdtemp(prefix="run-"), data_dir("sf0.001")
    first = {tuple(r) for r in history.profile_history(spark, d, out).collect()}
    assert len(computed) == 3
    assert {tuple(r) for r in history.profile_history(spark, d, out).collect()} == first and len(computed) == 3
    assert {tuple(r) for r in history.profile_history(spark, d, out, since="2025-12-01").collect()} == first
    assert [str(m) for m in computed[3:]] == ["2025-12-01"]
    published = [tuple(r) for r in history.tables.published_profile(spark, d).select(*LABELS.split()[::2]).collect()]
    months = {dt.date(2025, 9, 1): published}
    months |= {m: [tuple(r) for r in merge(spark, d, m).collect()] for m in computed[:3]}
    assert first == by_hand(months)
