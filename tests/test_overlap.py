"""Shared users of apps, whatever the number of apps of a user."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from demolens.plans.overlap import shared_users


def test_users_of_many_apps_count_for_every_pair(spark):
    apps = {1: range(57), 2: range(50, 60), 3: [4], 4: []}
    rows = [(uid, f"app{i:02}", "18" if (uid * i) % 3 else "25") for uid, own in apps.items() for i in own]
    users, shared, agreeing = Counter(bundle for _, bundle, _ in rows), Counter(), Counter()
    for uid in apps:
        own = sorted((bundle, bracket) for u, bundle, bracket in rows if u == uid)
        for (a, x), (b, y) in combinations(own, 2):
            shared[a, b] += 1
            agreeing[a, b] += x == y
    frame = spark.createDataFrame(rows, "uid long, bundle string, bracket string")
    got = {tuple(r) for r in shared_users(frame, at_a_time=10).collect()}
    assert got == {(a, b, users[a], users[b], n, agreeing[a, b]) for (a, b), n in shared.items()}
    assert shared_users(frame.limit(0)).count() == 0
