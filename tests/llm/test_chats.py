"""Chat rendering against a comparison of all conversations. All turns are made up."""

from __future__ import annotations

import random

from demolens.llm.chats import render_chats


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    chats: dict[int, list[tuple[str, str]]] = {}
    for i in range(120):
        start = list(chats[rng.randrange(i)]) if i and rng.random() < 0.7 else []
        start = start[: rng.randint(0, len(start))]
        chats[i] = start + [(rng.choice(["user", "assistant"]), rng.choice("abc")) for _ in range(rng.randint(1, 3))]
    rows = [(i, t, r, x, "clash") for i, own in chats.items() for t, (r, x) in enumerate(own)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows + rows[:50], "conv_id long, turn int, role string, text string, place string")
    got = {r.conv_id: (r.n_turns, r.n_copies, r.chat) for r in render_chats(frame, "<", ">", "|").collect()}
    expected = {}
    for i, own in chats.items():
        same = [j for j, x in chats.items() if x == own]
        if i == min(same) and not any(len(x) > len(own) and x[: len(own)] == own for x in chats.values()):
            expected[i] = (len(own), len(same), "".join(f"<{r}>{t}|" for r, t in own))
    assert got == expected


def test_odd_rows(spark):
    rows = [(1, 0, None, "hi"), (1, None, "user", "later"), (1, 1, "user", None), (None, 0, "user", "x"), (2, 0, "user", ""), (2, 0, "user", "")]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r.chat for r in render_chats(frame, "[", "]", ";").collect()}
    assert got == {1: "[unknown]hi;[user]later;", 2: "[user];"}
    assert render_chats(frame.limit(0)).count() == 0
