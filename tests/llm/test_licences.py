"""Licence notices among made-up lines."""

from __future__ import annotations

from demolens.llm.licences import NOTICES, find_licences


def test_notices_are_found_and_other_lines_are_not(spark):
    ordinary = ["The harvest was late that year and the barns stood empty.", "They said the bus would come, but it did not.", "a | b | c"]
    near = ["His driving licence had expired in May.", "She asked for permission to leave the room early."]
    texts = {i: "\n".join([ordinary[i % 3], near[i % 2], f"Line {i} of the story goes on and on."]) for i in range(60)}
    expected = set()
    for i, (family, own) in enumerate(NOTICES.items()):
        texts[100 + i] = f"{ordinary[0]}\n\n{own[0]}\nThe end."
        expected.add((100 + i, 2, family))
    texts[200] = "RELEASED under the mit license"
    expected.add((200, 0, "MIT"))
    rows = [*((i, t, "clash") for i, t in texts.items()), (300, None, ""), (301, "", ""), (None, "Nothing.", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family string")
    got = find_licences(docs).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == expected
    assert all(0 < r.chance <= 1 and 0.6 <= r.likeness <= 1 for r in got)


def test_notices_amid_long_paragraphs(spark):
    # Made-up words around each notice, different ones each time.
    fill = lambda a: " ".join(f"w{i * 7919 % 100_003}" for i in range(a, a + 150))
    notices = [(family, text) for family, own in NOTICES.items() for text in own]
    rows = [(i, f"{fill(400 * i)} {text} {fill(400 * i + 200)}") for i, (_, text) in enumerate(notices)]
    got = {r.doc_id: r.family for r in find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: family for i, (family, _) in enumerate(notices)}


def test_other_licences_are_no_known_family(spark):
    # Made up for the test: the Harbour License does not exist.
    texts = [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This work is licensed under the Eclipse Public License, version 2.0.",
        "Licensed under the Solderpad Hardware License, Version 2.0.",
        "Licensed under the Harbour License, Version 2.0.",
        "This project is licensed under the terms of the Harbour license.",
    ]
    assert find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect() == []


def test_notices_without_licensing_words(spark):
    rows = [(0, "Released under CC BY 4.0."), (1, "Some text.\nAvailable under CC BY-SA 4.0.")]
    got = find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in got} == {(0, 0, "CC-BY"), (1, 1, "CC-BY-SA")}


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
