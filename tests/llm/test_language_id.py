"""Language identification on documents it did not learn from, and on odd texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from demolens.llm.language_id import identify_language, learn_languages
from demolens.llm.queries import languages


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null")
    got = languages(spark, folder).where("held_out").join(docs, "doc_id").withColumn("long", F.length("text") >= 40)
    right = got.groupBy("long").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).collect()
    rates = {r[0]: r[1] for r in right}
    assert rates[True] > 0.995 and rates[False] > 0.6, rates


def test_dictionaries_hold_whole_texts(spark):
    long = " ".join(f"a{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600))
    rows = [(i, f"{long} end", "en") for i in range(9)] + [(20, long * 9, "de"), (21, long * 8, "de"), (22, long, None)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string")
    learnt = learn_languages(docs, size=3 * len(long))
    assert learnt["en"].decode() == f"{long} end {long} end" and learnt["de"].decode() == long * 8


def test_odd_texts(spark):
    english, german = "the cat and the dog went over there with them ", "der Hund und die Katze gingen nicht dorthin "
    rows = [(1, english * 9, "en", 1), (2, english, "en", 1), (3, german * 9, "de", 1), (4, None, "fr", 1), (5, "12 !", None, 1)]
    rows += [(6, "", "en", 1), (7, "Der HUND und die KATZE!", None, 1), (8, "over there with them " * 9000, None, 1), (None, "über", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    learnt = learn_languages(docs.where("doc_id < 7"))
    assert list(learnt) == ["en", "de"]
    got = {r.document.doc_id: r for r in identify_language(docs, learnt).collect()}
    assert [got[i].lang_pred for i in (1, 3, 4, 5, 6, 7, 8)] == ["en", "de", "und", "und", "und", "de", "en"]
    assert got[7].certain and not got[5].certain and all(0 <= r.score <= 1 for r in got.values())
    assert got[1].document.score == 1
    assert {r.lang_pred for r in identify_language(docs, learn_languages(docs.limit(0))).collect()} == {"und"}
    assert identify_language(docs.limit(0), learnt).count() == 0
