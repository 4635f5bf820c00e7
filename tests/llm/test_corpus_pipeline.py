"""Stages of the corpus pipeline on odd rows: repeated ones, and those without an id or a text."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, drop_benchmark_leaks, drop_near_duplicates, encode_documents, keep_good_texts


def test_one_row_of_each_group_stays(spark):
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("oak", "elm", "ash", "fir", "yew")]
    rows = [
        (1, texts[0], "a"), (1, texts[0], "a"), (1, texts[0], "b"),  # repeated rows
        (3, texts[1], "a"), (2, texts[1], "a"), (None, texts[1], "a"),  # copies, one without an id
        (None, texts[2], "a"), (None, texts[2], "a"), (None, texts[3], None),  # no ids at all
        (1, texts[4], "a"),  # another text under a used id
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in got.collect()) == sorted(zip(texts, [1, 2, None, None, 1], strict=True))
    assert drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def made_up_folder(spark) -> str:
    """Benchmark items and quality labels, invented for the test."""
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([("i1", "one two three four five six seven eight nine ten"), ("i2", "odd item")], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_on_odd_rows(spark):
    folder = made_up_folder(spark)
    passage = " ".join(f"p{i}" for i in range(40))
    prose = lambda i: " ".join(f"{word}{i}" for word in ("Some", "plain", "words", "of", "text")) + "."
    rows = [(i, prose(i) if i % 2 else "$$ ## @@ !! " * 9, "x", 7) for i in range(40)]
    rows += [(50, None, "x", 7), (51, "", "x", 7), (None, prose(51), "x", 7), (52, f"begin {passage} end", "x", 7), (53, passage, "x", 7)]
    rows += [(54, "ONE two, three four five six seven eight nine ten!", "x", 7), (55, "an odd item", "x", 7), (1, prose(1), "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, n_chars long")
    docs = docs.withColumn("lang", F.lit("en")).withColumn("source", F.lit(None).cast("string"))
    kept = keep_good_texts(spark, docs, folder)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and set(range(1, 40, 2)) <= set(ids) and not set(range(0, 40, 2)) & set(ids) and ids.count(1) == 2
    assert drop_near_duplicates(spark, docs, folder).columns == docs.columns
    cut = cut_repeated_passages(spark, docs, folder)
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert texts[52] == "begin end" and texts[53] == texts[50] == "" and texts[3] == prose(3)
    clean = drop_benchmark_leaks(spark, docs, folder)
    assert clean.columns == docs.columns and clean.count() == len(rows) - 2
    assert not {54, 55} & {r.doc_id for r in clean.collect()}
    counts = {r.doc_id: r.n_tokens for r in encode_documents(spark, docs, folder).collect()}
    assert counts[50] == counts[51] == 0 < counts[1] and len(counts) == len({r[0] for r in rows})
    for stage in (keep_good_texts, drop_near_duplicates, cut_repeated_passages, drop_benchmark_leaks, encode_documents):
        assert stage(spark, docs.limit(0), folder).count() == 0
