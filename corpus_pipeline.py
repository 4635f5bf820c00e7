"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Every stage takes the session, the documents that the stage before it kept and the folder of
tables, and returns a DataFrame. ``run`` writes each result as Parquet and reads it back for the
next stage, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.llm.benchmark_leaks import find_benchmark_leaks
from demolens.llm.byte_bpe import encode_texts
from demolens.llm.quality_rules import learn_quality_rules
from demolens.llm.repeated_passages import remove_repeated_passages
from demolens.llm.simhash import simhash_groups
from demolens.operators.lineage import materialize
from demolens.session import checkpoint_dir

GOOD = 0.7  # least quality score of a document that is kept


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text the learnt quality rules reject.

    Null and empty texts are scored like any other. Repeated rows stay or go together.
    """
    rules = learn_quality_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(rules.score(F.col("text")) >= GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, if any has one.

    Rows are told apart by id and content, so repeated ids and null ones count as copies too.
    """
    # A name that no column has, as those of the documents are to stay.
    key = "_".join(["row", *docs.columns])
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.md5("text").alias("text"), F.xxhash64(*docs.columns).alias("all"))
    groups = simhash_groups(docs.select(row.alias("doc_id"), "text"), shingle=4, distance=4)
    first = F.col("doc_id") == F.col("component_id")
    copied = groups.groupBy(F.col("doc_id").alias(key), first.alias("first")).count().where("not first or count > 1")
    copied = materialize(copied.select(key, "first"))
    docs = docs.withColumn(key, row)
    once = docs.join(copied, key, "left_anti").drop(key)
    repeated = copied.where("first")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, key, "left_semi").dropDuplicates([key]).drop(key))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages of 35 words that occur more than once; other texts stay as they are.

    Null texts become empty. Every row stays, if without text: repeated rows lose all passages.
    """
    found = remove_repeated_passages(docs, window=35)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return found.select("document.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row from a benchmark, or a whole shorter item.

    Null and empty texts hold none. Repeated rows stay or go together.
    """
    found = find_benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=10)
    return found.where(F.size("hit_words") == 0).select("document.*", "text").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's byte-level BPE ids; none for null and empty texts. Every row stays."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(docs, rank_file)
    return encoded.select("document.doc_id", "document.lang", "document.source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; results are kept in a new folder of the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
