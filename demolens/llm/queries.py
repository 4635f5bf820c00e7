"""The operators of this package over a folder of tables, one function per query."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demolens.llm.benchmark_leaks import find_benchmark_leaks
from demolens.llm.byte_bpe import encode_texts
from demolens.llm.chats import render_chats
from demolens.llm.impact_index import highest_products
from demolens.llm.importance_sampling import resample_to_target
from demolens.llm.language_id import identify_language, learn_languages
from demolens.llm.licences import find_licences
from demolens.llm.quality_rules import learn_quality_rules
from demolens.llm.repeated_passages import remove_repeated_passages
from demolens.llm.simhash import simhash_groups
from demolens.llm.token_files import read_token_files, write_token_files
from demolens.llm.vector_search import nearest_vectors
from demolens.session import checkpoint_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words lost to passages of 35 words that occur elsewhere too."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=35).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that lie in benchmark passages of ten words, and whose they are."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_leaks(docs, _read(spark, data_dir, "benchmark"), window=10)
    return found.select(
        "document.doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Per document, digests of its byte-level BPE ids and of the bytes decoded from them."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, rank_file, decode=True).select(
        "document.doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash_groups(_read(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _held_out() -> Column:
    """The quarter of all documents that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the chance that its text is good, learnt from three quarters of the labels."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(docs, _read(spark, data_dir, "labels").where(~_held_out()))
    return docs.select("doc_id", _held_out().alias("held_out"), rules.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the language of its text, learnt from three quarters of the documents."""
    docs = _read(spark, data_dir, "documents")
    found = identify_language(docs.select("doc_id", "text"), learn_languages(docs.where(~_held_out())))
    return found.select("document.doc_id", "lang_pred", "score", "certain").withColumn("held_out", _held_out())


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document, its place and a digest of its ids, as read back from compressed files.

    The files go to a new folder of the checkpoint folder, which the cluster shares.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(_read(spark, data_dir, "documents"), folder, tokenizer_file, end_id=2)
    count = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, folder).select("doc_id", "start", count.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest_vectors(_read(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that no longer one continues, as training text."""
    return render_chats(_read(spark, data_dir, "conversations"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a document that is a licence notice, and of which family."""
    return find_licences(_read(spark, data_dir, "documents"))


def highest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten other vectors with the highest whole-number inner product, for every hundredth embedding."""
    return highest_products(_read(spark, data_dir, "embeddings"), "vec_id % 100 = 0", k=10, scale=1024)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how like the benchmark its words are, and its rank in a draw of a tenth that favours such documents."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    target = _read(spark, data_dir, "benchmark").select("text")
    drawn = resample_to_target(docs, target, percent=10, longest=1, buckets=10_000, least_words=20, seed=2024)
    return drawn.select("document.doc_id", "n_features", "weight", "score", "rank")
