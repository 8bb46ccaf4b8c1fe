"""One job per operator over a tables folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (
    decontamination, fill_in_middle, filter_audit, language_model, main_text, mixing, near_duplicates, passages,
    quality, repeats, sharding, similarity_join, token_counts,
)

SHARDS = 8


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of eight, its place there, and its shard once a ninth is added."""
    tree = sharding.even_tree(SHARDS)
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), tree).alias("shard"),
        sharding.shard_of(F.col("doc_id"), sharding.with_own_region(tree, SHARDS)).alias("grown_shard"))
    return sharding.shard_slots(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 1024 tokens.

    The vocabulary file is looked up in the folder that TOKENIZER_DIR names.
    """
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"),
                                     os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of sources weighing 5, 2, 1 (repeating) takes."""
    return mixing.copies_to_take(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def remove_earlier_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier document has."""
    return repeats.kept_digest(repeats.repeated_spans(_table(spark, tables_dir, "documents"), length=50))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a bigram model of the documents outside a held-out tenth."""
    return language_model.score_texts(_table(spark, tables_dir, "documents"))


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document among those that share nine tenths of their three-word shingles."""
    return similarity_join.similar_texts(_table(spark, tables_dir, "documents"), words=3, similar=90)


def measure_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition of every document, and whether the quality rules keep it."""
    return quality.measure(_table(spark, tables_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document and benchmark item that share a passage."""
    return decontamination.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.main_text(_table(spark, tables_dir, "pages"))


def find_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passages that each document shares with an earlier one, which keeps them."""
    found = passages.shared_passages(_table(spark, tables_dir, "documents"))
    n_words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return found.select("doc_id", "kept_doc_id", F.array_min("spans")["first_word"].alias("first_word"),
                        F.array_max("spans")["end_word"].alias("end_word"), "n_paragraphs", n_words.alias("n_words"), "spans")


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document becomes a fill-in-the-middle example, with digests of it and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(fill_in_middle.restored(F.col("output"), F.col("form")), "UTF-8"), 256).alias("restored_sha256"))


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove per language, for every order in which they may run."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document among those that share 85% of their three-word shingles, and which one of it stays."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=3, similar=85)
