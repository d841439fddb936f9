"""The corpus jobs: each applies one operator to a folder of tables, `tables_dir`."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.benchmark_leaks import benchmark_leaks
from ledgerlake.llm.language import id_bucket, train, with_language
from ledgerlake.llm.line_quality import line_quality
from ledgerlake.llm.mixing import mixed
from ledgerlake.llm.repeats import without_repeats
from ledgerlake.llm.sharding import sharded
from ledgerlake.llm.similar import similar_groups
from ledgerlake.llm.surrogates import with_surrogates
from ledgerlake.llm.token_counts import token_counts
from ledgerlake.sources.tables import read_table


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, n_shingles and the smallest doc_id that each document is linked to."""
    return similar_groups(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def benchmark_leak_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain, with their coverage."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur twice."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; a fifth of the ids is held out of the training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_bucket(F.col("doc_id")) == 0
    model = train(docs.where(~held_out))
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document in a reproducible shuffle over 16 shards."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharded(docs.withColumn("text", F.col("text_crc32").cast("string"))).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, and whether enough is left without shared lines."""
    judged = line_quality(read_table(spark, tables_dir, "documents")).drop("kept_text")
    return judged.select(*(c for c in judged.columns if c != "line_words"), "line_words")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of each document."""
    return token_counts(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, in the order of the mix."""
    docs = mixed(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["taken"])
    return docs.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.get("copies.finish", F.lit(0)).alias("finish")).orderBy(F.col("finish").asc_nulls_last(), "doc_id")


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced, keyed by the secret `spark.ledgerlake.surrogate.key`.

    Without that setting each call draws a key of its own, and its surrogates match no other call's.
    """
    key = spark.conf.get("spark.ledgerlake.surrogate.key", "") or secrets.token_hex(32)
    return with_surrogates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key)
