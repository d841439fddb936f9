"""Preparation of a document table for training: five stages, each a table of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.llm.benchmark_leaks import without_leaks
from ledgerlake.llm.language import UNKNOWN, train, with_language
from ledgerlake.llm.mixing import in_mix_order, mixed
from ledgerlake.llm.sharding import sharded
from ledgerlake.llm.similar import one_of_each_group
from ledgerlake.sources.staging import staged
from ledgerlake.sources.tables import read_table

LANGUAGE_COLUMNS = ("lang_pred", "score", "surprise")
LEAST_LANGUAGE_SCORE = 0.5
MOST_SURPRISE = 2.5  # labelled texts, short and mixed ones included, stay below 2.3; other languages reach about 3


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents written in one of the labelled languages, whatever their own label says.

    Documents without letters and those in other languages go; without any label, all go.
    """
    own = {name: f"__tmp_own_{name}" for name in LANGUAGE_COLUMNS if name in docs.columns}
    found = with_language(docs.withColumnsRenamed(own), train(docs))
    fits = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE) & (F.col("surprise") <= MOST_SURPRISE)
    return found.where(fits).drop(*LANGUAGE_COLUMNS).withColumnsRenamed({new: name for name, new in own.items()}).select(docs.columns)


def different_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as the source weights ask for; a repeated document is repeated rows.

    A null source is a source; documents without words are in no mix. The result is sorted by the
    order of the mix.
    """
    own = {name: f"__tmp_own_{name}" for name in docs.columns if name not in ("doc_id", "text", "source")}
    mix = in_mix_order(mixed(docs.withColumnsRenamed(own)))
    return mix.select(*(F.col(own.get(name, name)).alias(name) for name in docs.columns))


def shuffled_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard and slot of each row."""
    return sharded(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", different_texts),
    ("benchmark leaks", unseen_benchmarks),
    ("source mix", weighted_sources),
    ("shards", shuffled_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
