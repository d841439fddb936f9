"""Shared building blocks of the jobs: each one is a lazy DataFrame over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators.consolidate import consolidate, expense_lines
from ledgerlake.operators.enrich import (enrich, registry_attributes, unique_registry,
                                         with_defaults, with_repaired_keys)
from ledgerlake.operators.headers import resolve_filing_headers
from ledgerlake.operators.star import entity_dimension, fact_of_lines
from ledgerlake.sources.tables import (FILING_HEADERS, FILING_ROWS, OPERATOR_REGISTRY,
                                       read_table)


def resolved_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_filing_headers(read_table(spark, tables_dir, FILING_HEADERS))


def filing_expense_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept expense lines of the tokenised filings, with raw key and amount text."""
    return expense_lines(read_table(spark, tables_dir, FILING_ROWS),
                         resolved_headers(spark, tables_dir))


def consolidated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consolidate(read_table(spark, tables_dir, FILING_ROWS),
                       resolved_headers(spark, tables_dir))


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows with repaired keys and canonical attribute names."""
    return registry_attributes(read_table(spark, tables_dir, OPERATOR_REGISTRY))


def valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_repaired_keys(consolidated(spark, tables_dir))


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich(consolidated(spark, tables_dir), registry(spark, tables_dir))


def dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The operator dimension; keys are repaired once each, not on every line."""
    filed = consolidated(spark, tables_dir).select("entity_id").distinct()
    return entity_dimension(with_repaired_keys(filed), registry(spark, tables_dir))


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension's attributes of every registered key, without reading the ledger.

    Reports left-join it, so keys that the registry does not know get the defaults.
    """
    return unique_registry(with_defaults(registry(spark, tables_dir)))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_of_lines(consolidated(spark, tables_dir), registry(spark, tables_dir))
