"""Jobs that repair keys, enrich lines from the registry, and check registry quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.formatting import brl_money, short_label
from ledgerlake.functions.keys import repair_key
from ledgerlake.functions.taxid import digits_valid, tax_id_digits, with_tax_id_validity
from ledgerlake.operators import reports
from ledgerlake.operators.enrich import enrich, unique_registry
from ledgerlake.plans import inputs
from ledgerlake.session import dataset_folder
from ledgerlake.sources.exports import (AGGREGATE_HEADER, ENRICHED_EXPORT_SCHEMA, ENRICHED_HEADER,
                                        read_csv, write_csv)
from ledgerlake.sources.staging import staged
from ledgerlake.sources.tables import OPERATOR_REGISTRY, read_table

ENRICHED_EXPORT_COLUMNS = ("entity_id", "year", "quarter", "amount", "tax_id", "legal_name",
                           "modality", "state", "tax_id_valid")


def enriched_export_path(spark: SparkSession, tables_dir: str) -> str:
    return dataset_folder(spark, tables_dir, "exports", "enriched")


def export_enriched(rows: DataFrame, path: str) -> None:
    write_csv(rows.select(*ENRICHED_EXPORT_COLUMNS), path, ENRICHED_HEADER)


def enrich_expense_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every expense line with registry attributes; writes the enriched CSV export."""
    rows = staged(inputs.enriched(spark, tables_dir), "enriched")
    export_enriched(rows, enriched_export_path(spark, tables_dir))
    return rows


def enrich_with_unique_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment with one registry row per key, so totals equal the lines' totals."""
    return enrich(inputs.consolidated(spark, tables_dir),
                  unique_registry(inputs.registry(spark, tables_dir)))


def total_by_name_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: total expenses per (legal name, state), largest first; writes the aggregate CSV."""
    totals = reports.total_by_name_state(inputs.valid_lines(spark, tables_dir),
                                         inputs.registry(spark, tables_dir))
    totals = staged(totals, "totals").orderBy(F.col("total").desc())
    write_csv(totals, dataset_folder(spark, tables_dir, "exports", "aggregate"), AGGREGATE_HEADER)
    return totals


def format_state_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name-and-state totals with Brazilian money text and a short name label."""
    totals = reports.total_by_name_state(inputs.valid_lines(spark, tables_dir),
                                         inputs.registry(spark, tables_dir))
    return totals.select("legal_name", "state", "total",
                         brl_money(F.col("total")).alias("total_brl"),
                         short_label(F.col("legal_name")).alias("short_name"))


def reload_enriched_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched export, then read it back with fixed types (tax ids stay text)."""
    path = enriched_export_path(spark, tables_dir)
    export_enriched(inputs.enriched(spark, tables_dir), path)
    back = read_csv(spark, path, ENRICHED_EXPORT_SCHEMA)
    return back.toDF(*ENRICHED_EXPORT_COLUMNS)


def validate_registry_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registry row with its tax-id digits and check-digit flag."""
    reg = read_table(spark, tables_dir, OPERATOR_REGISTRY)
    digits = reg.select("registro_operadora", "cnpj", tax_id_digits(F.col("cnpj")).alias("tax_id_digits"))
    return digits.withColumn("tax_id_valid", digits_valid(F.col("tax_id_digits")))


def registry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of registry health figures."""
    reg = read_table(spark, tables_dir, OPERATOR_REGISTRY)
    keyed = with_tax_id_validity(reg, "cnpj", "_valid") \
        .withColumn("_key", repair_key(F.col("registro_operadora")))
    per_key = keyed.filter(F.col("_key").isNotNull()).groupBy("_key").agg(F.count(F.lit(1)).alias("n"))
    key_stats = per_key.agg(F.count(F.lit(1)).alias("distinct_keys"),
                            F.count_if(F.col("n") > 1).alias("repeated_keys"))
    row_stats = keyed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_key").isNull()).alias("invalid_keys"),
        F.count_if(F.col("cnpj").isNull()).alias("null_tax_ids"),
        F.count_if(F.col("_valid")).alias("valid_tax_ids"),
    )
    distinct_rows = reg.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    figures = row_stats.unionByName(key_stats, allowMissingColumns=True) \
        .unionByName(distinct_rows, allowMissingColumns=True) \
        .agg(*[F.max(c).alias(c) for c in ("rows", "invalid_keys", "distinct_keys",
                                             "repeated_keys", "distinct_rows", "null_tax_ids",
                                             "valid_tax_ids")])
    return figures.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "invalid_keys", "distinct_keys", "repeated_keys")],
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        F.col("null_tax_ids").cast("bigint"), F.col("valid_tax_ids").cast("bigint"))


def duplicate_registry_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired keys held by several registry rows, with distinct rows and names."""
    reg = read_table(spark, tables_dir, OPERATOR_REGISTRY)
    keyed = reg.withColumn("entity_id", repair_key(F.col("registro_operadora"))) \
        .filter(F.col("entity_id").isNotNull())
    whole_row = F.struct(*[F.col(c) for c in reg.columns])
    stats = keyed.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.count_distinct("razao_social").alias("distinct_names"),
    )
    return stats.filter(F.col("rows") > 1)


def unmatched_operator_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key with expense lines but no registry row: line count and money."""
    lines = inputs.valid_lines(spark, tables_dir)
    known = inputs.registry(spark, tables_dir).select("entity_id")
    per_key = lines.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast("decimal(25,2)").alias("total"))
    return per_key.join(known, "entity_id", "left_anti")
