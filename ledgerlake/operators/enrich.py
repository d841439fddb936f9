"""Enrichment: repaired keys, registry attributes, defaults and tax-id validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.functions.keys import repair_key
from ledgerlake.functions.taxid import with_tax_id_validity

# Attribute values for operators the registry does not know.
UNKNOWN_NAME = "DESCONHECIDO"
UNKNOWN_STATE = "IND"
UNKNOWN_MODALITY = "Desconhecida"

DEFAULTS = {"legal_name": UNKNOWN_NAME, "state": UNKNOWN_STATE, "modality": UNKNOWN_MODALITY}

REGISTRY_ATTRIBUTES = ("tax_id", "legal_name", "modality", "state", "tax_id_valid")

ENRICHED_COLUMNS = ("source_file", "line_no", "entity_id", "year", "quarter", "amount",
                    "tax_id", "legal_name", "modality", "state", "tax_id_valid")


def registry_attributes(registry: DataFrame) -> DataFrame:
    """Registry table to ``entity_id, tax_id, legal_name, modality, state, tax_id_valid``.

    Keys are repaired and invalid keys dropped; attribute values stay as given.
    The tax-id check runs here, once per registry row, instead of once per
    enriched line: it depends on nothing but the registry row.
    """
    attributes = registry.select(
        repair_key(F.col("registro_operadora")).alias("entity_id"),
        F.col("cnpj").alias("tax_id"),
        F.col("razao_social").alias("legal_name"),
        F.col("modalidade").alias("modality"),
        F.col("uf").alias("state"),
    ).filter(F.col("entity_id").isNotNull())
    return with_tax_id_validity(attributes, "tax_id")


def with_repaired_keys(lines: DataFrame) -> DataFrame:
    """Lines with ``entity_id`` repaired; lines whose key cannot be repaired are dropped."""
    return lines.withColumn("entity_id", repair_key(F.col("entity_id"))) \
        .filter(F.col("entity_id").isNotNull())


def with_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(value)) for name, value in DEFAULTS.items()})


def nulls_last_key(*names: str):
    """Struct that orders rows by ``names`` ascending with nulls last."""
    parts = []
    for name in names:
        parts += [F.col(name).isNull(), F.col(name)]
    return F.struct(*parts)


def unique_registry(attributes: DataFrame) -> DataFrame:
    """One registry row per key: the smallest by (legal_name, tax_id, modality, state).

    Text compares by code point and nulls sort last.  Partial aggregation keeps
    the shuffle at one row per key and task.
    """
    best = F.min(F.struct(
        nulls_last_key("legal_name", "tax_id", "modality", "state").alias("order"),
        *[F.col(c) for c in REGISTRY_ATTRIBUTES],
    )).alias("best")
    return attributes.groupBy("entity_id").agg(best) \
        .select("entity_id", *[F.col(f"best.{c}").alias(c) for c in REGISTRY_ATTRIBUTES])


def enrich(lines: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join of repaired lines to every registry row of their key.

    Repeated registry keys multiply lines; a line without a registry row gets
    one row with default name, state and modality.  ``tax_id_valid`` flags
    the check digits and never filters.
    """
    joined = with_repaired_keys(lines).join(attributes, "entity_id", "left")
    return with_defaults(joined) \
        .withColumn("tax_id_valid", F.coalesce(F.col("tax_id_valid"), F.lit(False))) \
        .select(*ENRICHED_COLUMNS)
