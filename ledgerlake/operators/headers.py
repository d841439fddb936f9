"""Per-file header resolution for ledger filings.

Filers name the same column in many ways and in any order, so positions are
resolved per file from that file's own header, never by position across files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.functions.periods import period_quarter, period_year

# Accepted header spellings (trimmed, lower-cased) for each canonical field.
KEY_ALIASES = ("reg_ans", "registro_ans", "cd_operadora")
ACCOUNT_ALIASES = ("cd_conta_contabil", "cd_conta", "conta")
AMOUNT_ALIASES = ("vl_saldo_final", "saldo_final", "valor", "vl_saldo")
OPENING_ALIASES = ("vl_saldo_inicial",)
DESCRIPTION_ALIASES = ("descricao", "ds_conta", "nm_conta_contabil")

HEADER_POSITIONS = {
    "key_pos": KEY_ALIASES,
    "account_pos": ACCOUNT_ALIASES,
    "description_pos": DESCRIPTION_ALIASES,
    "opening_pos": OPENING_ALIASES,
    "amount_pos": AMOUNT_ALIASES,
}


def normalized_names(names):
    """Header names trimmed of blanks and lower-cased (a BOM is kept)."""
    return F.transform(names, lambda name: F.lower(F.trim(name)))


def leftmost_position(names, aliases) -> "F.Column":
    """1-based position of the leftmost name in ``aliases``, else null."""
    hits = F.transform(normalized_names(names),
                       lambda name, i: F.when(name.isin(*aliases), i + 1))
    return F.array_min(hits).cast("int")


def resolve_filing_headers(headers: DataFrame) -> DataFrame:
    """One row per file: where each canonical field sits, and the file's period.

    Output: ``source_file, key_pos, account_pos, description_pos, opening_pos,
    amount_pos, has_description, name_count, year, quarter``.  The table has
    one row per file, so it is small next to the lines it describes.
    """
    positions = [leftmost_position(F.col("names"), aliases).alias(name)
                 for name, aliases in HEADER_POSITIONS.items()]
    return headers.select(
        "source_file",
        *positions,
        F.size("names").alias("name_count"),
        period_year(F.col("source_file")).alias("year"),
        period_quarter(F.col("source_file")).alias("quarter"),
    ).withColumn("has_description", F.col("description_pos").isNotNull())
