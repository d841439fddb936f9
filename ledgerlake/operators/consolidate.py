"""Consolidation: tokenised ledger lines to typed expense lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlake.functions.amounts import null_if_missing, parse_brl_amount

# A line is an expense when its description mentions one of these, in any case.
EXPENSE_KEYWORDS = ("EVENTO", "SINISTRO", "DESPESA")

CONSOLIDATED_COLUMNS = ("source_file", "line_no", "entity_id", "year", "quarter", "amount")


def is_blank_line(fields) -> "F.Column":
    return (F.size(fields) == 1) & (F.get(fields, 0) == F.lit(""))


def tokenised_lines(rows: DataFrame, resolved_headers: DataFrame) -> DataFrame:
    """Lines that survive the shape rules, with their canonical fields as text.

    ``rows`` has ``source_file, line_no, fields``; ``resolved_headers`` comes
    from :func:`ledgerlake.operators.headers.resolve_filing_headers`.  Files
    whose name carries no period are left without a name to join by: as a
    filter, Spark would repeat the test of the name on every line.  Blank lines
    and lines with more fields than header names are dropped; missing trailing
    fields read as null.
    """
    has_period = F.col("year").isNotNull() & F.col("quarter").isNotNull()
    files = resolved_headers.withColumn("source_file", F.when(has_period, F.col("source_file")))
    joined = rows.select("source_file", "line_no", "fields").join(files, "source_file")
    fields = F.col("fields")
    kept = joined.filter(~is_blank_line(fields) & (F.size(fields) <= F.col("name_count")))

    def field(position: str):
        return null_if_missing(F.get(fields, F.col(position) - 1))

    return kept.select(
        "source_file",
        F.col("line_no").cast("bigint").alias("line_no"),
        "year",
        "quarter",
        "has_description",
        F.col("amount_pos").isNotNull().alias("has_amount"),
        field("key_pos").alias("entity_id"),
        field("account_pos").alias("account"),
        field("description_pos").alias("description"),
        field("amount_pos").alias("amount_text"),
        field("opening_pos").alias("opening_text"),
    )


def is_expense(description, keywords=EXPENSE_KEYWORDS) -> "F.Column":
    any_word = "|".join(rf"\Q{word}\E" for word in keywords)  # one pattern, so that the text is put in capitals once
    return F.coalesce(F.upper(description).rlike(any_word), F.lit(False))


def keep_expense_lines(lines: DataFrame, keywords=EXPENSE_KEYWORDS) -> DataFrame:
    """Files with a description column keep expense lines; others keep every line."""
    return lines.filter(~F.col("has_description") | is_expense(F.col("description"), keywords))


def expense_lines(rows: DataFrame, resolved_headers: DataFrame,
                  keywords=EXPENSE_KEYWORDS) -> DataFrame:
    """Kept expense lines with raw key and amount text plus the parsed amount."""
    lines = keep_expense_lines(tokenised_lines(rows, resolved_headers), keywords)
    return lines.withColumn("amount", parse_brl_amount(F.col("amount_text")))


def consolidate(rows: DataFrame, resolved_headers: DataFrame,
                keywords=EXPENSE_KEYWORDS) -> DataFrame:
    """Typed expense lines: ``source_file, line_no, entity_id, year, quarter, amount``.

    ``entity_id`` is the key field as filed; repair happens at enrichment.
    """
    return expense_lines(rows, resolved_headers, keywords).select(*CONSOLIDATED_COLUMNS)
