"""Jobs over the tokenised filings: header resolution, consolidation and line-quality reports.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
must leave files behind write them under the dataset's output folder first.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.keys import repair_key
from ledgerlake.functions.periods import file_name, period_quarter, period_year
from ledgerlake.operators.consolidate import CONSOLIDATED_COLUMNS, is_blank_line
from ledgerlake.plans import inputs
from ledgerlake.session import dataset_folder
from ledgerlake.sources.exports import CONSOLIDATED_HEADER, write_csv
from ledgerlake.sources.staging import staged
from ledgerlake.sources.tables import FILING_HEADERS, FILING_ROWS, LEDGER_ARCHIVES, read_table

log = logging.getLogger(__name__)

RESOLVED_COLUMNS = ("source_file", "key_pos", "account_pos", "description_pos", "opening_pos",
                    "amount_pos", "has_description")


def resolve_filing_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing, the 1-based position of key, account, description, opening and closing amounts."""
    return inputs.resolved_headers(spark, tables_dir).select(*RESOLVED_COLUMNS)


def warn_files_without_amount(resolved: DataFrame) -> list[str]:
    """Log (and return) the files whose header has no amount column.

    The per-file table is small, so only the offending names reach the driver.
    """
    names = [r.source_file for r in
             resolved.filter(F.col("amount_pos").isNull()).select("source_file").collect()]
    for name in names:
        log.warning("ledger file %s has no amount column; its amounts are null", name)
    return names


def consolidate_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed expense lines of every filing; writes the consolidated CSV export."""
    warn_files_without_amount(inputs.resolved_headers(spark, tables_dir))
    lines = staged(inputs.consolidated(spark, tables_dir), "consolidated")
    target = dataset_folder(spark, tables_dir, "exports", "consolidated")
    write_csv(lines.select("entity_id", "year", "quarter", "amount"), target, CONSOLIDATED_HEADER)
    return lines


def period_from_filename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and quarter of each landed ledger file name (null where unreadable)."""
    filed = read_table(spark, tables_dir, FILING_HEADERS).select("source_file")
    landed = read_table(spark, tables_dir, LEDGER_ARCHIVES).select("path") \
        .filter(F.col("path").endswith(".zip")) \
        .select(file_name(F.col("path")).alias("source_file"))
    names = filed.unionByName(landed).distinct()
    return names.select("source_file",
                        period_year(F.col("source_file")).alias("year"),
                        period_quarter(F.col("source_file")).alias("quarter"))


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing: line count, blank lines, over-long lines and short lines.

    One pass over the rows joined to the per-file header width; the
    aggregation is partial per task, so a huge file costs no more than others.
    """
    headers = read_table(spark, tables_dir, FILING_HEADERS) \
        .select("source_file", F.size("names").alias("name_count"))
    rows = read_table(spark, tables_dir, FILING_ROWS).select("source_file", "fields")
    width = F.size("fields")
    blank = is_blank_line(F.col("fields"))
    counts = rows.join(headers, "source_file").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(width > F.col("name_count")).alias("long_lines"),
        F.count_if(~blank & (width < F.col("name_count"))).alias("short_lines"),
    )
    report = headers.join(counts, "source_file", "left")
    return report.select(
        "source_file",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("lines", "blank_lines", "long_lines", "short_lines")])


def quarantine_invalid_key_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated lines whose key cannot be repaired; written as the quarantine table."""
    lines = inputs.consolidated(spark, tables_dir)
    rejected = lines.filter(repair_key(F.col("entity_id")).isNull()) \
        .select("source_file", "line_no", F.col("entity_id").alias("raw_key"))
    target = dataset_folder(spark, tables_dir, "tables", "quarantined_lines")
    rejected.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def unparsable_amount_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense lines whose amount text is present but is not money."""
    lines = inputs.filing_expense_lines(spark, tables_dir)
    return lines.filter(F.col("has_amount") & F.col("amount_text").isNotNull()
                        & F.col("amount").isNull()) \
        .select("source_file", "line_no", F.col("amount_text").alias("raw_amount"))


def approx_distinct_filers_per_quarter(spark: SparkSession, tables_dir: str,
                                       lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct repaired keys per quarter from mergeable HLL sketches.

    Each task builds one sketch per quarter and only sketches are shuffled.
    With ``lg_config_k=14`` the standard error is about 0.8%; small counts are
    kept as exact coupon lists, so counts below a few hundred are exact.  Invalid keys are
    null, which sketches skip, so a quarter with no other keys counts 0.
    """
    lines = inputs.consolidated(spark, tables_dir)
    sketches = lines.groupBy("year", "quarter").agg(
        F.hll_sketch_agg(repair_key(F.col("entity_id")), lg_config_k).alias("sketch"))
    return sketches.select("year", "quarter",
                           F.hll_sketch_estimate("sketch").cast("bigint").alias("filers"))


__all__ = ["resolve_filing_headers", "consolidate_filings", "period_from_filename",
           "malformed_line_report", "quarantine_invalid_key_lines", "unparsable_amount_lines",
           "approx_distinct_filers_per_quarter", "CONSOLIDATED_COLUMNS"]
