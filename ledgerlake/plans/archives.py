"""Jobs over the landed ZIP archives: ledger and registry ingest, and the ingest report.

Each job stages the decoded archive records once, in a folder of its own; the
consolidation, the report and the scans read that stage instead of unzipping again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.periods import period_quarter, period_year
from ledgerlake.operators.consolidate import consolidate
from ledgerlake.operators.enrich import enrich, registry_attributes
from ledgerlake.operators.headers import resolve_filing_headers
from ledgerlake.plans import inputs
from ledgerlake.session import dataset_folder
from ledgerlake.sources.archives import (STATUS_NO_PERIOD, STATUS_OK, archive_headers,
                                         archive_lines, archive_status, decode_archives,
                                         landed_ledger_archives, landed_registry_archives,
                                         stage_decoded)
from ledgerlake.sources.exports import CONSOLIDATED_HEADER, write_csv
from ledgerlake.sources.staging import staged
from ledgerlake.sources.tables import LEDGER_ARCHIVES, read_table

log = logging.getLogger(__name__)

REGISTRY_TARGETS = ("entity_id", "tax_id", "legal_name", "modality", "state")


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_ledger_archives(read_table(spark, tables_dir, LEDGER_ARCHIVES))


def has_period() -> "F.Column":
    return period_year(F.col("source_file")).isNotNull() & period_quarter(F.col("source_file")).isNotNull()


def staged_ledger_archives(spark: SparkSession, tables_dir: str, every_name: bool = False) -> DataFrame:
    """Decode the landed ledger archives once and return the staged records.

    Archives without a period in their name are opened only with ``every_name``.
    """
    archives = landed(spark, tables_dir)
    archives = archives if every_name else archives.filter(has_period())
    return stage_decoded(decode_archives(archives))


def consolidated_from_stage(staged: DataFrame) -> DataFrame:
    headers = archive_headers(staged)
    return consolidate(archive_lines(staged), resolve_filing_headers(headers))


def ingest_report(landed_archives: DataFrame, staged: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per landed archive: status, member, rows kept and whether it has amounts."""
    resolved = resolve_filing_headers(archive_headers(staged)) \
        .select("source_file", F.col("amount_pos").isNotNull().alias("_amount"))
    kept = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("_kept"))
    base = landed_archives.select("source_file") \
        .join(archive_status(staged).drop("path"), "source_file", "left") \
        .join(resolved, "source_file", "left").join(kept, "source_file", "left")
    status = F.when(~has_period(), F.lit(STATUS_NO_PERIOD)).otherwise(F.col("status"))
    ok = status == STATUS_OK
    return base.select(
        "source_file",
        status.alias("status"),
        F.when(ok, F.col("member")).alias("member"),
        F.when(ok, F.coalesce(F.col("_kept"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_kept"),
        F.when(ok, F.coalesce(F.col("_amount"), F.lit(False))).alias("has_amount"),
    )


def list_landed_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed(spark, tables_dir).select("source_file", "path", "length")


def select_archive_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the archives' lists of entries are read, so a damaged member keeps its row."""
    return archive_status(decode_archives(landed(spark, tables_dir), names_only=True)).filter(F.col("status") == STATUS_OK).select("source_file", "member")


def scan_zipped_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tokenised lines of every archive's ledger member, each with its file's header."""
    staged = staged_ledger_archives(spark, tables_dir, every_name=True)
    headers = archive_headers(staged).select("source_file", F.col("names").alias("header"))
    return archive_lines(staged).join(headers, "source_file") \
        .select("source_file", "line_no", "fields", "header")


def consolidate_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed expense lines straight from the ZIPs; writes the export and the ingest report."""
    decoded = staged_ledger_archives(spark, tables_dir)
    lines = staged(consolidated_from_stage(decoded), "archived-lines")
    write_csv(lines.select("entity_id", "year", "quarter", "amount"),
              dataset_folder(spark, tables_dir, "exports", "consolidated_archives"),
              CONSOLIDATED_HEADER)
    report = ingest_report(landed(spark, tables_dir), decoded, lines)
    report.write.mode("overwrite").parquet(dataset_folder(spark, tables_dir, "tables", "archive_ingest_report"))
    return lines


def archive_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = staged_ledger_archives(spark, tables_dir)
    return ingest_report(landed(spark, tables_dir), staged, consolidated_from_stage(staged))


def registry_header_targets(names) -> "F.Column":
    """Per header name, the field it maps to (null when none), first rule winning."""
    normalized = F.transform(names, lambda n: F.lower(F.trim(n)))
    has_razao = F.exists(normalized, lambda n: n.contains("razao"))

    def target(n):
        key = (n == "registro_operadora") \
            | (n.contains("registro") & n.contains("ans") & ~n.contains("data")) \
            | n.contains("cd_operadora")
        return F.when(key, F.lit("entity_id")) \
            .when(n.contains("cnpj"), F.lit("tax_id")) \
            .when(n.contains("razao"), F.lit("legal_name")) \
            .when(n.contains("fantasia") & ~has_razao, F.lit("legal_name")) \
            .when(n == "uf", F.lit("state")) \
            .when(n.contains("modalidade"), F.lit("modality"))
    return F.transform(normalized, target)


def registry_rows(files: DataFrame) -> DataFrame:
    """Rows of registry files, zipped or plain, with headers mapped to canonical fields.

    Raises when a file cannot be read, has no key column or a line longer than its header.
    """
    staged = stage_decoded(decode_archives(files, member="registry", charset="auto"))
    unread = archive_status(staged).filter(F.col("status") != STATUS_OK).limit(5).collect()
    if unread:
        raise ValueError(f"registry files that cannot be read: {[r.path for r in unread]}")
    headers = archive_headers(staged).withColumn("targets", registry_header_targets(F.col("names")))
    positions = headers.select(
        "source_file", F.size("names").alias("width"),
        *[F.array_position("targets", t).cast("int").alias(f"{t}_pos") for t in REGISTRY_TARGETS])
    missing_key = [r.source_file for r in positions.filter(F.col("entity_id_pos") == 0).limit(5).collect()]
    if missing_key:
        raise ValueError(f"registry files without a key column: {missing_key}")
    lines = archive_lines(staged).filter(~((F.size("fields") == 1) & (F.get("fields", 0) == "")))
    rows = lines.join(positions, "source_file")
    too_long = rows.filter(F.size("fields") > F.col("width")).select("source_file", "line_no").limit(5).collect()
    if too_long:
        raise ValueError(f"registry lines with more fields than the header: {too_long}")

    def value(t):
        field = F.when(F.col(f"{t}_pos") > 0, F.get("fields", F.col(f"{t}_pos") - 1))
        return F.when(field != "", field).alias(t)
    return rows.select("source_file", "line_no", *[value(t) for t in REGISTRY_TARGETS])


def scan_registry_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the landed zipped registry files."""
    return registry_rows(landed_registry_archives(read_table(spark, tables_dir, LEDGER_ARCHIVES)))


def registry_from_files(rows: DataFrame) -> DataFrame:
    """Rows of registry files with repaired keys, ready to join."""
    return registry_attributes(rows.select(
        F.col("entity_id").alias("registro_operadora"), F.col("tax_id").alias("cnpj"),
        F.col("legal_name").alias("razao_social"), F.col("modality").alias("modalidade"),
        F.col("state").alias("uf")))


def archived_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_from_files(scan_registry_archive(spark, tables_dir))


def enrich_with_archived_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment with the registry rows read from the zipped registry files."""
    return enrich(inputs.consolidated(spark, tables_dir), archived_registry(spark, tables_dir))
