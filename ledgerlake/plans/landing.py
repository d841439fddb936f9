"""The whole batch run on a landing folder: ledger ZIPs and registry files to exports and a star.

A run checks the registry first, then writes everything it makes into a folder of its own, a
release, and at last adds the release to the log of published ones.  Readers take the newest
published release.  So a run that fails or stops, at any point, changes nothing that they see, and
the next run starts afresh; two runs on the same files publish the same contents.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.formatting import console_money
from ledgerlake.operators import reports
from ledgerlake.operators.enrich import enrich, with_repaired_keys
from ledgerlake.operators.star import entity_dimension, expense_fact
from ledgerlake.plans.archives import consolidated_from_stage, has_period, ingest_report, registry_from_files, registry_rows
from ledgerlake.plans.enrichment import ENRICHED_EXPORT_COLUMNS
from ledgerlake.plans.warehouse import ENTITIES, EXPENSES, write_entities, write_expenses
from ledgerlake.session import dataset_folder
from ledgerlake.sources.archives import (decode_archives, folder_name, landed_ledger_archives, landed_registry_archives,
                                         read_landing_folder, stage_decoded)
from ledgerlake.sources.exports import AGGREGATE_HEADER, CONSOLIDATED_HEADER, ENRICHED_HEADER, write_csv
from ledgerlake.sources.staging import staged
from ledgerlake.sources.tables import read_parquet_or_empty

log = logging.getLogger(__name__)

INGEST_REPORT = "archive_ingest_report"
LARGEST_LINES = "largest_lines"
RELEASE_LOG = "release string, published_at timestamp"


def landed_registry(files: DataFrame, folder: str) -> DataFrame:
    """The registry of a landing folder, all its files taken together; raises if there is none to read."""
    landed = landed_registry_archives(files, folder, plain=True)
    if landed.select("path").isEmpty():
        raise FileNotFoundError(f"no registry file below {folder}")
    return staged(registry_from_files(registry_rows(landed)), "landed-registry")


def largest_lines(expenses: DataFrame, entities: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest lines of a loaded star with the operator's name and money text."""
    return reports.top_lines(expenses, entities, k).select("rank", "legal_name", console_money(F.col("amount")).alias("amount"))


def write_release(lines: DataFrame, registry: DataFrame, report: DataFrame, path: str) -> DataFrame:
    """Write exports, ingest report and star below ``path``; returns the name-and-state totals."""
    spark = lines.sparkSession
    enriched = staged(enrich(lines, registry), "landed-lines")
    totals = staged(reports.total_by_name_state(with_repaired_keys(lines), registry), "landed-totals").orderBy(F.col("total").desc())
    write_csv(lines.select("entity_id", "year", "quarter", "amount"), f"{path}/exports/consolidated", CONSOLIDATED_HEADER)
    write_csv(enriched.select(*ENRICHED_EXPORT_COLUMNS), f"{path}/exports/enriched", ENRICHED_HEADER)
    write_csv(totals, f"{path}/exports/aggregate", AGGREGATE_HEADER)
    report.write.parquet(f"{path}/{INGEST_REPORT}")
    write_expenses(expense_fact(enriched), f"{path}/{EXPENSES}")
    write_entities(entity_dimension(with_repaired_keys(lines), registry), f"{path}/{ENTITIES}")
    largest = largest_lines(spark.read.parquet(f"{path}/{EXPENSES}"), spark.read.parquet(f"{path}/{ENTITIES}"))
    largest.coalesce(1).write.parquet(f"{path}/{LARGEST_LINES}")  # three rows
    return totals


def current_release(spark: SparkSession, ledger_folder: str) -> str:
    """The folder of the newest published release of a landing folder."""
    published = read_parquet_or_empty(spark, dataset_folder(spark, ledger_folder, "published"), RELEASE_LOG)
    newest = published.agg(F.max_by("release", "published_at")).first()[0]
    if newest is None:
        raise LookupError(f"nothing was published for {ledger_folder}")
    return dataset_folder(spark, ledger_folder, "releases", newest)


def released_table(spark: SparkSession, ledger_folder: str, name: str) -> DataFrame:
    """``entities``, ``expenses``, ``archive_ingest_report`` or ``largest_lines`` of the newest release."""
    return spark.read.parquet(f"{current_release(spark, ledger_folder)}/{name}")


def refresh_from_landing_folder(spark: SparkSession, ledger_folder: str, registry_folder: str | None = None) -> DataFrame:
    """Consolidate, enrich, export and load what lies in a landing folder; returns the name-and-state totals.

    Ledgers are the ``.zip`` files in ``ledger_folder`` itself.  Registry files are all ``.zip`` and
    ``.csv`` files below ``registry_folder``, by default its sub-folder ``cadastro``.  A missing or
    unreadable registry, or one without a key column, stops the run before anything is published;
    unreadable ledgers are listed in the ingest report.
    """
    folder = folder_name(ledger_folder)
    files = read_landing_folder(spark, ledger_folder)
    registry_files = read_landing_folder(spark, registry_folder) if registry_folder else files
    registry = landed_registry(registry_files, folder_name(registry_folder or f"{folder}cadastro"))

    ledgers = landed_ledger_archives(files, folder)
    decoded = stage_decoded(decode_archives(ledgers.filter(has_period())))
    lines = staged(consolidated_from_stage(decoded), "landed-lines")
    release = uuid.uuid4().hex
    totals = write_release(lines, registry, ingest_report(ledgers, decoded, lines), dataset_folder(spark, ledger_folder, "releases", release))
    entry = spark.range(1).select(F.lit(release).alias("release"), F.current_timestamp().alias("published_at"))
    entry.coalesce(1).write.mode("append").parquet(dataset_folder(spark, ledger_folder, "published"))

    for name in (ENTITIES, EXPENSES):
        released_table(spark, ledger_folder, name).createOrReplaceTempView(name)
    for line in released_table(spark, ledger_folder, LARGEST_LINES).orderBy("rank").collect():
        log.info("largest line %d: %s, %s", line["rank"], line.legal_name, line.amount)
    return totals
