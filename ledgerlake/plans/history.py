"""Expense histories of single operators, from a copy of the fact that is sorted by operator.

Numbering the fact takes the whole ledger, so it is done once for each state of the input tables.
After that a history reads only the files and row groups whose range of keys holds its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.operators import reports
from ledgerlake.plans import inputs
from ledgerlake.plans.serving import HISTORY_ROUTE
from ledgerlake.session import dataset_folder
from ledgerlake.sources.tables import (API_REQUESTS, FILING_HEADERS, FILING_ROWS, OPERATOR_REGISTRY, read_parquet_or_empty,
                                       read_table, table_path)

DEFAULT_ENTITY = "300117"
COLUMNS = ("id", "entity_id", "year", "quarter", "amount")


def tables_version(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file of the tables is added, removed or written again; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    found = files.select(F.xxhash64("path", "modificationTime", "length").alias("file")) \
        .agg(F.count("file").alias("files"), F.coalesce(F.bit_xor("file"), F.lit(0)).alias("mark")).first()
    return f"{found.files}-{found.mark & (1 << 64) - 1:016x}"


def histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expense fact sorted by operator, written if the input tables are new or have changed.

    A copy counts only once its mark is there, so one that was interrupted is written again.
    """
    version = tables_version(spark, *(table_path(tables_dir, name) for name in (FILING_ROWS, FILING_HEADERS, OPERATOR_REGISTRY)))
    path = dataset_folder(spark, tables_dir, "histories", version)
    if read_parquet_or_empty(spark, f"{path}/complete", "complete boolean").isEmpty():
        order = ["entity_id", "year", "quarter", "id"]
        inputs.fact(spark, tables_dir).select(*COLUMNS).repartitionByRange(*order).sortWithinPartitions(*order) \
            .write.mode("overwrite").parquet(f"{path}/expenses")
        spark.range(1).select(F.lit(True).alias("complete")).write.mode("overwrite").parquet(f"{path}/complete")
    return spark.read.parquet(f"{path}/expenses")


def requested_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct key asked for, exactly as sent, with how often it was requested."""
    return read_table(spark, tables_dir, API_REQUESTS) \
        .filter((F.col("route") == HISTORY_ROUTE) & F.col("args.ident").isNotNull()) \
        .groupBy(F.col("args.ident").alias("ident")).agg(F.count(F.lit(1)).alias("requests"))


def operator_expense_history(spark: SparkSession, tables_dir: str, entity_id: str = DEFAULT_ENTITY) -> DataFrame:
    """All expense lines of one operator, newest period first."""
    return reports.operator_history(histories(spark, tables_dir), entity_id)


def operator_history_page(spark: SparkSession, tables_dir: str, entity_id: str = DEFAULT_ENTITY,
                          page: int = 1, limit: int = 10) -> DataFrame:
    """One page of an operator's expense lines, newest period first, as the detail view shows them."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit start at 1")
    return reports.history_page(histories(spark, tables_dir), entity_id, page, limit)


def answer_history_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact line of each distinct requested key, with how often it was requested."""
    fact = histories(spark, tables_dir).withColumnRenamed("entity_id", "ident")
    return fact.join(requested_histories(spark, tables_dir), "ident").select("ident", "id", "year", "quarter", "amount", "requests")


def bulk_history_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history of each requested key, cut into the pages of the detail view."""
    return reports.history_pages(histories(spark, tables_dir), requested_histories(spark, tables_dir))
