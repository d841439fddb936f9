"""Readers for the landed input tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FILING_ROWS = "filing_rows"
FILING_HEADERS = "filing_headers"
OPERATOR_REGISTRY = "operator_registry"
LEDGER_ARCHIVES = "ledger_archives"
INDEX_PAGES = "index_pages"
API_REQUESTS = "api_requests"
HARVEST_RUNS = "harvest_runs"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder read with ``schema``, or an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
