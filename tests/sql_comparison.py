"""Helpers to compare a job's rows with a plain-SQL statement run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame, Row

TABLES = ("filing_rows", "filing_headers", "operator_registry", "ledger_archives",
          "index_pages", "api_requests", "harvest_runs")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the input tables registered as views."""
    import duckdb

    con = duckdb.connect()
    try:
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
        rel = con.sql(sql)
        return list(rel.columns), rel.fetchall()
    finally:
        con.close()


def _normal(value):
    if isinstance(value, Row):
        return tuple(_normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(_normal(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.15g}") if value != value.to_integral_value() else int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_normal(v) for v in row) for row in rows)


def compare(df: DataFrame, tables_dir: str, sql: str) -> tuple[bool, str]:
    """Same column names and the same bag of rows (order ignored)."""
    names, expected = duckdb_rows(tables_dir, sql)
    got = df.collect()
    if list(df.columns) != names:
        return False, f"columns differ: {df.columns} vs {names}"
    a, b = bag(got), bag(expected)
    if a == b:
        return True, f"{len(got)} rows match"
    only_spark = list((a - b).items())[:5]
    only_sql = list((b - a).items())[:5]
    return False, (f"{sum(a.values())} vs {sum(b.values())} rows; "
                   f"only in job: {only_spark}; only in SQL: {only_sql}")
