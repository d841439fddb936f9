"""File exports: ``;`` CSV folders and JSON-lines folders, written and read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BooleanType, DecimalType, IntegerType, StringType, StructField,
                               StructType)

CSV_OPTIONS = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

CONSOLIDATED_HEADER = ("RegistroANS", "Ano", "Trimestre", "Valor Despesas")
ENRICHED_HEADER = CONSOLIDATED_HEADER + ("CNPJ", "RazaoSocial", "Modalidade", "UF", "CNPJ_Valido")
AGGREGATE_HEADER = ("RazaoSocial", "UF", "Valor Despesas")

ENRICHED_EXPORT_SCHEMA = StructType([
    StructField("RegistroANS", StringType()), StructField("Ano", IntegerType()),
    StructField("Trimestre", IntegerType()), StructField("Valor Despesas", DecimalType(15, 2)),
    StructField("CNPJ", StringType()), StructField("RazaoSocial", StringType()),
    StructField("Modalidade", StringType()), StructField("UF", StringType()),
    StructField("CNPJ_Valido", BooleanType())])

# Quoted text may hold line breaks, so a reader takes each file in one piece.
LINES_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, header: Sequence[str]) -> None:
    """Replace ``path`` with a folder of UTF-8 ``;`` CSV parts under ``header``.

    Empty strings are written quoted and nulls as nothing, so a read with the
    same options gives nulls back as nulls.  No part has more than ``LINES_PER_FILE`` lines.
    """
    df.toDF(*header).write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=LINES_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with a fixed schema; nothing is inferred."""
    # a null value that cannot occur keeps quoted empty text apart from nothing
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST", nullValue="\u0001") \
        .csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a folder of JSON-lines files, nulls written out."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
