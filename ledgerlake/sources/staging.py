"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerlake.session import checkpoint_root


def staged(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write a frame as Parquet in a new shared folder and read it back.

    Whatever uses the result starts from files that outlive any executor, reads only the columns
    it needs, and knows the table's real size when Spark picks a join.  No later run writes to the
    same folder, so a result stays readable for as long as the folder is kept.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/staged/{name}-{uuid.uuid4().hex}"
    df.write.option("partitionOverwriteMode", "static").parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)
