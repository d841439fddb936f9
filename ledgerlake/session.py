"""Spark session settings and the shared storage folders the jobs write to.

Jobs never pick a machine-local folder on a cluster.  Every table, export and
streaming checkpoint lives under one shared root:

1. ``spark.ledgerlake.output.dir`` when the session sets it, else
2. the cluster's ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir).

Only a ``local[...]`` session with neither setting gets a fresh temporary
folder, and it is registered as the checkpoint dir so ``checkpoint()`` works.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.ledgerlake.output.dir"

# Settings the jobs are designed around; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime (exact) size check before AQE turns a shuffle join into a broadcast.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # ZIP members are decoded in Python workers; keep Arrow batches modest.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20000",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings (``conf`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, creating a temporary one only in local mode."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Root folder for tables, exports and stream checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/ledgerlake"


def dataset_folder(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A folder under the output root that belongs to one input dataset.

    The name carries the dataset folder's base name and a hash of its full
    path so that two datasets never share tables or checkpoints.
    """
    base = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    digest = hashlib.sha1(os.path.abspath(tables_dir).encode("utf-8")).hexdigest()[:10]
    return "/".join([output_root(spark), f"{base}-{digest}", *parts])
