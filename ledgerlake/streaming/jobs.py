"""Structured Streaming versions of the ingest and serving jobs.

Each stream reads its input table as a file stream, checkpoints progress
under the dataset's output folder, and is driven with an ``availableNow``
trigger: it processes everything that has arrived, stops, and resumes from
its checkpoint on the next start.  Sinks are exactly-once: the Parquet file
sink commits through its own log, and ``foreachBatch`` sinks replace the
output of their batch id, so a replayed batch overwrites instead of adding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.amounts import TOTAL_TYPE, zero_if_null
from ledgerlake.operators.consolidate import CONSOLIDATED_COLUMNS, consolidate
from ledgerlake.operators.enrich import with_defaults, with_repaired_keys
from ledgerlake.operators.headers import resolve_filing_headers
from ledgerlake.operators.search import clean_ident, lookup_index
from ledgerlake.plans import archives as archive_jobs
from ledgerlake.plans import inputs
from ledgerlake.plans.replay import response_status, valid_list_request
from ledgerlake.plans.serving import LOOKUP_ROUTE
from ledgerlake.plans.warehouse import CONSOLIDATED_SCHEMA
from ledgerlake.session import dataset_folder
from ledgerlake.sources.archives import decode_archives, landed_ledger_archives, stage_decoded
from ledgerlake.sources.tables import (API_REQUESTS, FILING_HEADERS, FILING_ROWS, LEDGER_ARCHIVES,
                                       read_parquet_or_empty, read_table, table_path)


# A batch takes the files that have arrived up to this size.  Each batch saves the state of all
# partitions, however few lines it brings, so many small files must not become many batches.
BATCH_BYTES = 8 << 30


def stream_of(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The input table as a file stream with its schema fixed up front.

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder, filtered to its name.
    """
    path = table_path(tables_dir, name)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxBytesPerTrigger", BATCH_BYTES)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/")):
        return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(path.rsplit("/", 1)[0])
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_consolidate_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append consolidated lines as filing lines arrive; headers are static."""
    base = dataset_folder(spark, tables_dir, "streams", "consolidate_filings")
    headers = resolve_filing_headers(read_table(spark, tables_dir, FILING_HEADERS))
    lines = consolidate(stream_of(spark, tables_dir, FILING_ROWS), headers)
    query = lines.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", f"{base}/checkpoint") \
        .trigger(availableNow=True).start(f"{base}/table")
    run_to_end(query)
    return spark.read.parquet(f"{base}/table").select(*lines.columns)


def stream_total_by_name_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the name-and-state totals current; the running sums live in the state store."""
    base = dataset_folder(spark, tables_dir, "streams", "total_by_name_state")
    headers = resolve_filing_headers(read_table(spark, tables_dir, FILING_HEADERS))
    lines = with_repaired_keys(consolidate(stream_of(spark, tables_dir, FILING_ROWS), headers))
    enriched = with_defaults(lines.join(inputs.registry(spark, tables_dir), "entity_id", "left"))
    totals = enriched.groupBy("legal_name", "state") \
        .agg(F.sum(zero_if_null(F.col("amount"))).cast(TOTAL_TYPE).alias("total"))
    table = f"{base}/table"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = totals.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", f"{base}/checkpoint") \
        .trigger(availableNow=True).start()
    run_to_end(query)
    return spark.read.parquet(table).orderBy(F.col("total").desc())


def stream_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest archives as they land: lines and one report row per archive, each once."""
    base = dataset_folder(spark, tables_dir, "streams", "archive_ingest")
    landed = landed_ledger_archives(stream_of(spark, tables_dir, LEDGER_ARCHIVES))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        staged = stage_decoded(decode_archives(batch))
        lines = archive_jobs.consolidated_from_stage(staged)
        lines.write.mode("overwrite").parquet(f"{base}/lines/batch_id={batch_id}")
        archive_jobs.ingest_report(batch.select("source_file"), staged, lines) \
            .write.mode("overwrite").parquet(f"{base}/report/batch_id={batch_id}")

    query = landed.writeStream.foreachBatch(ingest) \
        .option("checkpointLocation", f"{base}/checkpoint") \
        .trigger(availableNow=True).start()
    run_to_end(query)
    return read_parquet_or_empty(spark, f"{base}/lines", CONSOLIDATED_SCHEMA + ", batch_id bigint") \
        .select(*CONSOLIDATED_COLUMNS)


def stream_answer_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer operator-detail requests as they arrive against the static dimension."""
    base = dataset_folder(spark, tables_dir, "streams", "answer_lookup_requests")
    index_path = f"{base}/lookup_index"
    lookup_index(inputs.dimension(spark, tables_dir)).write.mode("overwrite").parquet(index_path)
    index = spark.read.parquet(index_path)
    requests = stream_of(spark, tables_dir, API_REQUESTS) \
        .filter((F.col("route") == LOOKUP_ROUTE) & F.col("args.ident").isNotNull()) \
        .select("request_id", clean_ident(F.col("args.ident")).alias("ident")) \
        .filter(F.col("ident") != "")
    answers = requests.join(index, "ident").drop("ident")
    query = answers.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", f"{base}/checkpoint") \
        .trigger(availableNow=True).start(f"{base}/table")
    run_to_end(query)
    return spark.read.parquet(f"{base}/table").select(*answers.columns)


def stream_failed_requests_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and failures per hour and route, corrected when late requests arrive.

    There is no watermark, so no request is too late to count: the state is one row per hour and
    route. Each batch replaces the small table of all hours.
    """
    base = dataset_folder(spark, tables_dir, "streams", "failed_requests_by_hour")
    index_path, table = f"{base}/known_idents", f"{base}/table"
    lookup_index(inputs.dimension(spark, tables_dir)).filter("ident != ''").select("ident", F.lit(True).alias("known")) \
        .write.mode("overwrite").parquet(index_path)
    route, args = F.col("route"), F.col("args")
    requests = stream_of(spark, tables_dir, API_REQUESTS).select(
        F.concat(F.substring(F.col("received_at").cast("string"), 1, 13), F.lit(":00")).alias("hour"), "route",
        valid_list_request(route, args).alias("valid"), F.when(route == LOOKUP_ROUTE, clean_ident(args["ident"])).alias("ident"))
    status = response_status(route, F.col("valid"), F.coalesce("known", F.lit(False)))
    counts = requests.join(spark.read.parquet(index_path), "ident", "left").groupBy("hour", "route") \
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(status != 200).alias("failed"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = counts.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", f"{base}/checkpoint") \
        .trigger(availableNow=True).start()
    run_to_end(query)
    return spark.read.parquet(table)
