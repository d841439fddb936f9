"""Loading and maintaining the star on shared storage.

* ``entities`` is written range-partitioned and sorted by ``entity_id`` so key
  lookups skip row groups.
* ``expenses`` is written partitioned by ``year``/``quarter``; each task holds a
  range of (year, quarter, entity_id, id), so a hot operator is spread over
  several files instead of one task.
* A full load replaces both tables (static overwrite, so vanished periods go);
  a period merge replaces only the periods it carries (dynamic overwrite).

All writes raise on failure.  Parquet gives no cross-table transaction: the
load writes ``expenses`` first and ``entities`` second, and a rerun repairs
any half-finished load because both writes are full replacements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlake.functions.amounts import TOTAL_TYPE
from ledgerlake.operators import reports
from ledgerlake.operators.consolidate import CONSOLIDATED_COLUMNS
from ledgerlake.operators.enrich import enrich, unique_registry, with_defaults, with_repaired_keys
from ledgerlake.operators.star import (DIMENSION_COLUMNS, FACT_COLUMNS, entity_dimension,
                                       fact_of_lines)
from ledgerlake.plans import archives as archive_jobs
from ledgerlake.plans import inputs
from ledgerlake.plans.enrichment import ENRICHED_EXPORT_COLUMNS
from ledgerlake.session import dataset_folder
from ledgerlake.sources.archives import archive_status, decode_archives, stage_decoded
from ledgerlake.sources.exports import AGGREGATE_HEADER, ENRICHED_HEADER, write_csv
from ledgerlake.sources.staging import staged
from ledgerlake.sources.tables import read_parquet_or_empty

ENTITIES = "entities"
EXPENSES = "expenses"
PENDING_ENTITIES = "entities_pending"
ENTITIES_STATE = "entities_state"
CONSOLIDATED_SCHEMA = ("source_file string, line_no bigint, entity_id string, year int, "
                       "quarter int, amount decimal(15,2)")


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    return dataset_folder(spark, tables_dir, "warehouse", name)


def write_entities(dimension: DataFrame, path: str, mode: str = "overwrite") -> None:
    dimension.select(*DIMENSION_COLUMNS).repartitionByRange("entity_id") \
        .sortWithinPartitions("entity_id").write.mode(mode).parquet(path)


def write_expenses(fact: DataFrame, path: str, dynamic: bool = False) -> None:
    writer = fact.select(*FACT_COLUMNS) \
        .repartitionByRange("year", "quarter", "entity_id", "id") \
        .sortWithinPartitions("year", "quarter", "entity_id", "id") \
        .write.mode("overwrite").partitionBy("year", "quarter")
    writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static").parquet(path)


def register_star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read both tables back and register them as ``entities`` and ``expenses`` views."""
    entities = spark.read.parquet(table_path(spark, tables_dir, ENTITIES))
    expenses = spark.read.parquet(table_path(spark, tables_dir, EXPENSES)) \
        .select(*FACT_COLUMNS)
    entities.createOrReplaceTempView(ENTITIES)
    expenses.createOrReplaceTempView(EXPENSES)
    return entities, expenses


def star_counts(entities: DataFrame, expenses: DataFrame) -> DataFrame:
    count = F.count(F.lit(1)).cast("bigint").alias("row_count")
    return entities.agg(count).select(F.lit(ENTITIES).alias("table_name"), "row_count") \
        .unionByName(expenses.agg(count).select(F.lit(EXPENSES).alias("table_name"), "row_count"))


def load_star_from(spark: SparkSession, tables_dir: str, consolidated: DataFrame,
                   registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace both star tables with the star of ``consolidated`` lines."""
    expenses_path = table_path(spark, tables_dir, EXPENSES)
    write_expenses(fact_of_lines(consolidated, registry), expenses_path)
    dimension = entity_dimension(spark.read.parquet(expenses_path), registry)  # its keys are those of the lines
    mark_entity_update(spark, tables_dir, unfinished=False)  # an update of the old table is void
    write_entities(dimension, table_path(spark, tables_dir, ENTITIES))
    return register_star(spark, tables_dir)


def load_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the star with the filings' lines; one row count per table."""
    entities, expenses = load_star_from(spark, tables_dir, inputs.consolidated(spark, tables_dir),
                                        inputs.registry(spark, tables_dir))
    return star_counts(entities, expenses)


def period_totals(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).cast("bigint").alias(f"{prefix}_lines"),
        F.sum("amount").cast(TOTAL_TYPE).alias(f"{prefix}_total"))


def reconcile_star_with_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter, lines and totals of the enriched lines against the loaded expenses."""
    load_star(spark, tables_dir)
    _, expenses = register_star(spark, tables_dir)
    enriched = period_totals(inputs.enriched(spark, tables_dir), "enriched")
    loaded = period_totals(expenses, "fact")
    both = enriched.join(loaded, ["year", "quarter"], "full")
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
              for c in ("enriched_lines", "fact_lines")}
    return both.select(
        "year", "quarter",
        counts["enriched_lines"].alias("enriched_lines"), counts["fact_lines"].alias("fact_lines"),
        "enriched_total", "fact_total",
        ((counts["enriched_lines"] == counts["fact_lines"])
         & F.col("enriched_total").eqNullSafe(F.col("fact_total"))).alias("matches"))


def merge_periods(spark: SparkSession, tables_dir: str, new_lines: DataFrame,
                  registry: DataFrame) -> DataFrame:
    """Upsert the periods of ``new_lines`` into the loaded star.

    New ids start after the largest id outside the replaced periods, so a
    rerun with the same input writes the same ids; only the touched
    ``year``/``quarter`` partitions are rewritten.  Keys absent from
    ``entities`` are appended with their first new row's attributes.
    """
    finish_entity_update(spark, tables_dir)
    expenses_path = table_path(spark, tables_dir, EXPENSES)
    entities_path = table_path(spark, tables_dir, ENTITIES)
    new_lines = staged(new_lines, "new-lines")
    periods = with_repaired_keys(new_lines).select("year", "quarter").distinct()
    current = spark.read.parquet(expenses_path)
    untouched = current.join(periods, ["year", "quarter"], "left_anti")
    base = untouched.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new_fact = fact_of_lines(new_lines, registry).withColumn("id", F.col("id") + F.lit(base))
    write_expenses(new_fact, expenses_path, dynamic=True)
    known = spark.read.parquet(entities_path).select("entity_id")
    unseen = entity_dimension(with_repaired_keys(new_lines), registry) \
        .join(known, "entity_id", "left_anti").checkpoint()
    write_entities(unseen, entities_path, mode="append")
    _, expenses = register_star(spark, tables_dir)
    return period_totals(expenses, "merged").select(
        "year", "quarter", F.col("merged_lines").alias("lines"), F.col("merged_total").alias("total"))


def merge_star_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star from the filings, then upsert the quarters the landed archives carry."""
    load_star(spark, tables_dir)
    staged = archive_jobs.staged_ledger_archives(spark, tables_dir)
    new_lines = archive_jobs.consolidated_from_stage(staged)
    return merge_periods(spark, tables_dir, new_lines, inputs.registry(spark, tables_dir))


def merge_preview(expenses: DataFrame, new_enriched: DataFrame) -> DataFrame:
    """What each operator's figures are and would become if a merge replaced the new lines' quarters.

    Both sides are summed per operator before they meet, and only quarters with new lines are read
    of ``expenses``.
    """
    def per_operator(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy("entity_id", "year", "quarter").agg(
            F.count(F.lit(1)).alias(f"{side}_lines"), F.sum("amount").cast(TOTAL_TYPE).alias(f"{side}_total"))

    new = staged(per_operator(new_enriched, "new"), "refiled-totals")
    refiled = expenses.join(F.broadcast(new.select("year", "quarter").distinct()), ["year", "quarter"], "left_semi")
    none = F.lit(0).cast("bigint")
    return per_operator(refiled, "old").join(new, ["entity_id", "year", "quarter"], "full").select(
        "entity_id", "year", "quarter", F.coalesce("old_lines", none).alias("old_lines"), F.coalesce("new_lines", none).alias("new_lines"),
        "old_total", "new_total",
        (F.coalesce("new_total", none) - F.coalesce("old_total", none)).cast(TOTAL_TYPE).alias("difference"))


def landed_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that a merge of the landed archives would load."""
    new_lines = archive_jobs.consolidated_from_stage(archive_jobs.staged_ledger_archives(spark, tables_dir))
    return enrich(new_lines, inputs.registry(spark, tables_dir))


def preview_on_loaded_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the merge of the landed archives against the stored expenses, whatever was merged before."""
    return merge_preview(spark.read.parquet(table_path(spark, tables_dir, EXPENSES)), landed_enriched(spark, tables_dir))


def preview_refiled_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the merge of the landed archives against a star freshly loaded from the filings.

    The star's lines are derived from the filings, so no stored table is read or changed.
    """
    return merge_preview(inputs.enriched(spark, tables_dir), landed_enriched(spark, tables_dir))


def mark_entity_update(spark: SparkSession, tables_dir: str, unfinished: bool) -> None:
    spark.createDataFrame([(unfinished,)], "unfinished boolean").coalesce(1) \
        .write.mode("overwrite").parquet(table_path(spark, tables_dir, ENTITIES_STATE))


def finish_entity_update(spark: SparkSession, tables_dir: str) -> None:
    """Put a complete pending table in the place of the stored operators, if one waits."""
    state = read_parquet_or_empty(spark, table_path(spark, tables_dir, ENTITIES_STATE), "unfinished boolean")
    if not state.filter("unfinished").isEmpty():
        write_entities(spark.read.parquet(table_path(spark, tables_dir, PENDING_ENTITIES)), table_path(spark, tables_dir, ENTITIES))
        mark_entity_update(spark, tables_dir, unfinished=False)


def update_entities(spark: SparkSession, tables_dir: str, registry: DataFrame) -> DataFrame:
    """Give the stored operators the attributes of a newer registry; expenses stay untouched.

    Returns the operators with ``changed``.  None is added or removed.  The new table is written
    beside the old one and marked as complete before it takes the old one's place, so a run that
    stops in between is finished by the next.
    """
    finish_entity_update(spark, tables_dir)
    stored, pending = (table_path(spark, tables_dir, n) for n in (ENTITIES, PENDING_ENTITIES))
    attributes = DIMENSION_COLUMNS[1:]
    latest = unique_registry(with_defaults(registry)).select("entity_id", F.struct(*attributes).alias("latest"))
    before = F.struct(*attributes)
    updated = spark.read.parquet(stored).join(latest, "entity_id", "left") \
        .withColumn("latest", F.coalesce("latest", before)).withColumn("changed", ~before.eqNullSafe(F.col("latest")))
    updated.select("entity_id", "latest.*", "changed").write.mode("overwrite").parquet(pending)
    mark_entity_update(spark, tables_dir, unfinished=True)
    finish_entity_update(spark, tables_dir)
    return spark.read.parquet(pending)


def update_operators_from_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the landed registry files to the loaded star."""
    return update_entities(spark, tables_dir, archive_jobs.archived_registry(spark, tables_dir))


def refresh_warehouse_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives to exports and a freshly loaded star; every step replaces its output."""
    lines = archive_jobs.consolidate_archives(spark, tables_dir)
    registry = inputs.registry(spark, tables_dir)
    enriched = enrich(lines, registry)
    write_csv(enriched.select(*ENRICHED_EXPORT_COLUMNS),
              dataset_folder(spark, tables_dir, "exports", "enriched_archives"), ENRICHED_HEADER)
    totals = staged(reports.total_by_name_state(with_repaired_keys(lines), registry), "totals") \
        .orderBy(F.col("total").desc())
    write_csv(totals, dataset_folder(spark, tables_dir, "exports", "aggregate_archives"),
              AGGREGATE_HEADER)
    load_star_from(spark, tables_dir, lines, registry)
    return totals


def ingest_new_archives(spark: SparkSession, archives: DataFrame, state_dir: str) -> DataFrame:
    """Consolidate the archives that the table does not have yet; returns all its lines.

    Each archive is one partition, which holds its lines and one log row with ``processed_at``.
    Both arrive by the same rename, so an archive is either there and logged or neither.  A
    partition without a log row is processed again and replaced, so none is counted twice or lost.
    """
    table = f"{state_dir}/consolidated"
    schema = f"{CONSOLIDATED_SCHEMA}, processed_at timestamp"
    done = read_parquet_or_empty(spark, table, schema).filter(F.col("processed_at").isNotNull()).select("source_file")
    todo = archives.join(done, "source_file", "left_anti")
    if not todo.isEmpty():
        decoded = stage_decoded(decode_archives(todo))
        log = archive_status(decoded).select("source_file", F.current_timestamp().alias("processed_at"))
        archive_jobs.consolidated_from_stage(decoded).select(*CONSOLIDATED_COLUMNS) \
            .unionByName(log, allowMissingColumns=True).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(table)
    return read_parquet_or_empty(spark, table, schema).filter(F.col("processed_at").isNull()).select(*CONSOLIDATED_COLUMNS)


def incremental_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental ingest over the landing folder and return the consolidated table."""
    archives = archive_jobs.landed(spark, tables_dir)
    return ingest_new_archives(spark, archives, dataset_folder(spark, tables_dir, "incremental"))
