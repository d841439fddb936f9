"""Jobs that tell whether totals can be trusted: rolled-up accounts, misread amounts, missing filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerlake.functions.amounts import TOTAL_TYPE, has_decimal_point, with_point_read
from ledgerlake.functions.keys import repair_key
from ledgerlake.functions.periods import period_quarter, period_year
from ledgerlake.operators.accounts import is_most_detailed
from ledgerlake.operators.enrich import UNKNOWN_NAME, unique_registry, with_repaired_keys
from ledgerlake.plans import archives, discovery, inputs
from ledgerlake.session import dataset_folder

SKETCH_SIZE = 14  # log2 of a sketch's registers: a standard error of about 0.8%


def expense_totals_without_rollups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly totals per operator, over all lines and over the most detailed accounts only."""
    lines = with_repaired_keys(inputs.filing_expense_lines(spark, tables_dir))
    account = F.trim("account")
    accounts = lines.withColumn("account", F.when(account != "", account)) \
        .groupBy("source_file", "entity_id", "year", "quarter", "account") \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("total"))
    return accounts.withColumn("detail", is_most_detailed("source_file", "entity_id")).groupBy("entity_id", "year", "quarter").agg(
        F.sum("lines").alias("lines"), F.sum("total").cast(TOTAL_TYPE).alias("total"),
        F.sum(F.when(F.col("detail"), F.col("lines")).otherwise(0)).alias("detail_lines"),
        F.sum(F.when(F.col("detail"), F.col("total"))).cast(TOTAL_TYPE).alias("detail_total"))


def inflated_totals_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly totals that contain amounts with a decimal point, which is read as a thousands mark."""
    lines = with_repaired_keys(inputs.filing_expense_lines(spark, tables_dir))
    written = F.col("amount_text"), F.col("amount")
    suspect, corrected = has_decimal_point(*written), with_point_read(*written)
    return lines.groupBy("entity_id", "year", "quarter").agg(
        F.count_if(suspect).alias("suspect_lines"), F.sum("amount").cast(TOTAL_TYPE).alias("total"),
        F.sum(corrected).cast(TOTAL_TYPE).alias("corrected_total")).filter(F.col("suspect_lines") > 0)


def filing_gaps_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of quarters in which an operator, registered or not, has no lines.

    Only quarters that somebody filed count. Each operator carries the list of its quarters, which
    is as short as the calendar, and the gaps are read off between neighbours in that list.
    """
    filed = inputs.valid_lines(spark, tables_dir).groupBy("entity_id") \
        .agg(F.array_sort(F.collect_set(F.struct("year", "quarter"))).alias("filed"))
    periods = inputs.valid_lines(spark, tables_dir).select(F.struct("year", "quarter").alias("period")).distinct() \
        .agg(F.array_sort(F.collect_list("period")).alias("periods"))
    names = unique_registry(inputs.registry(spark, tables_dir)).select("entity_id", "legal_name")
    operators = filed.join(names, "entity_id", "full").withColumn("periods", periods.scalar())
    places = F.coalesce(F.transform("filed", lambda p: F.array_position("periods", p)), F.array().cast("array<bigint>"))
    one = F.lit(1).cast("bigint")
    bounds = F.concat(F.array(one - 1), places, F.array(F.size("periods") + one))

    def gap(at: Column) -> Column:
        return F.struct((F.get("bounds", at) + 1).alias("first"), (F.get("bounds", at + 1) - 1).alias("last"))

    gaps = operators.withColumn("bounds", bounds) \
        .withColumn("gap", F.explode(F.transform(F.sequence(F.lit(0), F.size("bounds") - 2), gap))) \
        .filter(F.col("gap.first") <= F.col("gap.last"))
    start, end = (F.get("periods", (F.col(f"gap.{side}") - 1).cast("int")) for side in ("first", "last"))
    return gaps.select(
        "entity_id", F.coalesce("legal_name", F.lit(UNKNOWN_NAME)).alias("legal_name"),
        start["year"].alias("from_year"), start["quarter"].alias("from_quarter"),
        end["year"].alias("to_year"), end["quarter"].alias("to_quarter"),
        (F.col("gap.last") - F.col("gap.first") + 1).alias("missed_periods"),
        (F.size("bounds") - 2).cast("bigint").alias("filed_periods"))


def store_filer_sketches(lines: DataFrame, path: str, all_quarters: bool = False) -> None:
    """Store a sketch for each quarter that ``lines`` has.

    Other quarters' sketches stay as they are, unless ``lines`` holds ``all_quarters``.
    """
    key = repair_key(F.col("entity_id"))
    lines.groupBy("year", "quarter").agg(F.hll_sketch_agg(key, SKETCH_SIZE).alias("sketch")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "static" if all_quarters else "dynamic").partitionBy("year", "quarter").parquet(path)


def running_filers(sketches: DataFrame) -> DataFrame:
    """Per quarter, its filers and those of all quarters so far, from one stored sketch a quarter."""
    so_far = Window.orderBy("year", "quarter").rowsBetween(Window.unboundedPreceding, 0)
    return sketches.withColumn("merged", F.collect_list("sketch").over(so_far)).select(
        "year", "quarter", "sketch", F.hll_sketch_estimate("sketch").alias("filers"),
        F.hll_sketch_estimate(F.aggregate(
            F.slice("merged", 2, F.size("merged")), F.get("merged", F.lit(0)), lambda a, b: F.hll_union(a, b))).alias("running_filers"))


def filer_sketches_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a mergeable sketch of each quarter's filers and count them quarter by quarter."""
    path = dataset_folder(spark, tables_dir, "tables", "filer_sketches")
    store_filer_sketches(inputs.consolidated(spark, tables_dir), path, all_quarters=True)
    return running_filers(spark.read.schema("sketch binary, year int, quarter int").parquet(path))


def trace_quarters_to_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every quarter that a run asks for: archives listed, pending, landed and failed, and lines kept."""
    period = ["year", "quarter"]
    wanted = discovery.recent_quarter_spine(spark, tables_dir).select(*period).distinct()
    listed = discovery.match_period_archives(spark, tables_dir).groupBy(*period).agg(F.count_distinct("landed_name").alias("listed"))
    pending = discovery.plan_archive_downloads(spark, tables_dir).groupBy(*period).agg(F.count_distinct("landed_name").alias("pending"))
    landed = archives.archive_ingest_report(spark, tables_dir) \
        .groupBy(period_year(F.col("source_file")).alias("year"), period_quarter(F.col("source_file")).alias("quarter")) \
        .agg(F.count(F.lit(1)).alias("landed"), F.count_if(F.col("status") != "ok").alias("failed"), F.sum("rows_kept").alias("lines"))
    traced = wanted.join(listed, period, "left").join(pending, period, "left").join(landed, period, "left")
    return traced.fillna(0).select(*period, "listed", "pending", "landed", "failed", "lines")
