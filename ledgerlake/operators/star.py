"""The two-table star: operator dimension and expense fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.operators.enrich import DEFAULTS, unique_registry, with_defaults, with_repaired_keys
from ledgerlake.sources.staging import staged

DIMENSION_COLUMNS = ("entity_id", "tax_id", "legal_name", "modality", "state")
FACT_COLUMNS = ("id", "entity_id", "year", "quarter", "amount", "description")

# Lines per numbering bucket.  Ids are numbered inside (file, bucket) groups,
# so no window ever holds more than this many lines times the registry fan-out,
# however large a single filing grows.
DEFAULT_BUCKET_LINES = 1 << 20


def entity_dimension(valid_lines: DataFrame, attributes: DataFrame) -> DataFrame:
    """One row per operator key that has expense lines.

    ``valid_lines`` carries repaired keys (see ``with_repaired_keys``).  The
    attributes of a key's first enriched row are the smallest of its registry
    rows by (legal_name, tax_id, modality, state) after defaults, because every
    line of a key joins the same registry rows; so only the distinct keys are
    joined, never the lines.  Unknown keys get the defaults.
    """
    keys = valid_lines.select("entity_id").distinct()
    best = unique_registry(with_defaults(attributes))
    return with_defaults(keys.join(best, "entity_id", "left")).select(*DIMENSION_COLUMNS)


def line_order():
    """Total order of enriched rows: file, line, then the registry tie rule."""
    return [F.col("source_file"), F.col("line_no")] + \
        [F.col(c).asc_nulls_last() for c in ("legal_name", "tax_id", "modality", "state")]


def _bucket(bucket_lines: int):
    return F.floor(F.col("line_no") / F.lit(bucket_lines))


def _with_offsets(buckets: DataFrame) -> DataFrame:
    """Adds ``_offset``, the lines of all earlier buckets; there is one row per bucket."""
    before = Window.orderBy("source_file", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return buckets.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def _numbered_in_buckets(keyed: DataFrame) -> DataFrame:
    within = Window.partitionBy("source_file", "_bucket").orderBy(*line_order()[1:])
    return keyed.withColumn("_rn", F.row_number().over(within))


def _with_ids(numbered: DataFrame, buckets: DataFrame) -> DataFrame:
    return numbered.join(buckets.select("source_file", "_bucket", "_offset"), ["source_file", "_bucket"]) \
        .withColumn("id", (F.col("_offset") + F.col("_rn")).cast("bigint")).drop("_bucket", "_rn", "_offset")


def with_sequential_ids(enriched: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Adds ``id`` = 1..n in the order of :func:`line_order`.

    Rows are numbered within (source_file, line bucket) windows, and each
    bucket is offset by the row count of all earlier buckets.  The windows are
    bounded by ``bucket_lines`` rows however skewed files or operators are.
    The numbered rows are written once; counting them reads two columns.
    """
    numbered = staged(_numbered_in_buckets(enriched.withColumn("_bucket", _bucket(bucket_lines))), "numbered-lines")
    sizes = numbered.groupBy("source_file", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    return _with_ids(numbered, _with_offsets(sizes))


def as_fact(numbered: DataFrame) -> DataFrame:
    return numbered.select("id", "entity_id", "year", "quarter", "amount", F.lit(None).cast("string").alias("description"))


def expense_fact(enriched: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """``id, entity_id, year, quarter, amount, description`` (description is always null)."""
    return as_fact(with_sequential_ids(enriched, bucket_lines))


def fact_of_lines(lines: DataFrame, attributes: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """The expense fact of consolidated lines, as :func:`expense_fact` of the enriched ones gives it.

    The fact has no registry attributes, so a line only needs to know how many registry rows its
    key has: it takes that many ids in a row.  Lines are sorted and stored once each, without
    attributes, and repeated at the end.
    """
    copies = attributes.groupBy("entity_id").agg(F.count(F.lit(1)).alias("_copies"))
    keyed = with_repaired_keys(lines).join(copies, "entity_id", "left") \
        .select("source_file", "line_no", "entity_id", "year", "quarter", "amount",
                F.coalesce("_copies", F.lit(1)).alias("_copies"), _bucket(bucket_lines).alias("_bucket"))
    so_far = Window.partitionBy("source_file", "_bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    numbered = staged(keyed.withColumn("_rn", F.sum("_copies").over(so_far)).drop("line_no"), "numbered-lines")
    sizes = numbered.groupBy("source_file", "_bucket").agg(F.sum("_copies").alias("_n"))
    last = _with_ids(numbered, _with_offsets(sizes))
    return as_fact(last.withColumn("id", F.explode(F.sequence(F.col("id") - F.col("_copies") + 1, F.col("id")))))


OVERALL, LATEST_QUARTER, EACH_QUARTER = "overall", "latest quarter", "each quarter"


def leading_fact(enriched: DataFrame, k: int, among: str = OVERALL, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """The part of the expense fact that holds the ``k`` largest lines, with the ids of the whole fact.

    A bucket with one of the k largest lines is itself among the k buckets with the largest
    lines.  So one pass keeps the size and the largest amount of each bucket, and a second one reads
    and numbers only the files and buckets chosen.  ``among`` asks for the largest lines of all,
    of the latest quarter or of each quarter.
    """
    keyed = enriched.withColumn("_bucket", _bucket(bucket_lines))
    largest = F.min(F.struct(F.col("amount").isNull().alias("missing"), (-F.col("amount")).alias("amount"))).alias("_largest")
    buckets = staged(keyed.groupBy("source_file", "year", "quarter", "_bucket").agg(F.count(F.lit(1)).alias("_n"), largest), "line-buckets")
    buckets, order = _with_offsets(buckets), ["_largest", "source_file", "_bucket"]
    group = ["year", "quarter"] if among == EACH_QUARTER else []
    if among == LATEST_QUARTER:
        latest = F.max(F.struct("year", "quarter")).over(Window.partitionBy())
        buckets = buckets.withColumn("_latest", latest).filter(F.struct("year", "quarter") == F.col("_latest"))
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    chosen = staged(buckets.withColumn("_rank", rank).filter(F.col("_rank") <= k), "leading-buckets")
    files = [r.source_file for r in chosen.select("source_file").distinct().collect()]  # k at most, for each quarter
    wanted = keyed.filter(F.col("source_file").isin(files)).join(chosen.select("source_file", "_bucket"), ["source_file", "_bucket"], "left_semi")
    return as_fact(_with_ids(_numbered_in_buckets(wanted), chosen))


def attach_dimension(rows: DataFrame, dimension: DataFrame, *attributes: str) -> DataFrame:
    """Rows with the named attributes of their key; keys missing from ``dimension`` get the defaults."""
    joined = rows.join(dimension.select("entity_id", *attributes), "entity_id", "left")
    return joined.withColumns({a: F.coalesce(F.col(a), F.lit(DEFAULTS[a])) for a in attributes if a in DEFAULTS})

