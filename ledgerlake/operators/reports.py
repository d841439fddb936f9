"""Reports over enriched lines and the star.

Fact rows are pre-aggregated per operator key (and period where needed)
before the dimension is attached, so joins and final shuffles see at most one
row per key instead of one per line.  Top-k selections run before names are
attached, so only k rows are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlake.functions.amounts import TOTAL_TYPE, zero_if_null
from ledgerlake.functions.formatting import brl_money
from ledgerlake.operators.enrich import with_defaults
from ledgerlake.operators.star import attach_dimension


def _total(column: str = "amount"):
    return F.sum(column).cast(TOTAL_TYPE)


def per_entity(fact: DataFrame, *keys: str) -> DataFrame:
    """Per key (and ``keys``): ``lines``, ``total`` (null if no amount), ``amounts``."""
    return fact.groupBy("entity_id", *keys).agg(
        F.count(F.lit(1)).alias("lines"),
        _total().alias("total"),
        F.count("amount").alias("amounts"),
    )


def mean_of(total, count):
    """Mean as the decimal total over the count, in double; null when count is 0."""
    return F.when(count > 0, total.cast("double") / count)


def total_by_name_state(valid_lines: DataFrame, attributes: DataFrame) -> DataFrame:
    """Sum of amounts (null as 0) per (legal_name, state) of the enriched lines.

    Enriched lines are the repaired lines joined to every registry row of
    their key, so each key's line total is summed first and then spread over
    its registry rows (unknown keys take the defaults).  Ordered by total,
    largest first.
    """
    per_key = valid_lines.groupBy("entity_id").agg(_total(zero_if_null(F.col("amount"))).alias("total"))
    spread = with_defaults(per_key.join(attributes, "entity_id", "left"))
    return spread.groupBy("legal_name", "state").agg(_total("total").alias("total")) \
        .orderBy(F.col("total").desc())


def _latest_first():
    return [F.col("year").desc(), F.col("quarter").desc()]


def _newest_first():
    return [*_latest_first(), F.col("id").asc()]


def _line_rank_order():
    return [F.col("amount").desc_nulls_last(), F.col("id").asc()]


def top_lines(fact: DataFrame, dimension: DataFrame, k: int, latest_quarter: bool = False) -> DataFrame:
    """The ``k`` largest lines (nulls last, ties by id) with rank and operator name.

    With ``latest_quarter``, only lines of the greatest quarter of the greatest year count.
    """
    top = fact.select("id", "entity_id", "year", "quarter", "amount") \
        .orderBy(*(_latest_first() if latest_quarter else []), *_line_rank_order()).limit(k)
    if latest_quarter:  # a quarter with fewer than k lines leaves room for older ones
        period = F.struct("year", "quarter")
        top = top.withColumn("latest", F.max(period).over(Window.partitionBy())).filter(period == F.col("latest"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_line_rank_order())))
    return attach_dimension(ranked, dimension, "legal_name") \
        .select(F.col("rank").cast("int"), "id", "legal_name", "amount")


def top_lines_each_quarter(fact: DataFrame, dimension: DataFrame, k: int) -> DataFrame:
    """Per (year, quarter), its ``k`` largest lines.

    ``row_number() <= k`` lets Spark keep only k rows per quarter in each
    task before the shuffle, so a large quarter never lands whole in one task.
    """
    per_quarter = Window.partitionBy("year", "quarter").orderBy(*_line_rank_order())
    top = fact.select("id", "entity_id", "year", "quarter", "amount") \
        .withColumn("rank", F.row_number().over(per_quarter)) \
        .filter(F.col("rank") <= k)
    return attach_dimension(top, dimension, "legal_name") \
        .select("year", "quarter", F.col("rank").cast("int"), "id", "legal_name", "amount")


def _named_totals(fact: DataFrame, dimension: DataFrame, group: str) -> DataFrame:
    named = attach_dimension(per_entity(fact), dimension, group)
    return named.groupBy(group).agg(
        _total("total").alias("total"),
        F.sum("amounts").alias("amounts"),
    )


def top_operators_by_mean(fact: DataFrame, dimension: DataFrame, k: int) -> DataFrame:
    """The ``k`` names with the largest mean line amount (nulls last, ties by name)."""
    means = _named_totals(fact, dimension, "legal_name") \
        .select("legal_name", mean_of(F.col("total"), F.col("amounts")).alias("mean_amount"))
    order = [F.col("mean_amount").desc_nulls_last(), F.col("legal_name").asc()]
    top = means.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "legal_name", "mean_amount")


def top_names_by_total(fact: DataFrame, dimension: DataFrame, k: int) -> DataFrame:
    """The ``k`` names with the largest totals (nulls last, ties by name), ranked."""
    totals = _named_totals(fact, dimension, "legal_name").select("legal_name", "total")
    order = [F.col("total").desc_nulls_last(), F.col("legal_name").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "legal_name", "total")


def dashboard_summary(fact: DataFrame, dimension: DataFrame, k: int = 5) -> DataFrame:
    """One row: grand total, mean line amount and the top-``k`` names by total.

    The totals of the names and of everything come from one pass; the grand total sorts first.
    """
    named = attach_dimension(per_entity(fact), dimension, "legal_name")
    totals = named.rollup("legal_name").agg(
        F.grouping("legal_name").alias("overall"), _total("total").alias("total"), F.sum("amounts").alias("amounts"))
    leading = totals.orderBy(F.col("overall").desc(), F.col("total").desc_nulls_last(), F.col("legal_name")).limit(k + 1)
    overall = F.col("overall") == 1
    name = F.when(~overall, F.struct(F.col("total").isNull().alias("missing"), (-F.col("total")).alias("rank"), "legal_name", "total"))
    ranked = F.array_sort(F.collect_list(name))
    return leading.agg(
        F.coalesce(F.max(F.when(overall, F.col("total"))), F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
        F.coalesce(F.max(F.when(overall, mean_of(F.col("total"), F.col("amounts")))), F.lit(0.0)).alias("mean_line_amount"),
        F.transform(ranked, lambda r: F.struct(r["legal_name"].alias("legal_name"), r["total"].alias("total"))).alias("top_operators"))


def total_by_state_latest_year(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per state, the total of the latest year (null when all amounts are null).

    Totals are kept per state and year first, so the latest year is found among a few rows.
    """
    totals = total_by_state_and_year(fact, dimension)
    latest = totals.withColumn("latest", F.max("year").over(Window.partitionBy()))
    return latest.filter(F.col("year") == F.col("latest")).select("state", "total") \
        .orderBy(F.col("total").desc_nulls_last())


def total_by_state_and_year(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per (state, year): line count and total over the whole fact."""
    named = attach_dimension(per_entity(fact, "year"), dimension, "state")
    return named.groupBy("state", "year").agg(
        F.sum("lines").alias("lines"), _total("total").alias("total"))


def quarterly_totals_by_operator(fact: DataFrame) -> DataFrame:
    """Per (entity_id, year, quarter): line count and total."""
    return per_entity(fact, "year", "quarter").select("entity_id", "year", "quarter", "lines", "total")


def operator_summary(fact: DataFrame, dimension: DataFrame) -> DataFrame:
    """One profile row per operator with lines: counts, total, mean and latest period."""
    stats = fact.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _total().alias("total"),
        F.count("amount").alias("amounts"),
        F.max(F.struct("year", "quarter")).alias("latest"),
    )
    joined = attach_dimension(stats, dimension, "legal_name", "state")
    return joined.select(
        "entity_id", "legal_name", "state",
        "lines",
        "total",
        mean_of(F.col("total"), F.col("amounts")).alias("mean_amount"),
        F.col("latest.year").alias("latest_year"),
        F.col("latest.quarter").alias("latest_quarter"),
    )


HISTORY_COLUMNS = ("position", "id", "year", "quarter", "amount", "quarter_label", "amount_brl")
HISTORY_BUCKET_IDS = 1 << 20


def operator_history(fact: DataFrame, entity_id: str) -> DataFrame:
    """All fact lines of one key, newest period first, then by id."""
    return fact.filter(F.col("entity_id") == F.lit(entity_id)) \
        .select("id", "year", "quarter", "amount").orderBy(*_newest_first())


def _displayed(line) -> "F.Column":
    """A line with ``quarter_label`` and ``amount_brl``, as the detail view shows it."""
    copied = [line[c].alias(c) for c in HISTORY_COLUMNS[:5]]
    return F.struct(*copied, F.concat(line["quarter"].cast("string"), F.lit("º")).alias("quarter_label"),
                    brl_money(line["amount"]).alias("amount_brl"))


def history_page(fact: DataFrame, entity_id: str, page: int, limit: int) -> DataFrame:
    """The lines at positions (page - 1) * limit + 1 to page * limit of an operator's history."""
    first = (page - 1) * limit
    lines = operator_history(fact, entity_id).offset(first).limit(limit)
    place = F.row_number().over(Window.orderBy(*_newest_first()))
    placed = lines.withColumn("position", (place + F.lit(first)).cast("bigint"))
    return placed.select(_displayed(F.struct(*HISTORY_COLUMNS[:5])).alias("line")).select("line.*")


def history_pages(fact: DataFrame, asked: DataFrame, limit: int = 10) -> DataFrame:
    """The whole history of each requested key in pages of ``limit`` lines.

    ``asked`` has ``ident`` and ``requests``.  Lines are numbered inside a quarter and a range of
    ids, after the lines of newer ones, so a large operator is spread over many tasks.
    """
    bucket = F.floor(F.col("id") / HISTORY_BUCKET_IDS)
    lines = fact.withColumnRenamed("entity_id", "ident").join(asked.select("ident"), "ident", "left_semi").withColumn("bucket", bucket)
    group = ["ident", "year", "quarter", "bucket"]
    newest = Window.partitionBy("ident").orderBy(F.col("year").desc(), F.col("quarter").desc(), "bucket")
    groups = lines.groupBy(*group).agg(F.count(F.lit(1)).alias("here")).withColumns({
        "before": F.sum("here").over(newest) - F.col("here"), "all_lines": F.sum("here").over(Window.partitionBy("ident"))})
    inside = lines.withColumn("inside", F.row_number().over(Window.partitionBy(*group).orderBy("id")))
    placed = inside.join(groups, group).withColumn("position", (F.col("before") + F.col("inside")).cast("bigint"))
    pages = placed.groupBy("ident", F.floor((F.col("position") - 1) / limit + 1).alias("page")).agg(
        F.first("all_lines").alias("all_lines"), F.array_sort(F.collect_list(F.struct(*HISTORY_COLUMNS[:5]))).alias("lines"))
    return pages.join(asked, "ident").select("ident", "page", F.ceil(F.col("all_lines") / limit).alias("total_pages"), "requests",
                                           F.transform("lines", _displayed).alias("lines"))


def expense_changes(totals: DataFrame) -> DataFrame:
    """Quarterly totals beside those of one and of four calendar quarters before.

    Found by quarter number, so a skipped quarter leaves a null instead of an older total.
    """
    number = F.col("year") * 4 + F.col("quarter")

    def earlier(quarters: int):
        then = Window.partitionBy("entity_id").orderBy(number).rangeBetween(-quarters, -quarters)
        return F.max("total").over(then)

    def change(name: str):
        before = F.col(name).cast("double")
        return F.when(before != 0, 100 * (F.col("total") - F.col(name)).cast("double") / F.abs(before))

    both = totals.withColumns({"previous_total": earlier(1), "year_ago_total": earlier(4)})
    return both.select("entity_id", "year", "quarter", "total", "previous_total", "year_ago_total",
                       change("previous_total").alias("change_pct"), change("year_ago_total").alias("year_change_pct"))
