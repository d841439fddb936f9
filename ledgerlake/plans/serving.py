"""Jobs behind the reporting screens: the star, rankings, summaries, search and
bulk answers to logged API requests.

Reports that do not show fact ids read the enriched lines directly (one fact
row per enriched line), so they skip the id numbering shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerlake.functions.search import page_param_valid, page_param_value
from ledgerlake.operators import reports
from ledgerlake.operators.search import (clean_ident, lookup_index, page_meta,
                                         paginate_entities, search_entities, term_matches)
from ledgerlake.operators.star import EACH_QUARTER, LATEST_QUARTER, leading_fact
from ledgerlake.plans import inputs
from ledgerlake.session import dataset_folder
from ledgerlake.sources.exports import write_json_lines
from ledgerlake.sources.staging import staged
from ledgerlake.sources.tables import API_REQUESTS, read_table

LIST_ROUTE = "/api/operadoras"
LOOKUP_ROUTE = "/api/operadoras/<cnpj_ou_registro>"
HISTORY_ROUTE = "/api/operadoras/<registro_ans>/despesas"

DEFAULT_SEARCH_TERM = "saúde"

# Matches of a search term are numbered in groups of operators whose keys begin alike.
KEY_GROUP_CHARS = 4


def build_entity_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.dimension(spark, tables_dir)


def build_expense_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.fact(spark, tables_dir)


def shared_name_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legal names held by two or more operator keys, with the keys sorted."""
    dim = inputs.dimension(spark, tables_dir)
    return dim.groupBy("legal_name").agg(
        F.count(F.lit(1)).alias("operators"),
        F.array_sort(F.collect_list("entity_id")).alias("entity_ids"),
    ).filter(F.col("operators") >= 2)


def top_lines_overall(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The largest lines of all; only the parts of filings that hold them are numbered."""
    return reports.top_lines(leading_fact(inputs.enriched(spark, tables_dir), k), inputs.names(spark, tables_dir), k)


def top_lines_latest_quarter(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    fact = leading_fact(inputs.enriched(spark, tables_dir), k, LATEST_QUARTER)
    return reports.top_lines(fact, inputs.names(spark, tables_dir), k, latest_quarter=True)


def top_lines_each_quarter(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    fact = leading_fact(inputs.enriched(spark, tables_dir), k, EACH_QUARTER)
    return reports.top_lines_each_quarter(fact, inputs.names(spark, tables_dir), k)


def top_operators_by_mean(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return reports.top_operators_by_mean(inputs.enriched(spark, tables_dir),
                                         inputs.names(spark, tables_dir), k)


def top_operators_by_total(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The operator names with the largest totals, as the dashboard embeds them."""
    return reports.top_names_by_total(inputs.enriched(spark, tables_dir), inputs.names(spark, tables_dir), k)


def total_by_state_latest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_by_state_latest_year(inputs.enriched(spark, tables_dir),
                                              inputs.names(spark, tables_dir))


def total_by_state_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.total_by_state_and_year(inputs.enriched(spark, tables_dir),
                                           inputs.names(spark, tables_dir))


def dashboard_summary(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return reports.dashboard_summary(inputs.enriched(spark, tables_dir),
                                     inputs.names(spark, tables_dir), k)


def operator_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.operator_summary(inputs.enriched(spark, tables_dir),
                                    inputs.names(spark, tables_dir))


def quarterly_totals_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarterly_totals_by_operator(inputs.enriched(spark, tables_dir))


def expense_changes_by_operator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each operator's quarterly total against the quarter before and the year before."""
    return reports.expense_changes(quarterly_totals_by_operator(spark, tables_dir))


# Field names of the operator objects served to downstream services.
API_FIELDS = (("entity_id", "registro_ans"), ("tax_id", "cnpj"), ("legal_name", "razao_social"),
              ("modality", "modalidade"), ("state", "uf"))


def export_operators_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension as JSON objects with the serving API's field names; writes JSON lines."""
    dim = staged(inputs.dimension(spark, tables_dir), "operators")
    api = [F.col(ours).alias(theirs) for ours, theirs in API_FIELDS]
    write_json_lines(dim.select(*api), dataset_folder(spark, tables_dir, "exports", "operators_json"))
    return dim.select("entity_id",
                      F.to_json(F.struct(*api), {"ignoreNullFields": "false"}).alias("json"))


def search_operators(spark: SparkSession, tables_dir: str,
                     term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    return search_entities(inputs.dimension(spark, tables_dir), term)


def paginate_operators(spark: SparkSession, tables_dir: str, term: str = "", page: int = 1,
                       limit: int = 10) -> DataFrame:
    return paginate_entities(inputs.dimension(spark, tables_dir), term, page, limit)


def count_operator_pages(spark: SparkSession, tables_dir: str, term: str = "", page: int = 1,
                         limit: int = 10) -> DataFrame:
    return page_meta(inputs.dimension(spark, tables_dir), term, page, limit)


def list_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator-list requests with parsed paging parameters and validity flags."""
    req = read_table(spark, tables_dir, API_REQUESTS).filter(F.col("route") == LIST_ROUTE)
    return req.select(
        "request_id",
        F.coalesce(F.col("args.term"), F.lit("")).alias("term"),
        page_param_valid(F.col("args.page")).alias("page_ok"),
        page_param_valid(F.col("args.page_limit")).alias("limit_ok"),
        page_param_value(F.col("args.page"), 1).alias("page"),
        page_param_value(F.col("args.page_limit"), 10).alias("limit"),
    )


def reject_invalid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = list_requests(spark, tables_dir)
    return req.filter(~F.col("page_ok") | ~F.col("limit_ok")).select(
        "request_id", (~F.col("page_ok")).alias("bad_page"), (~F.col("limit_ok")).alias("bad_limit"))


def answer_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page each valid operator-list request asked for, one row per (request, position).

    Each distinct term is matched once; each request is expanded only to the
    positions that exist for its term, and joined on (term, position).  Matches are numbered inside
    groups of neighbouring keys, after the matches of earlier groups, so a term that fits every
    operator does not land in one task.
    """
    valid = list_requests(spark, tables_dir).filter(F.col("page_ok") & F.col("limit_ok"))
    dim = staged(inputs.dimension(spark, tables_dir).select("entity_id", "tax_id", "legal_name"), "searched-operators")
    matches = term_matches(valid.select("term").distinct(), dim)
    matches = matches.withColumn("keys", F.substring("entity_id", 1, KEY_GROUP_CHARS))
    groups = matches.groupBy("term", "keys").agg(F.count(F.lit(1)).alias("here")) \
        .withColumn("up_to", F.sum("here").over(Window.partitionBy("term").orderBy("keys")))
    counts = groups.groupBy("term").agg(F.max("up_to").alias("matched"))
    big = "decimal(38,0)"
    wanted = valid.join(counts, "term").select(
        "request_id", "term",
        ((F.col("page").cast(big) - 1) * F.col("limit").cast(big) + 1).alias("lo"),
        F.least(F.col("page").cast(big) * F.col("limit").cast(big),
                F.col("matched").cast(big)).alias("hi"),
    ).filter(F.col("lo") <= F.col("hi"))
    wanted = wanted.select("request_id", "term", F.explode(F.sequence(
        F.col("lo").cast("bigint"), F.col("hi").cast("bigint"))).alias("position"))
    inside = F.row_number().over(Window.partitionBy("term", "keys").orderBy("entity_id"))
    ranked = matches.withColumn("inside", inside).join(groups, ["term", "keys"]) \
        .withColumn("position", F.col("up_to") - F.col("here") + F.col("inside"))
    return wanted.join(ranked, ["term", "position"]).select(
        "request_id", "position", "entity_id", "legal_name")


def answer_lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each operator-detail request, the operator with that key or tax id."""
    req = read_table(spark, tables_dir, API_REQUESTS) \
        .filter((F.col("route") == LOOKUP_ROUTE) & F.col("args.ident").isNotNull()) \
        .select("request_id", clean_ident(F.col("args.ident")).alias("ident")) \
        .filter(F.col("ident") != "")
    index = lookup_index(inputs.dimension(spark, tables_dir))
    return req.join(index, "ident").drop("ident")
