"""What logged API requests get when a loaded star answers them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlake.functions.search import page_param_valid, page_param_value
from ledgerlake.operators.search import clean_ident, lookup_index, term_matches
from ledgerlake.plans.serving import HISTORY_ROUTE, LIST_ROUTE, LOOKUP_ROUTE
from ledgerlake.plans.warehouse import load_star, register_star
from ledgerlake.sources.tables import API_REQUESTS, read_table

SINGLE_RECORD_ROUTES = ("/api/estatisticas", "/")


def valid_list_request(route: Column, args: Column) -> Column:
    """Whether a request asks for a page of operators that can exist."""
    valid = (route == LIST_ROUTE) & page_param_valid(args["page"]) & page_param_valid(args["page_limit"])
    return F.coalesce(valid, F.lit(False))


def response_status(route: Column, valid: Column, known: Column) -> Column:
    """The response code, from whether paging is ``valid`` and the operator asked for is ``known``."""
    return (F.when(route == LIST_ROUTE, F.when(valid, 200).otherwise(500))
            .when(route == LOOKUP_ROUTE, F.when(known, 200).otherwise(400))
            .when((route == HISTORY_ROUTE) | route.isin(*SINGLE_RECORD_ROUTES), 200).otherwise(404))


def replay_requests(requests: DataFrame, entities: DataFrame, expenses: DataFrame) -> DataFrame:
    """Response code, number of records and, for operator lists, of matches on all pages.

    Terms, identifiers and keys are counted once each; requests then look their numbers up.
    """
    route, args = F.col("route"), F.col("args")
    valid = valid_list_request(route, args)
    asked = requests.select(
        "request_id", "route", valid.alias("valid"),
        F.when(valid, F.coalesce(args["term"], F.lit(""))).alias("term"),
        F.when(valid, page_param_value(args["page"], 1)).cast("decimal(38,0)").alias("page"),
        F.when(valid, page_param_value(args["page_limit"], 10)).cast("decimal(38,0)").alias("limit"),
        F.when(route == LOOKUP_ROUTE, clean_ident(args["ident"])).alias("ident"),
        F.when(route == HISTORY_ROUTE, args["ident"]).alias("key"))
    terms = asked.filter("term is not null").select("term").distinct()
    matches = term_matches(terms, entities.select("entity_id", "tax_id", "legal_name")).groupBy("term").agg(F.count(F.lit(1)).alias("found"))
    known = lookup_index(entities).select("ident", F.lit(True).alias("known")).filter("ident != ''")
    lines = expenses.groupBy(F.col("entity_id").alias("key")).agg(F.count(F.lit(1)).alias("lines"))
    answered = asked.join(matches, "term", "left").join(known, "ident", "left").join(lines, "key", "left") \
        .withColumn("found", F.when(F.col("valid"), F.coalesce("found", F.lit(0))))
    before = (F.col("page") - 1) * F.col("limit")
    on_page = F.greatest(F.lit(0), F.least(F.col("found") - before, F.col("limit"))).cast("bigint")
    has_record = F.coalesce("known", F.lit(False))
    return answered.select(
        "request_id", "route",
        response_status(route, F.col("valid"), has_record).alias("status"),
        F.when(F.col("valid"), on_page).when(route == LOOKUP_ROUTE, has_record.cast("bigint"))
        .when(route == HISTORY_ROUTE, F.coalesce("lines", F.lit(0))).when(route.isin(*SINGLE_RECORD_ROUTES), 1).otherwise(0).cast("bigint").alias("records"),
        F.col("found").alias("matches"))


def replay_on_loaded_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the request log on the star as it is, without reading the ledger."""
    return replay_requests(read_table(spark, tables_dir, API_REQUESTS), *register_star(spark, tables_dir))


def replay_requests_on_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star, then replay the request log on it."""
    load_star(spark, tables_dir)
    return replay_on_loaded_star(spark, tables_dir)
