"""Streams that stop and start again end up with the rows of one batch run. All input is made up for the test."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.search import lookup_index
from ledgerlake.plans import archives, consolidation, enrichment, inputs, replay, serving
from ledgerlake.session import dataset_folder
from ledgerlake.streaming import jobs
from test_archives import LANDING, LEDGER_1T2025, LEDGER_4T2024, landing_table, zipped

ARGS = "struct<term:string,page:string,page_limit:string,ident:string>"


def bag(df):
    return sorted(str(row) for row in df.collect())


def arrive(spark, folder, part):
    """Append the first or second part of what lands to the input tables."""
    quarter = part + 1
    rows = [(f"2024_{quarter}T_x.zip", n, [key, "EVENTOS", amount]) for n, (key, amount) in enumerate((("1001", "5,00"), ("1002.0", "7,00"), ("N/D", "1,00"), ("1001", "x")), 2)]
    archive = [(f"{LANDING}2024_4T_x.zip", zipped(("a.csv", LEDGER_4T2024, "utf-8"))), (f"{LANDING}2025_1T_x.zip", zipped(("b.csv", LEDGER_1T2025, "utf-8")))][part]
    at = lambda hour, minute: datetime.datetime(2025, 7, 1, hour, minute)
    requests = [[(1, at(13, 0), serving.LIST_ROUTE, ("", "1", "10", None)), (2, at(13, 59), serving.LIST_ROUTE, ("", "x", "10", None)),
                 (3, at(14, 0), serving.LOOKUP_ROUTE, (None, None, None, "10-01"))],
                [(4, at(15, 1), serving.LOOKUP_ROUTE, (None, None, None, "")), (5, at(13, 30), serving.LIST_ROUTE, ("", "0", None, None)),  # two hours late
                 (6, at(14, 5), serving.LOOKUP_ROUTE, (None, None, None, "77")), (7, at(14, 5), "/none", (None, None, None, None)),
                 (8, at(0, 0), "/", None)]][part]
    for name, frame in (
            ("filing_rows", spark.createDataFrame(rows, "source_file string, line_no long, fields array<string>")),
            ("ledger_archives", landing_table(spark, [archive])),
            ("api_requests", spark.createDataFrame(requests, f"request_id long, received_at timestamp_ntz, route string, args {ARGS}"))):
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def tables(spark, workdir):
    headers = [(f"2024_{q}T_x.zip", "x.csv", ["REG_ANS", "DESCRICAO", "VALOR"]) for q in (1, 2)]
    registry = [("1001", "11222333000181", "ALFA", None, None, None, "SP", None)]
    spark.createDataFrame(headers, "source_file string, member string, names array<string>").write.parquet(f"{workdir}/filing_headers.parquet")
    spark.createDataFrame(registry, "registro_operadora string, cnpj string, razao_social string, nome_fantasia string, modalidade string, cidade string, uf string, data_registro_ans string").write.parquet(f"{workdir}/operator_registry.parquet")
    arrive(spark, workdir, 0)
    return workdir


def failed_by_hour(spark, folder):
    """The same counts from a batch replay of the whole log."""
    requests = spark.read.parquet(f"{folder}/api_requests.parquet").select("request_id", F.date_format("received_at", "yyyy-MM-dd HH:00").alias("hour"))
    return replay.replay_requests_on_star(spark, folder).join(requests, "request_id").groupBy("hour", "route") \
        .agg(F.count("*").alias("requests"), F.count_if(F.col("status") != 200).alias("failed"))


@pytest.mark.parametrize("stream, folder, batch", [
    (jobs.stream_consolidate_filings, "consolidate_filings", consolidation.consolidate_filings),
    (jobs.stream_total_by_name_state, "total_by_name_state", enrichment.total_by_name_state),
    (jobs.stream_archive_ingest, "archive_ingest", archives.consolidate_archives),
    (jobs.stream_answer_lookup_requests, "answer_lookup_requests", serving.answer_lookup_requests),
    (jobs.stream_failed_requests_by_hour, "failed_requests_by_hour", failed_by_hour)])
def test_a_restarted_stream_equals_a_batch_run(spark, tables, stream, folder, batch):
    assert bag(stream(spark, tables)) == bag(batch(spark, tables)) != []
    arrive(spark, tables, 1)
    expected = bag(batch(spark, tables))
    assert bag(stream(spark, tables)) == expected
    # A stop between a batch's output and its commit leaves the output without a commit entry.
    commits = dataset_folder(spark, tables, "streams", folder, "checkpoint", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for path in glob.glob(f"{commits}/{last}") + glob.glob(f"{commits}/.{last}.crc"):
        os.remove(path)
    assert bag(stream(spark, tables)) == expected


@pytest.mark.parametrize("stream, folder", [
    (jobs.stream_total_by_name_state, "total_by_name_state"),
    (jobs.stream_failed_requests_by_hour, "failed_requests_by_hour"),
    (jobs.stream_consolidate_filings, "consolidate_filings")])
def test_files_that_wait_together_make_one_batch(spark, tables, stream, folder):
    arrive(spark, tables, 1)
    stream(spark, tables)
    assert [f for f in os.listdir(dataset_folder(spark, tables, "streams", folder, "checkpoint", "commits")) if f.isdigit()] == ["0"]


def steps(df, *words):
    """The steps of a query's plan that mention all the words."""
    return [step for step in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if all(word in step for word in words)]


def test_file_names_are_not_read_again_for_every_line(spark, tables):
    on_lines = steps(inputs.consolidated(spark, tables), "Filter", "size(fields")
    assert on_lines and not [step for step in on_lines if "split(" in step]


def test_known_operators_take_one_pass_over_the_ledger(spark, tables):
    assert len(steps(lookup_index(inputs.dimension(spark, tables)), "Relation", "fields#")) == 1
