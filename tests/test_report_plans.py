"""Reports on small invented ledgers: their rows, and how often and how much of the ledger they read."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import star
from ledgerlake.operators.reports import dashboard_summary, expense_changes, history_pages, top_lines, top_lines_each_quarter
from ledgerlake.plans import history, warehouse

ENRICHED = ("source_file string, line_no bigint, entity_id string, year int, quarter int, amount decimal(15,2), "
            "tax_id string, legal_name string, modality string, state string, tax_id_valid boolean")
NAMES = "entity_id string, legal_name string, state string"


def ledger(spark, lines):
    """lines: (file, line, key, year, quarter, amount)."""
    return spark.createDataFrame([(*line[:5], None if line[5] is None else Decimal(line[5]), None, line[2], None, None, False) for line in lines], ENRICHED)


@pytest.fixture
def many_lines(spark):
    lines = [(f"f{n % 5}", n, str(n % 3), 2023 + n % 5 // 3, n % 5 % 3 + 1, None if n % 7 == 0 else str(n * 37 % 50)) for n in range(200)]
    return ledger(spark, lines)


@pytest.mark.parametrize("among", [star.OVERALL, star.LATEST_QUARTER, star.EACH_QUARTER])
@pytest.mark.parametrize("k", [1, 4, 500])
def test_leading_lines_keep_the_ids_of_the_whole_fact(spark, many_lines, among, k):
    names = spark.createDataFrame([("0", "A", "SP")], NAMES)
    report = (lambda fact: top_lines_each_quarter(fact, names, k)) if among == star.EACH_QUARTER else \
        (lambda fact: top_lines(fact, names, k, latest_quarter=among == star.LATEST_QUARTER))
    whole = report(star.expense_fact(many_lines, bucket_lines=10))
    assert sorted(report(star.leading_fact(many_lines, k, among, bucket_lines=10)).collect()) == sorted(whole.collect())


def times_read(spark, job):
    """How often a job computes the lines it is given, counted by rows that pass an accumulator."""
    rows = [(f"f{n % 3}", n, str(n % 4), 2024, n % 3 + 1, str(n)) for n in range(60)]
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch
    job(ledger(spark, rows).mapInArrow(count, ENRICHED)).collect()
    return passed.value / len(rows)


def test_reads_of_the_ledger(spark):
    names = spark.createDataFrame([("0", "A", "SP")], NAMES)
    assert times_read(spark, star.expense_fact) == 1
    assert times_read(spark, lambda lines: dashboard_summary(lines, names)) == 1
    assert times_read(spark, lambda lines: top_lines(star.leading_fact(lines, 3), names, 3)) <= 2


def test_dashboard(spark):
    names = spark.createDataFrame([("1", "B", "SP"), ("2", "A", "SP"), ("3", "C", "SP"), ("4", "C", "RJ")], NAMES)
    lines = ledger(spark, [("f", 1, "1", 2024, 1, "5"), ("f", 2, "2", 2024, 1, "5"), ("f", 3, "3", 2024, 1, None), ("f", 4, "4", 2024, 1, "-3"), ("f", 5, "5", 2024, 1, None)])
    found = dashboard_summary(lines, names, k=4).collect()
    assert len(found) == 1 and (found[0].total_amount, found[0].mean_line_amount) == (Decimal("7.00"), 7 / 3)
    assert [tuple(t) for t in found[0].top_operators] == [("A", Decimal("5.00")), ("B", Decimal("5.00")), ("C", Decimal("-3.00")), ("DESCONHECIDO", None)]
    empty = dashboard_summary(lines.where("false"), names).collect()
    assert [tuple(r) for r in empty] == [(Decimal("0.00"), 0.0, [])]


def test_changes_skip_missing_quarters(spark):
    totals = spark.createDataFrame([("1", 2023, 1, Decimal(10)), ("1", 2023, 4, Decimal(4)), ("1", 2024, 1, Decimal(5)), ("2", 2024, 1, None)],
                                   "entity_id string, year int, quarter int, total decimal(25,2)")
    found = {(r.entity_id, r.year, r.quarter): (r.previous_total, r.year_ago_total, r.change_pct, r.year_change_pct) for r in expense_changes(totals).collect()}
    assert found == {("1", 2023, 1): (None,) * 4, ("1", 2023, 4): (None,) * 4, ("1", 2024, 1): (Decimal(4), Decimal(10), 25.0, -50.0), ("2", 2024, 1): (None,) * 4}


def test_a_history_reads_few_files_and_is_written_once(spark, data_root, workdir, monkeypatch):
    tables = f"{data_root}/sf0.001"
    monkeypatch.setattr(history, "dataset_folder", lambda _, __, *parts: "/".join([workdir, *parts]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small data would make one file
    fact = history.histories(spark, tables)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    monkeypatch.setattr(history.inputs, "fact", lambda *_: pytest.fail("the fact was numbered again"))
    key = fact.groupBy("entity_id").count().orderBy("count", "entity_id").first()["entity_id"]
    assert history.operator_expense_history(spark, tables, key).count() > 0
    ranges = fact.groupBy(F.input_file_name().alias("file")).agg(F.min("entity_id").alias("low"), F.max("entity_id").alias("high"))
    assert ranges.count() > 2 and ranges.where(F.lit(key).between(F.col("low"), F.col("high"))).count() <= 2


def test_numbering_moves_each_line_once_without_its_registry_rows(spark):
    lines = spark.createDataFrame([("f", n, str(n % 4), 2024, 1, None) for n in range(1, 41)] + [("g", 1, "x", 2024, 2, None)],
                                  "source_file string, line_no long, entity_id string, year int, quarter int, amount decimal(15,2)")
    registry = spark.createDataFrame([("1", "A"), ("1", "B"), ("1", "B"), ("2", "C")], "entity_id string, legal_name string")
    fact = star.fact_of_lines(lines, registry, bucket_lines=7)
    assert [r.entity_id for r in fact.orderBy("id").collect()] == [str(n % 4) for n in range(1, 41) for _ in range(3 if n % 4 == 1 else 1)]
    assert sorted(r.id for r in fact.collect()) == list(range(1, 61))
    stored = next(path for path in fact.inputFiles() if "numbered-lines" in path).rsplit("/", 1)[0]
    numbered = spark.read.parquet(stored)
    assert numbered.count() == 40 and "legal_name" not in numbered.columns


def test_pages_are_collected_before_their_texts_are_made(spark):
    fact = spark.createDataFrame([(1, "1", 2024, 1, None)], "id long, entity_id string, year int, quarter int, amount decimal(15,2)")
    pages = history_pages(fact, spark.createDataFrame([("1", 2)], "ident string, requests long"))
    above, below = pages._jdf.queryExecution().optimizedPlan().toString().split("collect_list", 1)
    assert "format_number" in above and "format_number" not in below
    assert pages.first().lines[0].amount_brl == "R$ 0,00"


def test_a_star_load_reads_its_lines_once(spark, workdir):
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch
    schema = "source_file string, line_no long, entity_id string, year int, quarter int, amount decimal(15,2)"
    lines = spark.createDataFrame([("f", n, str(n % 3), 2024, 1, None) for n in range(30)], schema).mapInArrow(count, schema)
    registry = spark.createDataFrame([("1", "A", None, None, None, True)], "entity_id string, legal_name string, tax_id string, modality string, state string, tax_id_valid boolean")
    entities, expenses = warehouse.load_star_from(spark, workdir, lines, registry)
    assert (entities.count(), expenses.count(), passed.value) == (3, 30, 30)
