"""Period merges into the loaded star, on a few made-up lines."""

from decimal import Decimal

import pytest

from ledgerlake.operators.enrich import registry_attributes
from ledgerlake.plans import warehouse

SCHEMA = "source_file string, line_no long, entity_id string, year int, quarter int, amount decimal(15,2)"


def lines(spark, quarter, *rows):
    return spark.createDataFrame([(f"2024_{quarter}T_x.zip", n, key, 2024, quarter, Decimal(amount)) for n, (key, amount) in enumerate(rows, 2)], SCHEMA)


def star(spark, folder):
    entities, expenses = warehouse.register_star(spark, folder)
    return sorted(r.entity_id for r in entities.collect()), sorted((r.id, r.entity_id, r.quarter, r.amount) for r in expenses.collect())


def test_a_merge_replaces_its_periods_only(spark, workdir, monkeypatch):
    registry = registry_attributes(spark.createDataFrame(
        [("1001", None, "ALFA", "SP", None)], "registro_operadora string, cnpj string, razao_social string, uf string, modalidade string"))
    warehouse.load_star_from(spark, workdir, lines(spark, 1, ("1001", 5), ("1001", 6)).union(lines(spark, 2, ("1002", 7))), registry)
    path = warehouse.table_path(spark, workdir, warehouse.EXPENSES)

    def files_of_first_quarter():
        return {f for f in spark.read.parquet(path).inputFiles() if "/quarter=1/" in f}

    before = files_of_first_quarter()

    new = lines(spark, 2, ("1003", 8), ("1001", 9))
    with monkeypatch.context() as stopped:  # ends between the two tables
        stopped.setattr(warehouse, "write_entities", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.merge_periods(spark, workdir, new, registry)
    for _ in range(2):  # a rerun changes nothing
        warehouse.merge_periods(spark, workdir, new, registry)
        assert star(spark, workdir) == (["1001", "1002", "1003"], [(1, "1001", 1, 5), (2, "1001", 1, 6), (3, "1003", 2, 8), (4, "1001", 2, 9)])
    assert before and files_of_first_quarter() == before


def test_a_preview_shows_what_a_merge_will_change(spark, workdir):
    registry = registry_attributes(spark.createDataFrame(
        [("1001", None, "ALFA", "SP", None)] * 2, "registro_operadora string, cnpj string, razao_social string, uf string, modalidade string"))
    warehouse.load_star_from(spark, workdir, lines(spark, 1, ("1001", 5)).union(lines(spark, 2, ("1001", 6), ("1002", 7), ("1004", 1))), registry)
    new = lines(spark, 2, ("1003", 8), ("1001", 9), ("1004", 1)).union(lines(spark, 3, ("1002", 4)))
    before = star(spark, workdir)
    expenses = spark.read.parquet(warehouse.table_path(spark, workdir, warehouse.EXPENSES))
    preview = {tuple(r)[:3]: tuple(r)[3:] for r in warehouse.merge_preview(expenses, warehouse.enrich(new, registry)).collect()}
    assert preview == {("1001", 2024, 2): (2, 2, 12, 18, 6), ("1002", 2024, 2): (1, 0, 7, None, -7), ("1003", 2024, 2): (0, 1, None, 8, 8),
                       ("1004", 2024, 2): (1, 1, 1, 1, 0), ("1002", 2024, 3): (0, 1, None, 4, 4)}
    assert star(spark, workdir) == before


def test_a_preview_adds_up_to_the_merge(spark, data_root):
    tables = f"{data_root}/sf0.001"
    preview = warehouse.preview_refiled_quarters(spark, tables).groupBy("year", "quarter").agg({"new_lines": "sum", "new_total": "sum"}).collect()
    merged = {(r.year, r.quarter): (r.lines, r.total) for r in warehouse.merge_star_by_period(spark, tables).collect()}
    assert preview and all(merged[r.year, r.quarter] == (r["sum(new_lines)"], r["sum(new_total)"]) for r in preview)
