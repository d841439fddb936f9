"""Jobs on small made-up tables that hold what large ones rarely show."""

import pytest

from ledgerlake.plans import consolidation, enrichment, history, serving
from ledgerlake.sources import exports


@pytest.fixture
def tables(spark, workdir):
    headers = [(f"2024_{q}T_x.zip", "x.csv", ["REG_ANS", "DESCRICAO", "VALOR"]) for q in (1, 2)]
    rows = [("2024_1T_x.zip", 2, ["1001", "EVENTOS", "5,00"]), ("2024_1T_x.zip", 3, ["1002", "EVENTOS", "7,00"]), ("2024_2T_x.zip", 2, ["N/D", "EVENTOS", "1,00"])]
    registry = [("1001", "", "", None, None, None, "SP", None), ("1002", None, "BETA", None, "", None, None, None)]
    requests = [(1, "/api/operadoras", ("", "1", "9" * 25, None)), (2, "/api/operadoras", ("", "2", "1", None)), (3, "/api/operadoras", ("", "9" * 25, "1", None))]
    for name, data, schema in (
            ("filing_headers", headers, "source_file string, member string, names array<string>"),
            ("filing_rows", rows, "source_file string, line_no long, fields array<string>"),
            ("operator_registry", registry, "registro_operadora string, cnpj string, razao_social string, nome_fantasia string, modalidade string, cidade string, uf string, data_registro_ans string"),
            ("api_requests", requests, "request_id long, route string, args struct<term:string,page:string,page_limit:string,ident:string>")):
        spark.createDataFrame(data, schema).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


def test_a_quarter_with_invalid_keys_only_keeps_its_row(spark, tables):
    found = consolidation.approx_distinct_filers_per_quarter(spark, tables).collect()
    assert {(r.quarter, r.filers) for r in found} == {(1, 2), (2, 0)}


def test_export_keeps_empty_text_apart_from_null(spark, tables):
    written = enrichment.enrich_expense_lines(spark, tables).drop("source_file", "line_no").collect()
    back = enrichment.reload_enriched_export(spark, tables).collect()
    assert sorted(map(str, back)) == sorted(map(str, written))
    assert {(r.entity_id, r.tax_id, r.modality) for r in back} == {("1001", "", "Desconhecida"), ("1002", None, "")}


def test_huge_limits_are_answered(spark, tables):
    found = serving.answer_search_requests(spark, tables).collect()
    assert {(r.request_id, r.position, r.entity_id) for r in found} == {(1, 1, "1001"), (1, 2, "1002"), (2, 2, "1002")}


def test_late_pages_are_answered_like_first_ones(spark, workdir):
    keys = [str(k) for k in range(1000, 1600)]
    spark.createDataFrame([("2024_1T_x.zip", "x.csv", ["REG_ANS", "DESCRICAO", "VALOR"])], "source_file string, member string, names array<string>").write.parquet(f"{workdir}/filing_headers.parquet")
    spark.createDataFrame([("2024_1T_x.zip", n, [key, "EVENTOS", "1,00"]) for n, key in enumerate(keys, 2)], "source_file string, line_no long, fields array<string>").write.parquet(f"{workdir}/filing_rows.parquet")
    spark.createDataFrame([("1", None, "", "", "", "", "", "")], "registro_operadora string, cnpj string, razao_social string, nome_fantasia string, modalidade string, cidade string, uf string, data_registro_ans string").write.parquet(f"{workdir}/operator_registry.parquet")
    spark.createDataFrame([(page, "/api/operadoras", ("", str(page), "1", None)) for page in (1, 500, 600, 601)],
                          "request_id long, route string, args struct<term:string,page:string,page_limit:string,ident:string>").write.parquet(f"{workdir}/api_requests.parquet")
    found = serving.answer_search_requests(spark, workdir).collect()
    assert {(r.request_id, r.position, r.entity_id) for r in found} == {(page, page, keys[page - 1]) for page in (1, 500, 600)} and len(found) == 3


def test_history_pages_hold_every_line_once(spark, tables):
    pages = [history.operator_history_page(spark, tables, "1001", page, 1).collect() for page in (1, 2)]
    assert [(r.position, r.quarter_label, r.amount_brl) for r in pages[0]] == [(1, "1º", "R$ 5,00")] and pages[1] == []
    with pytest.raises(ValueError):
        history.operator_history_page(spark, tables, page=0)


def test_large_exports_are_cut_into_files_of_bounded_length(spark, workdir, monkeypatch):
    monkeypatch.setattr(exports, "LINES_PER_FILE", 10)
    exports.write_csv(spark.range(25).coalesce(1), f"{workdir}/export", ["Ano"])
    sizes = spark.read.option("header", "true").csv(f"{workdir}/export").groupBy("_metadata.file_name").count()
    assert sorted(r["count"] for r in sizes.collect()) == [5, 10, 10]
