"""A small landing folder built here, with one odd case per rule.

All ledger and registry content below is made up for the test.
"""

import datetime
import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.enrich import enrich, registry_attributes, with_repaired_keys
from ledgerlake.operators import reports
from ledgerlake.plans import archives as archive_jobs
from ledgerlake.plans.warehouse import ingest_new_archives
from ledgerlake.sources.archives import decode_archives, landed_ledger_archives

LANDING = "/landing/ans/contabeis/"

LEDGER_4T2024 = (
    "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\r\n"
    "2024-10-01;1001;411;EVENTOS CONHECIDOS;0;9.000,00\r\n"
    "2024-10-01;1002;411;Sinistros a liquidar;0;2.000,50\r\n"
    "2024-10-01;1001;311;RECEITAS;0;7.777,77\r\n"
    "2024-10-01;1002;411;EVENTOS;0;1,00;extra\r\n")
LEDGER_1T2025 = (
    " Saldo_Final ;cd_operadora;ds_conta\n"
    "1.500,25;1001.0;Despesas administrativas\n"
    "300,00;001002;eventos\n"
    "400,00;9999;EVENTOS\n"
    "50,00;N/D;EVENTOS\n"
    "--;1003;DESPESA\n"
    "10,00;1003\n")
LEDGER_2T2025 = "registro_ans;valor\n1001;-100,00\n1003;600,00\n8888;250,00\n"
REGISTRY = (
    "REGISTRO_OPERADORA;CNPJ;Razao_Social;Nome_Fantasia;Modalidade;UF;Data_Registro_ANS\n"
    "1001;11.222.333/0001-81;ALFA SAÚDE;Alfa;Cooperativa;SP;2001-01-01\n"
    "1002;00000000000191;BETA VIDA;Beta;;RJ;2002-01-01\n"
    "1003;11222333000182;ALFA SAÚDE;Alfa Sul;Autogestão;;2003-01-01\n"
    "1004;00000000000000;GAMA;Gama;Cooperativa;MG;2004-01-01\n")


def zipped(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text, charset in members:
            archive.writestr(name, text.encode(charset))
    return buffer.getvalue()


def landing_table(spark, files):
    when = datetime.datetime(2025, 7, 1)
    rows = [(path, when, len(content), bytearray(content)) for path, content in files]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


@pytest.fixture(scope="module")
def archives(spark):
    files = [
        (LANDING + "2024_4T_4T2024.zip", zipped(("4T2024.csv", LEDGER_4T2024, "latin-1"))),
        (LANDING + "2025_1T_1T2025.zip", zipped(("__MACOSX/x.csv", "junk", "latin-1"),
                                                ("dados/", "", "latin-1"),
                                                ("dados/1T2025.TXT", LEDGER_1T2025, "latin-1"))),
        (LANDING + "2025_2T_2T2025.zip", zipped(("2T2025.csv", LEDGER_2T2025, "latin-1"))),
        (LANDING + "2024_3T_3T2024.zip", zipped(("nota.pdf", "%PDF", "latin-1"))),
        (LANDING + "2025_3T_3T2025.zip", b"this is not a zip"),
        (LANDING + "semnome.zip", zipped(("x.csv", "a;b\n1;2\n", "latin-1"))),
        (LANDING + "2025_2T_UPPER.ZIP", zipped(("a.csv", LEDGER_2T2025, "latin-1"))),
        (LANDING + "reenvio/2025_2T_2T2025.zip", zipped(("2T2025.csv", LEDGER_2T2025, "latin-1"))),
        (LANDING + "cadastro/Relatorio_cadop_utf8.zip", zipped(("Relatorio_cadop.csv", REGISTRY, "utf-8"))),
        (LANDING + "cadastro/Relatorio_cadop_latin1.zip", zipped(("Relatorio_cadop.csv", REGISTRY, "latin-1"))),
    ]
    return landing_table(spark, files)


@pytest.fixture(scope="module")
def staged(archives):
    return decode_archives(landed_ledger_archives(archives)).cache()


@pytest.fixture(scope="module")
def lines(staged):
    return archive_jobs.consolidated_from_stage(staged).cache()


@pytest.fixture(scope="module")
def registry(spark):
    rows = [line.split(";") for line in REGISTRY.strip().split("\n")[1:]]
    table = spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4] or None, r[5] or None) for r in rows],
        "registro_operadora string, cnpj string, razao_social string, nome_fantasia string, "
        "modalidade string, uf string")
    return registry_attributes(table)


def test_consolidated_lines(lines):
    per_file = {r.source_file: r["count"] for r in lines.groupBy("source_file").count().collect()}
    assert per_file == {"2024_4T_4T2024.zip": 2, "2025_1T_1T2025.zip": 5, "2025_2T_2T2025.zip": 3}
    amounts = {(r.source_file, r.line_no): r.amount for r in lines.collect()}
    assert amounts[("2025_1T_1T2025.zip", 6)] is None
    assert amounts[("2024_4T_4T2024.zip", 2)] == Decimal("9000.00")


def test_ingest_report(archives, staged, lines):
    report = {r.source_file: r for r in
              archive_jobs.ingest_report(landed_ledger_archives(archives), staged, lines).collect()}
    assert set(report) == {"2024_4T_4T2024.zip", "2025_1T_1T2025.zip", "2025_2T_2T2025.zip",
                           "2024_3T_3T2024.zip", "2025_3T_3T2025.zip", "semnome.zip"}
    assert report["2024_3T_3T2024.zip"].status == "no_member"
    assert report["2025_3T_3T2025.zip"].status == "not_zip"
    assert report["semnome.zip"].status == "no_period"
    assert report["2025_1T_1T2025.zip"].member == "dados/1T2025.TXT"
    assert sum(r.rows_kept for r in report.values()) == lines.count()


def test_enrichment_and_totals(lines, registry):
    enriched = enrich(lines, registry)
    assert enriched.count() == 9
    assert enriched.filter("tax_id_valid").count() == 5
    totals = {(r.legal_name, r.state): r.total for r in
              reports.total_by_name_state(with_repaired_keys(lines), registry).collect()}
    assert totals == {("ALFA SAÚDE", "SP"): Decimal("10400.25"), ("BETA VIDA", "RJ"): Decimal("2300.50"),
                      ("DESCONHECIDO", "IND"): Decimal("650.00"), ("ALFA SAÚDE", "IND"): Decimal("600.00")}


def test_repeated_registry_key_multiplies_lines(spark, lines, registry):
    doubled = registry.unionByName(registry.filter(F.col("entity_id") == "1002"))
    enriched = enrich(lines, doubled)
    assert enriched.count() == 11
    assert enriched.agg(F.sum("amount")).first()[0] == Decimal("16251.25")


def test_registry_archives_in_both_charsets(spark, archives, monkeypatch):
    monkeypatch.setattr(archive_jobs, "read_table", lambda *_: archives)
    rows = archive_jobs.scan_registry_archive(spark, "unused").collect()
    names = {(r.source_file, r.entity_id): r.legal_name for r in rows}
    assert names[("Relatorio_cadop_utf8.zip", "1001")] == "ALFA SAÚDE"
    assert names[("Relatorio_cadop_latin1.zip", "1001")] == "ALFA SAÚDE"
    assert {r.state for r in rows if r.entity_id == "1003"} == {None}


def test_incremental_ingest_survives_stops(spark, archives, lines, workdir, monkeypatch):
    landed = landed_ledger_archives(archives)
    first = landed.filter(F.col("source_file") == "2024_4T_4T2024.zip")
    ingest_new_archives(spark, first, workdir)
    assert ingest_new_archives(spark, first, workdir).count() == 2
    with monkeypatch.context() as stopped:  # a run that ends after decoding and before its commit
        stopped.setattr(archive_jobs, "consolidated_from_stage", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest_new_archives(spark, landed, workdir)
    full = ingest_new_archives(spark, landed, workdir)
    expected = sorted(tuple(r) for r in lines.collect())
    assert sorted(tuple(r) for r in full.collect()) == expected
    # Lines without their log rows: a replay rewrites the same partitions instead of adding rows.
    lost = f"{workdir}/lost_log"
    full.write.partitionBy("source_file").parquet(f"{lost}/consolidated")
    replay = ingest_new_archives(spark, landed, lost)
    assert sorted(tuple(r) for r in replay.collect()) == expected
