"""Reading ledgers and registries as they arrive: odd members, plain files and real folders.

All ledger and registry content below is made up for the test.
"""

import glob
import io
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import archives as archive_jobs
from ledgerlake.plans import landing
from ledgerlake.sources.archives import (archive_lines, archive_status, decode_archives, landed_ledger_archives,
                                         landed_registry_archives, read_landing_folder, split_fields)

HEADER = "REG_ANS;DESCRICAO;VL_SALDO_FINAL\r\n"


def zipped(text, name="ledger.csv"):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def damaged(text):
    """A ZIP whose list of entries is whole, but whose member breaks off in the middle."""
    content = bytearray(zipped(text))
    content[len(content) // 2:len(content) // 2 + 200] = bytes(200)
    return bytes(content)


def table(spark, files):
    rows = [(f"/landing/ans/contabeis/{name}", bytearray(content)) for name, content in files.items()]
    return landed_ledger_archives(spark.createDataFrame(rows, "path string, content binary"))


def test_no_valid_archive_loses_lines(spark):
    long = "x" * 200_000
    broken = HEADER + "".join(f"{k};EVENTOS {k * 7919 % 10007};1,00\r\n" for k in range(30_000))
    archives = table(spark, {
        "2024_1T_long.zip": zipped(f'{HEADER}1;EVENTOS {long};1,00\r\n2;"EVENTOS ""{long}""";2,00\r\n'),
        "2024_2T_return.zip": zipped(f"{HEADER}1;EVENTOS a\rb;1,00\r\n2;EVENTOS;2,00\r\n"),
        "2024_3T_damaged.zip": damaged(broken)})
    decoded = decode_archives(archives).cache()
    status = {r.source_file: r.status for r in archive_status(decoded).collect()}
    assert status == {"2024_1T_long.zip": "ok", "2024_2T_return.zip": "ok", "2024_3T_damaged.zip": "not_zip"}
    lines = {(r.source_file, r.line_no): r.fields for r in archive_lines(decoded).collect()}
    assert len(lines) == 4
    assert lines["2024_1T_long.zip", 3] == ["2", f'EVENTOS "{long}"', "2,00"]
    assert lines["2024_2T_return.zip", 2] == ["1", "EVENTOS a\rb", "1,00"]
    assert archive_jobs.consolidated_from_stage(decoded).agg(F.sum("amount")).first()[0] == Decimal("6.00")
    names = archive_status(decode_archives(archives, names_only=True))
    assert {(r.status, r.member) for r in names.collect()} == {("ok", "ledger.csv")}


def test_fields_and_quotes():
    cases = {"": [""], "a;;b": ["a", "", "b"], '"a;b";c': ["a;b", "c"], '"a""b";': ['a"b', ""], 'a"b;c"': ['a"b', 'c"'],
             '"ab"c;d': ["abc", "d"], '"open;end': ["open;end"], '"";x': ["", "x"]}
    assert {line: split_fields(line) for line in cases} == cases


def test_real_folder_with_plain_and_zipped_files(spark, workdir, monkeypatch):
    ledgers, registry = f"{workdir}/contabeis/", f"{workdir}/contabeis/cadastro/"
    os.makedirs(registry)
    rows = "REGISTRO_OPERADORA;CNPJ;Razao_Social;Modalidade;UF\n1001;;SAÚDE {};;SP\n"
    for path, content in ((f"{ledgers}2024_1T_a.zip", zipped(HEADER + "1001;EVENTOS;5,00\r\n")), (f"{ledgers}readme.txt", b"text"),
                          (f"{registry}Relatorio.csv", rows.format("PLAIN").encode()), (f"{registry}Relatorio.zip", zipped(rows.format("ZIP"), "r.csv"))):
        with open(path, "wb") as file:
            file.write(content)
    landed = read_landing_folder(spark, ledgers)
    assert [r.source_file for r in landed_ledger_archives(landed, ledgers).collect()] == ["2024_1T_a.zip"]
    monkeypatch.setattr(archive_jobs, "read_table", lambda *_: landed)
    monkeypatch.setattr(archive_jobs, "landed_registry_archives", lambda files: landed_registry_archives(files, registry, plain=True))
    found = archive_jobs.scan_registry_archive(spark, workdir).collect()
    assert {(r.source_file, r.entity_id, r.legal_name) for r in found} == {("Relatorio.csv", "1001", "SAÚDE PLAIN"), ("Relatorio.zip", "1001", "SAÚDE ZIP")}


REGISTRY = "REGISTRO_OPERADORA;CNPJ;Razao_Social;Modalidade;UF\n1001;11222333000181;SAÚDE A;Grupo;SP\n1002;;SAÚDE B;;\n"


def land(folder, **files):
    """Write files into a landing folder; names use __ for / and _o_ for a dot."""
    for name, content in files.items():
        path = f"{folder}/{name.replace('__', '/').replace('_o_', '.')}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(content)


def land_ledgers(folder):
    land(folder, **{"2024_1T_a_o_zip": zipped(HEADER + "1001;EVENTOS;1.005,00\r\n1001;EVENTOS;-7,50\r\n1002;DESPESA;--\r\n"),
                    "2024_2T_b_o_zip": zipped(HEADER + "1002;EVENTOS;20,00\r\n999;SINISTRO;3,00\r\nN/D;EVENTOS;1,00\r\n"),
                    "2024_3T_c_o_zip": b"no archive", "old__2020_1T_o_zip": zipped(HEADER + "1001;EVENTOS;9,00\r\n")})


def exported(spark, folder, name):
    """The header line and the rows of an export, part by part."""
    parts = sorted(glob.glob(f"{landing.current_release(spark, folder).removeprefix('file:')}/exports/{name}/part-*"))
    texts = [open(part, encoding="utf-8").read().splitlines() for part in parts]
    assert len({text[0] for text in texts if text}) == 1
    return texts[0][0], [line for text in texts for line in text[1:]]


TOTALS = {("SAÚDE A", "SP", Decimal("997.50")), ("SAÚDE B", "IND", Decimal("20.00")), ("DESCONHECIDO", "IND", Decimal("3.00"))}


@pytest.mark.parametrize("form", ["plain", "zipped"])
def test_refresh_from_a_folder(spark, workdir, form):
    land_ledgers(workdir)
    land(workdir, **{"cadastro__Relatorio_o_csv": REGISTRY.encode()} if form == "plain" else {"cadastro__x__r_o_zip": zipped(REGISTRY, "r.csv")})
    seen = []
    for _ in range(2):  # a second run publishes the same contents
        assert {tuple(r) for r in landing.refresh_from_landing_folder(spark, workdir).collect()} == TOTALS
        tables = {name: sorted(map(str, landing.released_table(spark, workdir, name).collect()))
                  for name in ("entities", "expenses", "archive_ingest_report", "largest_lines")}
        exports = {name: exported(spark, workdir, name) for name in ("consolidated", "enriched", "aggregate")}
        seen.append((tables, {name: (header, sorted(rows)) for name, (header, rows) in exports.items()}))
    assert seen[0] == seen[1]
    assert exports["aggregate"] == ("RazaoSocial;UF;Valor Despesas", ["SAÚDE A;SP;997.50", "SAÚDE B;IND;20.00", "DESCONHECIDO;IND;3.00"])
    assert exports["consolidated"][0] == "RegistroANS;Ano;Trimestre;Valor Despesas" and len(exports["consolidated"][1]) == 6
    assert exports["enriched"][0] == "RegistroANS;Ano;Trimestre;Valor Despesas;CNPJ;RazaoSocial;Modalidade;UF;CNPJ_Valido"
    assert "1001;2024;1;1005.00;11222333000181;SAÚDE A;Grupo;SP;true" in exports["enriched"][1]
    assert [(r["rank"], r.legal_name, r.amount) for r in landing.released_table(spark, workdir, "largest_lines").orderBy("rank").collect()] == \
        [(1, "SAÚDE A", "R$ 1,005.00"), (2, "SAÚDE B", "R$ 20.00"), (3, "DESCONHECIDO", "R$ 3.00")]
    assert {(r.source_file, r.status, r.rows_kept) for r in landing.released_table(spark, workdir, "archive_ingest_report").collect()} == \
        {("2024_1T_a.zip", "ok", 3), ("2024_2T_b.zip", "ok", 3), ("2024_3T_c.zip", "not_zip", 0)}
    assert spark.table("expenses").count() == 5 and spark.table("entities").count() == 3


@pytest.mark.parametrize("broken", [b"no archive", zipped("name;state\n1;SP\n", "r.csv"), zipped("text", "readme.txt")])
def test_a_registry_that_cannot_be_read_changes_nothing(spark, workdir, broken):
    land_ledgers(workdir)
    with pytest.raises(FileNotFoundError):
        landing.refresh_from_landing_folder(spark, workdir)
    land(workdir, cadastro__Relatorio_o_csv=REGISTRY.encode())
    landing.refresh_from_landing_folder(spark, workdir)
    before = landing.current_release(spark, workdir)
    land(workdir, cadastro__new_o_zip=broken)
    with pytest.raises(ValueError):
        landing.refresh_from_landing_folder(spark, workdir)
    assert landing.current_release(spark, workdir) == before


def test_a_run_that_stops_midway_is_not_seen(spark, workdir, monkeypatch):
    land_ledgers(workdir)
    land(workdir, cadastro__Relatorio_o_csv=REGISTRY.encode())
    with monkeypatch.context() as patched:
        patched.setattr(landing, "write_entities", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            landing.refresh_from_landing_folder(spark, workdir)
    with pytest.raises(LookupError):
        landing.current_release(spark, workdir)
    assert {tuple(r) for r in landing.refresh_from_landing_folder(spark, workdir).collect()} == TOTALS


def test_an_earlier_result_outlives_later_jobs(spark, workdir):
    content = zipped(HEADER + "1001;EVENTOS;5,00\r\n")
    spark.createDataFrame([("/landing/ans/contabeis/2024_1T_a.zip", bytearray(content)), ("/landing/ans/contabeis/notes.zip", bytearray(content))],
                          "path string, content binary").write.parquet(f"{workdir}/ledger_archives.parquet")
    scanned, report = archive_jobs.scan_zipped_ledger(spark, workdir), archive_jobs.archive_ingest_report(spark, workdir)
    assert archive_jobs.consolidate_archives(spark, workdir).count() == 1
    assert scanned.count() == 2 and report.count() == 2
