"""A small dirty delivery, from ZIP bytes to final answers, with values traced by hand."""

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimledger.plans import analytics, quality, registry, stage_two, warehouse
from claimledger.plans.consolidate import consolidate_claims
from claimledger.sources.archives import read_archives

# Made-up registry: the fourth tax ID is invalid, the fifth repeats the first.
REGISTRY = [
    ("100001", "10.000.001/0001-90", "ALFA SAÚDE", "Medicina", "SP"),
    ("2002", "10000002000134", "BETA ODONTO", "Odontologia", "SP"),
    ("003003", "10000003000189", "Gama Vida", "Autogestão", "RJ"),
    ("400004", "10000004000100", "DELTA PLANOS", "", ""),
    ("500005", "10.000.001/0001-90", "ALFA FILIAL", "Medicina", "MG"),
]

# Made-up ledgers: one UTF-8 file, one Latin-1 file with another header.
Q1 = """DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL
2024-01-01;100001;41;EVENTOS CONHECIDOS;1.000,00
2024-01-01;002002;41;Sinistros retidos;200,00
2024-01-01;3003.0;41;Eventos;0,00
2024-01-01;400004;41;Eventos;-50,00
2024-01-01;999999;41;Eventos;70,00
2024-01-01;100001;31;Receitas;9.999,00
"""
Q2 = """valor; descricao ;reg_ans;dt_fim_exercicio
1.500,00;Eventos médicos;100001;2024-04-01
900,00;Eventos;500005;2024-04-01
100,00;Sinistros;2002;2024-04-01
300,00;Eventos;3003;2024-04-01
abc;Eventos;400004;2024-04-01
10,00;Eventos;2002;sem data
1,00;Eventos;2002;2024-04-01;extra
"""


def zipped(name, data):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def world(spark):
    landed = spark.createDataFrame(
        [
            ("file:/landing/1T2024.zip", dt.datetime(2024, 5, 1), 0, zipped("1T2024.csv", Q1.encode("utf-8"))),
            ("file:/landing/2T2024.zip", dt.datetime(2024, 8, 1), 0, zipped("2T2024.csv", Q2.encode("latin-1"))),
            ("file:/landing/broken.zip", dt.datetime(2024, 8, 1), 0, b"this is not an archive"),
        ],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    reg = spark.createDataFrame(
        [(r, c, n, m, u, "Relatorio_cadop.csv", i) for i, (r, c, n, m, u) in enumerate(REGISTRY, start=2)],
        "registro_operadora string, cnpj string, razao_social string, modalidade string, uf string, "
        "source_file string, line_no bigint",
    )
    lines, failures = read_archives(landed)
    claims = consolidate_claims(lines.withColumnRenamed("path", "archive"), reg).persist()
    clean = registry.clean_registry(reg)
    dim = registry.load_dim_insurer(clean)
    fact = warehouse.load_fact_expense(claims, dim)
    stats = stage_two.summarize_insurers(stage_two.enrich_expenses(claims, clean))
    return dict(failures=failures, claims=claims, clean=clean, dim=dim, fact=fact, stats=stats)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_consolidation(world):
    claims = world["claims"]
    assert claims.count() == 11
    assert claims.agg(F.sum("amount")).first()[0] == Decimal("4030.00")
    assert [r.path for r in world["failures"].collect()] == ["file:/landing/broken.zip"]


def test_findings(world):
    got = {(r.scope.split("::")[-1], r.check): (r.n, list(r.samples)) for r in quality.quality_report(world["claims"]).collect()}
    assert got == {
        ("1T2024.csv", "negative_amount"): (1, []),
        ("1T2024.csv", "zero_amount"): (1, []),
        ("2T2024.csv", "zero_amount"): (1, []),
        ("2T2024.csv", "invalid_date"): (1, ["sem data"]),
        ("10.000.001/0001-90", "name_conflict"): (2, ["ALFA FILIAL", "ALFA SAÚDE"]),
    }
    assert quality.audit_tax_ids(world["claims"]).first().invalid_rows == 3


def test_registry_and_facts(world):
    assert world["clean"].count() == 4
    fact = world["fact"]
    assert fact.count() == 9 and fact.agg(F.sum("amount")).first()[0] == Decimal("3950.00")


def test_statistics(world):
    d = Decimal
    assert rows(world["stats"], "legal_name", "registration_id", "modality", "state", "total_amount",
                "mean_amount", "stddev_amount", "row_count") == sorted([
        ("ALFA SAÚDE", "100001", "Medicina", "SP", d("2500.00"), d("1250.00"), d("353.55"), 2),
        ("ALFA FILIAL", "100001", "Medicina", "SP", d("900.00"), d("900.00"), d("0.00"), 1),
        ("BETA ODONTO", "2002", "Odontologia", "SP", d("310.00"), d("103.33"), d("95.04"), 3),
        ("Gama Vida", "003003", "Autogestão", "RJ", d("300.00"), d("150.00"), d("212.13"), 2),
        ("ID: 999999", "N/I", "Desconhecida", "N/I", d("70.00"), d("70.00"), d("0.00"), 1),
        ("DELTA PLANOS", "400004", "Desconhecida", "N/I", d("-50.00"), d("-25.00"), d("35.36"), 2),
    ])


def test_analytics(world):
    d = Decimal
    fact, dim, stats = world["fact"], world["dim"], world["stats"]
    assert rows(analytics.top_growth(fact, dim), "legal_name", "first_amount", "last_amount", "growth_pct") == [
        ("ALFA SAÚDE", d("1000.00"), d("1500.00"), d("50.00")), ("BETA ODONTO", d("200.00"), d("100.00"), d("-50.00"))]
    assert rows(analytics.top_growth_by_quarter(fact, dim), "legal_name", "first_amount", "last_amount", "growth_pct") == [
        ("ALFA SAÚDE", d("1000.00"), d("2400.00"), d("140.00")), ("BETA ODONTO", d("200.00"), d("100.00"), d("-50.00"))]
    assert rows(analytics.top_states(fact, dim), "state", "total_amount", "insurer_count", "mean_per_insurer") == [
        ("RJ", d("300.00"), 1, d("300.00")), ("SP", d("3700.00"), 2, d("1850.00"))]
    assert rows(analytics.market_average(fact), "year", "quarter", "avg_amount") == [
        (2024, 1, d("287.50")), (2024, 2, d("560.00"))]
    assert rows(analytics.above_market(fact, dim), "legal_name", "times_above") == [("ALFA SAÚDE", 3)]
    assert rows(analytics.above_market_by_quarter(fact, dim), "legal_name", "times_above") == [("ALFA SAÚDE", 2)]
    assert rows(stage_two.dashboard_states(stats), "state", "total_amount") == [
        ("N/I", d("20.00")), ("RJ", d("300.00")), ("SP", d("3710.00"))]
