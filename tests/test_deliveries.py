"""Jobs over whole delivered files: repeated columns, published archives, incremental runs, completeness."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimledger import jobs
from claimledger.functions import cnpj_is_valid
from claimledger.plans import deliveries, quality
from claimledger.sources import published
from claimledger.sources.records import split_records
from test_history import zipped

HEADER = ["DATA", "DT_FIM_EXERCICIO", "REG_ANS", "DESCRICAO", "VALOR", "VL_SALDO_FINAL"]
ROWS = [
    ["", "2024-01-01", "7", '"Eventos;\nmédicos"', "", "1.000,50"], ["31/01/2024", "", "8", "Sinistros", "abc", ""],
    ["", "", "", "receitas", "1", "2"], ["2024-02-01", "", "7.0", "eventos", "3,00", '""'],
]


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("000007", "70", "SETE", "Relatorio_cadop.csv", 2)],
                                 "registro_operadora string, cnpj string, razao_social string, source_file string, line_no long")


def consolidated(spark, registry, order):
    text = "\n".join(";".join(row[i] for i in order) for row in [HEADER, *ROWS]) + "\n\n1;2;3;4;5;6;7\n"
    files = spark.createDataFrame([("x/a.CSV", bytearray(text.encode("latin-1"))), ("x/leiame.txt", bytearray(b"x"))], "path string, content binary")
    good, rejected, silent = split_records(deliveries.ledger_records(files))
    assert [r.record_no for r in rejected.collect()] == [5] and silent.count() == 0
    return sorted(map(tuple, deliveries.consolidate_records(good, registry).drop("member").collect()))


def test_repeated_columns_take_the_first_value(spark, registry):
    rows = consolidated(spark, registry, range(6))
    assert [(r[0], r[1], r[3], r[6], str(r[10]), r[11]) for r in rows] == [
        ("x/a.CSV", 1, "70", dt.date(2024, 1, 1), "1000.50", True), ("x/a.CSV", 2, "Reg: 8", dt.date(2024, 1, 31), "0.00", False),
        ("x/a.CSV", 4, "70", dt.date(2024, 2, 1), "3.00", True)]
    assert rows == consolidated(spark, registry, [1, 0, 2, 3, 5, 4])  # these records fill one column of each pair


def test_published_archives_fill_the_fact_table(spark, tmp_path):
    # Made-up published records, one line per rule.
    text = ("﻿CNPJ;RazaoSocial;Trimestre;Ano;Valor Despesas\n1.0/0-1;\"A\nB\";1.0;2020.0;1.234,56\n1001;A;4;2020;10.5\n;A;2;2020;\n"
            "Reg: 7;A;1;2020;1\n1001;A;5;2020;1\n1001;A;;2020;1\n1001;A;1;x;1\n1001;A;1;2020;1;1\n")
    files = spark.createDataFrame([("a.zip", bytearray(zipped(("p.csv", text)))), ("bad.zip", bytearray(b"PK"))], "path string, content binary")
    dim = spark.createDataFrame([("1001",)], "cnpj string")
    rows = deliveries.backfill_facts(files, dim, str(tmp_path)).orderBy("record_no").collect()
    assert [(r.record_no, r.cnpj, r.event_date, str(r.amount)) for r in rows] == [
        (1, "1001", dt.date(2020, 1, 1), "1234.56"), (2, "1001", dt.date(2020, 10, 1), "10.50"), (3, None, dt.date(2020, 4, 1), "0.00")]
    rejected = spark.read.parquet(str(tmp_path / "rejected_records")).collect()
    assert {r.record_no: r.reason for r in rejected} == {
        4: "unknown cnpj", **dict.fromkeys((5, 6, 7), "no quarter or year"), 8: "too many fields"}
    assert [r.path for r in spark.read.parquet(str(tmp_path / "unreadable_files")).collect()] == ["bad.zip"]


def test_second_incremental_run_adds_nothing(spark, small_dir, tmp_path):
    state = str(tmp_path / "state")
    first = jobs.ingest_new_files(spark, small_dir, state).collect()
    expenses = deliveries.ingested_expenses(spark, state)
    per_file = {r.archive: (r.n, r.total) for r in expenses.groupBy("archive").agg(F.count("*").alias("n"), F.sum("amount").alias("total")).collect()}
    assert {r.file_name: (r.claim_rows, r.total_amount) for r in first if r.claim_rows} == per_file
    assert {r.status for r in first} == {"ingested", "failed"}
    recorded = spark.read.parquet(os.path.join(state, "manifest")).collect()
    assert sorted(r.file_name for r in recorded) == sorted(r.file_name for r in first if r.status == "ingested")
    assert all(r.size_bytes > 0 for r in recorded)
    again = jobs.ingest_new_files(spark, small_dir, state).collect()
    assert sorted(again) == sorted(r for r in first if r.status == "failed")
    assert deliveries.ingested_expenses(spark, state).count() == sum(r.claim_rows for r in first)


def test_run_that_stops_before_its_record_counts_for_nothing(spark, small_dir, tmp_path, monkeypatch):
    state = str(tmp_path / "state")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(deliveries.manifest, "record_ingested", stop)
        jobs.ingest_new_files(spark, small_dir, state)
    assert deliveries.ingested_expenses(spark, state).count() == 0
    rows = jobs.ingest_new_files(spark, small_dir, state).collect()
    assert deliveries.ingested_expenses(spark, state).count() == sum(r.claim_rows for r in rows) > 0


def test_extraction_statuses(spark):
    lines = spark.createDataFrame([("a", m, i, bytearray(b"x" * n)) for m, i, n in [("1", 1, 3), ("1", 2, 0), ("2", 1, 3), ("3", 1, 9), ("5", 1, 1)]],
                                  "archive string, member string, line_no long, raw binary")
    members = spark.createDataFrame([("a", "1", 5), ("a", "2", 5), ("a", "3", 5), ("a", "4", 5)], "archive string, member string, size_bytes long")
    found = {r.member: (r.listed_bytes, r.received_bytes, r.status) for r in quality.check_extraction(lines, members).collect()}
    assert found == {"1": (5, 5, "complete"), "2": (5, 4, "short"), "3": (5, 10, "long"), "4": (5, 0, "missing"), "5": (None, 2, "unlisted")}


def test_published_zip_keeps_line_breaks(spark, tmp_path):
    claims = spark.createDataFrame([("1", 'A;"\nB', 1, 2024, 5), (None, "", None, None, 0)], "cnpj string, legal_name string, quarter int, year int, amount int")
    claims = claims.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    published.export_archives(claims, f"file:{tmp_path}/out").collect()  # the short form of a local URI
    assert sorted(map(str, published.read_published_zip(spark, str(tmp_path / "out")).collect())) == sorted(map(str, claims.collect()))


def test_tax_id_of_null_is_invalid(spark):
    df = spark.createDataFrame([(None,), ("",), ("11.222.333/0001-81",), ("11.222.333/0001-82",), ("0" * 14,)], "c string")
    assert [r[0] for r in df.select(cnpj_is_valid(F.col("c"))).collect()] == [False, False, True, False, False]
