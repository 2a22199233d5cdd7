"""Registry snapshots as delivered, their validity intervals and totals as of a day."""

import datetime as dt
import io
import os
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from claimledger import jobs
from claimledger.plans import analytics, history
from claimledger.sources.records import split_records

DAYS = [dt.date(2022, m, 15) for m in (3, 6, 9, 12)]


def zipped(*members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


# Made-up registry files: other names and orders of columns, quoted line breaks, broken files.
FILES = [
    ("a.csv", "REGISTRO_OPERADORA;CNPJ;Razao_Social;Modalidade;Logradouro;UF;Data_Registro_ANS\n"
              '0001;10.000.001/0001-90;"ALFA; ""X""\nSAUDE";Medicina;"Rua 1\r\n\r\nsala 2";SP;2013-03-01\n\n'
              "2;sem;BETA;;R;rj;x\n3;;GAMA;M;R;MG;x\n4;10000001000190;ALFA FILIAL;M;R;SP;x\n5;5;E;M;R;SP;x;extra\n6;6;SHORT\n".encode()),
    ("b.ZIP", zipped(("leiame.txt", "x"), ("x/b.CSV", "﻿\"DATA_REGISTRO\";\"NR_REGISTRO\";\"UF_SEDE\";\"UF_FILIAL\";\"RAZAO\";\"CNPJ\";\"MODALIDADE\"\n"
                                           "\"d\";\"7\";\"AM\";\"PA\";\"Ação\";\"7\";\"M\"\n"), ("y.csv", "CNPJ\n1\n"))),
    ("c.csv", "registro;cnpj;razao;uf;modalidade\r\n8;8;Saúde;SP;M\r\n".encode("latin-1")),
    ("no_state.csv", b"registro;cnpj;razao;modalidade\n9;9;X;M\n"),
    ("cut.zip", zipped(("a.csv", "x" * 500))[:60]), ("text.zip", zipped(("a.txt", "x"))), ("empty.csv", b""),
    ("header.csv", b"registro;cnpj;razao;uf;modalidade\n"), ("notes.txt", b"cnpj"),
]


def test_registry_files(spark):
    files = spark.createDataFrame([(p, bytearray(c), DAYS[0]) for p, c in FILES], "path string, content binary, snapshot_date date")
    good, rejected, silent = split_records(history.registry_records(files).persist())
    rows = history.registry_rows(good, files).collect()
    assert sorted((r.path, r.cnpj or "", r.registration_id, r.legal_name, r.state, r.modality) for r in rows) == [
        ("a.csv", "", "2", "BETA", "rj", None), ("a.csv", "10000001000190", "0001", 'ALFA; "X"\nSAUDE', "SP", "Medicina"),
        ("a.csv", "6", "6", "SHORT", None, None), ("b.ZIP", "7", "7", "Ação", "AM", "M"), ("c.csv", "8", "8", "Saúde", "SP", "M")]
    assert [(r.path, r.record_no, r.fields[-1]) for r in rejected.collect()] == [("a.csv", 5, "extra")]
    reasons = {r.path: r.reason.split(":")[0] for r in silent.collect()}
    assert reasons == {"no_state.csv": "missing columns", "cut.zip": "unreadable", "text.zip": "no CSV file", "empty.csv": "empty file",
                       "header.csv": "no records", "notes.txt": "no CSV file"}


@pytest.fixture(scope="module")
def snapshots(spark):
    rng = random.Random(5)
    rows = [("a", "1", DAYS[0], "1", "X", "SP", None), ("a", "1", DAYS[1], "1", "X", "SP", None), ("a", "1", DAYS[3], "1", "X", "SP", None),
            ("b", "1", DAYS[3], "1", "other file", "SP", None), ("a", None, DAYS[2], "0", "X", "SP", None)]
    for cnpj in map(str, range(10, 40)):
        rows += [("a", cnpj, d, "1", "X", rng.choice(["SP", "RJ", None]), None) for d in DAYS if rng.random() < 0.7]
    return rows, spark.createDataFrame(rows, "path string, cnpj string, snapshot_date date, registration_id string, "
                                             "legal_name string, state string, modality string")


def test_intervals_rebuild_every_snapshot(snapshots):
    rows, df = snapshots
    found = history.registry_history(df).collect()
    for day in DAYS:
        held = sorted((r.cnpj, r.registration_id, r.legal_name, r.state or "") for r in found if r.valid_from <= day and (not r.valid_to or r.valid_to > day))
        assert held == sorted((c, i, n, s or "") for p, c, d, i, n, s, _ in rows if d == day and c and p == "a")
    # An insurer that leaves and returns unchanged has two intervals; neighbours always differ.
    assert sorted((r.valid_from, r.valid_to) for r in found if r.cnpj == "1") == [(DAYS[0], DAYS[2]), (DAYS[3], None)]
    follow = {(r.cnpj, r.valid_from): r.state for r in found}
    assert all(follow.get((r.cnpj, r.valid_to), "none") != r.state for r in found)


def test_totals_take_the_state_of_the_day(spark, snapshots):
    intervals = history.registry_history(snapshots[1])
    rng = random.Random(6)
    facts = [(c, dt.date(2022, rng.randrange(1, 13), rng.choice([1, 14, 15, 16])), rng.randrange(1000)) for c in ["1", "99", None, *map(str, range(10, 40))] * 9]
    fact = spark.createDataFrame(facts, "cnpj string, event_date date, amount int").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    expected = {}
    for c, day, amount in facts:
        state = next((r.state for r in intervals.collect() if r.cnpj == c and r.valid_from <= day and (not r.valid_to or r.valid_to > day)), None) \
            if c in ("1", "10", "11") else ...
        if state is not ...:
            total = expected.setdefault(((day.month + 2) // 3, state or "N/I"), [0, 0])
            total[0] += amount
            total[1] += 1
    some = history.state_totals_as_of(fact.filter("cnpj in ('1', '10', '11')"), intervals).collect()
    assert {(r.quarter, r.state): [r.total_amount, r.row_count] for r in some} == expected


def test_state_totals_add_up_to_the_market(spark, small_dir):
    states = jobs.state_totals_as_of(spark, small_dir).groupBy("year", "quarter").agg(F.sum("total_amount"), F.sum("row_count"))
    market = jobs.market_average(spark, small_dir).select("year", "quarter", "total_amount", "row_count")
    assert sorted(map(tuple, states.collect())) == sorted(map(tuple, market.collect()))


def test_account_trees_count_once(spark):
    # Made-up claims: 41 is the parent of 411 and 4111, and of no account of another file, day or registration.
    rows = [("f", "1", 1, "41", "1.0/0-1", 10), ("f", "1", 1, "41", "x", 5), ("f", "1", 1, "411", "1001", 4), ("f", "1", 1, "4111", "1001", 2),
            ("f", "1", 1, "42", "1001", 1), ("f", "1", 1, "42", "1001", 1), ("g", "1", 1, "41", "1001", 7), ("f", "1", 2, "41", "1001", 7),
            ("f", None, 1, "4", "1001", 3), ("f", "1", 1, None, None, 9), ("f", "1", None, "4", "1001", 100)]
    df = spark.createDataFrame([("a", m, r, d and dt.date(2022, 1, d), a, c, v) for m, r, d, a, c, v in rows],
                               "archive string, member string, registration string, event_date date, account string, cnpj string, amount int")
    found = analytics.account_hierarchy_totals(df).collect()
    assert {r.cnpj: (int(r.total_amount), r.leaf_rows, int(r.excluded_amount), r.excluded_rows) for r in found} == {
        "1001": (21, 6, 14, 2), "x": (0, 0, 5, 1), None: (9, 1, 0, 0)}


def test_leaves_against_every_pair(spark, small_dir):
    claims = [r for r in jobs.consolidate_claims(spark, small_dir).collect() if r.event_date]
    groups = {}
    for r in claims:
        groups.setdefault((r.archive, r.member, r.registration, r.event_date), set()).add(r.account)
    expected = {}
    for r in claims:
        others = groups[(r.archive, r.member, r.registration, r.event_date)]
        parent = None not in (r.account, r.registration) and any(o and o != r.account and o.startswith(r.account) for o in others)
        key = (r.cnpj and r.cnpj.translate(str.maketrans("", "", "./-")), r.year, r.quarter)
        expected.setdefault(key, [0, 0, 0, 0])[2 * parent] += r.amount
        expected[key][2 * parent + 1] += 1
    found = jobs.account_hierarchy_totals(spark, small_dir).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected
    assert os.path.isdir(small_dir) and len(found) > 10
