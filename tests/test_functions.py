"""Edge vectors of the column expressions (tax IDs, amounts, dates, splitting)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimledger.functions.cleaning import money_or_zero
from claimledger.functions import (
    amount_auto,
    amount_br,
    amount_plain,
    brl_currency,
    clean_ledger_registration,
    clean_registry_registration,
    cnpj_is_valid,
    div_half_up,
    pad_registration,
    parse_event_date,
    split_fields,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "cnpj,valid",
    [
        ("06.990.590/0001-23", True),
        ("06990590000123", True),
        ("06.990.590/0001-00", False),
        ("123", False),
        ("12345678901234567890", False),
        ("", False),
        (None, False),
        ("00000000000000", False),
        ("06990590000124", False),
        ("Reg: 999999", False),
    ],
)
def test_cnpj_check_digits(spark, cnpj, valid):
    assert one(spark, cnpj_is_valid, cnpj) is valid


@pytest.mark.parametrize(
    "raw,br,plain,auto",
    [
        ("1.234,56", "1234.56", "0.00", "1234.56"),
        ("1234,56", "1234.56", "1234.56", "1234.56"),
        ("1234.56", "123456.00", "1234.56", "1234.56"),
        ("1.000", "1000.00", "1.00", "1.00"),
        ("-50,00", "-50.00", "-50.00", "-50.00"),
        ("abc", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
        ("1,234,56", None, None, None),
        ("N/D", None, None, None),
    ],
)
def test_amount_styles(spark, raw, br, plain, auto):
    for fn, want in ((amount_br, br), (amount_plain, plain), (amount_auto, auto)):
        got = one(spark, lambda c: money_or_zero(fn(c)), raw)
        assert got == Decimal(want or "0.00"), (fn.__name__, raw)


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2024-04-01", dt.date(2024, 4, 1)),
        ("2024-04-01 00:00:00", dt.date(2024, 4, 1)),
        ("01/04/2024", dt.date(2024, 4, 1)),
        ("1/4/2024", dt.date(2024, 4, 1)),
        ("31/02/2024", None),
        ("2023-13-01", None),
        ("sem data", None),
        (" 2024-04-01", None),
        (None, None),
    ],
)
def test_event_dates(spark, raw, expected):
    assert one(spark, parse_event_date, raw) == expected


@pytest.mark.parametrize(
    "raw,cleaned",
    [("345.0", "345"), (" 000301 ", "000301"), ("\t000301", "000301"), ('000301"', "000301"), ("323.0 ", "323.0")],
)
def test_ledger_registration(spark, raw, cleaned):
    assert one(spark, clean_ledger_registration, raw) == cleaned


def test_registry_registration_and_padding(spark):
    assert one(spark, clean_registry_registration, ' "000350" ') == "000350"
    assert one(spark, pad_registration, "345") == "000345"
    assert one(spark, pad_registration, "1234567") == "1234567"


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a;b;c", ["a", "b", "c"]),
        ("", [""]),
        (";x", ["", "x"]),
        ("a;", ["a", ""]),
        ('"2022";"00""1""";;x', ["2022", '00"1"', "", "x"]),
        ('"a;b";c', ["a;b", "c"]),
        ('000305";31/03/2022', ['000305"', "31/03/2022"]),
        ('"abc"def;g', ["abcdef", "g"]),
    ],
)
def test_split_fields(spark, line, fields):
    assert one(spark, split_fields, line) == fields


def test_split_fields_on_very_long_field(spark):
    long = '"' + "x" * 50_000 + '";"y"'
    assert one(spark, split_fields, long) == ["x" * 50_000, "y"]


def test_half_up_division(spark):
    df = spark.createDataFrame(
        [(Decimal("2500.00"), 2), (Decimal("310.00"), 3), (Decimal("-50.00"), 2), (Decimal("0.05"), 2), (Decimal("-0.05"), 2)],
        "t decimal(18,2), n long",
    )
    got = [r[0] for r in df.select(div_half_up(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("1250.00"), Decimal("103.33"), Decimal("-25.00"), Decimal("0.03"), Decimal("-0.03")]


def test_brl_currency(spark):
    df = spark.createDataFrame([(Decimal("1234.50"),), (Decimal("-50.00"),), (Decimal("0.00"),)], "a decimal(18,2)")
    got = [r[0] for r in df.select(brl_currency(F.col("a"))).collect()]
    assert got == ["R$ 1.234,50", "-R$ 50,00", "R$ 0,00"]


def test_approx_top_states_close_to_exact(spark, small_dir):
    from claimledger import jobs

    exact = {r.state: r for r in jobs.top_states(spark, small_dir).collect()}
    approx = jobs.approx_top_states(spark, small_dir).collect()
    assert [r.state for r in approx] == list(exact)
    for r in approx:
        assert r.total_amount == exact[r.state].total_amount
        assert abs(r.approx_insurer_count - exact[r.state].insurer_count) <= 0.05 * exact[r.state].insurer_count


def test_regex_search_pages(spark, small_dir):
    from claimledger import jobs

    rows = jobs.search_insurers_regex(spark, small_dir).collect()
    assert rows and {r.status for r in rows} <= {"ok", "invalid", "invalid_pattern"}
    for r in rows:
        if r.status == "ok":
            assert len(r.data) <= r.page_limit
            assert r.total_pages == -(-r.total_records // r.page_limit)


def test_cascade_delete_laws(spark, small_dir):
    from claimledger import jobs
    from claimledger.workflow import Workflow

    report = jobs.cascade_delete_insurers(spark, small_dir).collect()
    w = Workflow(spark, small_dir)
    dim = w.dim.collect()
    fact = w.fact.collect()
    gone = {r.registration_id for r in dim if r.registration_id.endswith("7")}
    assert {r.registration_id for r in report} == gone
    cnpjs = {r.cnpj for r in dim if r.registration_id in gone}
    assert sum(r.facts_removed for r in report) == sum(1 for f in fact if f.cnpj in cnpjs)


def test_identity_lookup_without_broadcast_matches(spark):
    from claimledger.operators.identity import attach_identity

    # Made-up registry keys and ledger registrations covering all three probes.
    keys = spark.createDataFrame(
        [("012", "A", "n012", 1), ("12", "B", "n12", 2), ("000345", "C", "n345", 3), ("123456", "D", "n123456", 4)],
        "registry_key string, cnpj string, legal_name string, line_no bigint",
    )
    ledger = spark.createDataFrame([("012",), ("0012",), ("345",), ("1234567",), (None,)], "registration string")
    small = {r.registration: (r.probe, r.hit.cnpj if r.hit else None) for r in attach_identity(ledger, keys).collect()}
    large = {r.registration: (r.probe, r.hit.cnpj if r.hit else None)
             for r in attach_identity(ledger, keys, max_broadcast_rows=1).collect()}
    assert small == large == {"012": (1, "A"), "0012": (2, "B"), "345": (3, "C"), "1234567": (None, None), None: (None, None)}
