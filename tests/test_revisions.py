"""Corrected amounts, late expenses, retried rejects, the chart of accounts and market shares."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimledger import jobs
from claimledger.plans import analytics, revisions, stage_two
from claimledger.sources import published


def plain(cnpj):
    return cnpj and cnpj.translate(str.maketrans("", "", "./-"))


@pytest.fixture(scope="module")
def claims(spark, small_dir):
    return jobs.consolidate_claims(spark, small_dir).collect()


def test_misread_amounts_against_every_line(spark, small_dir, claims):
    auto = {(r.archive, r.member, r.line_no): r.amount_auto for r in jobs.parse_amounts(spark, small_dir).collect()}
    expected = {}
    for r in claims:
        sums = expected.setdefault((plain(r.cnpj), r.year, r.quarter), [0, 0, 0])
        read = auto[r.archive, r.member, r.line_no]
        sums[0] += read != r.amount
        sums[1] += r.amount
        sums[2] += read
    found = jobs.correct_misread_amounts(spark, small_dir).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == {k: v for k, v in expected.items() if v[0]}
    assert found


def test_drilldown_adds_up(spark, small_dir):
    rows = jobs.account_drilldown(spark, small_dir).collect()
    totals = jobs.account_hierarchy_totals(spark, small_dir).groupBy("year", "quarter").agg(F.sum("total_amount"), F.sum("leaf_rows")).collect()
    top = {}
    for r in rows:
        if r.parent_account is None:
            sums = top.setdefault((r.year, r.quarter), [0, 0])
            sums[0] += r.total_amount
            sums[1] += r.leaf_rows
    assert top == {(r[0], r[1]): [r[2], r[3]] for r in totals}
    assert len({(r.account, r.year, r.quarter) for r in rows}) == len(rows) > 10


def test_drilldown_levels(spark):
    # Made-up claims: 41 is a parent in file f, but has expenses of its own in g.
    data = [("f", "41", 10), ("f", "4111", 2), ("f", "4111", 2), ("g", "41", 5), ("g", None, 1), ("g", "5", 7)]
    df = spark.createDataFrame([("a", m, "1", dt.date(2022, 5, 1), a, "c", v, f"d{a}") for m, a, v in data],
                               "archive string, member string, registration string, event_date date, account string, cnpj string, amount int, description string")
    found = analytics.account_drilldown(analytics.sums_with_parents(df, F.min("description").alias("description"))).collect()
    assert {r.account: (r.parent_account, r.description, int(r.total_amount), r.leaf_rows) for r in found} == {
        "41": (None, "d41", 9, 3), "4111": ("41", "d4111", 4, 2), "5": (None, "d5", 7, 1), None: (None, None, 1, 1)}


def test_market_shares(spark):
    facts = [("1", 60), ("1", 15), ("2", 25), ("3", -5), ("4", 8), ("5", 8), (None, 9), ("9", 9)]
    fact = spark.createDataFrame([(2022, 1, c, Decimal(v)) for c, v in facts], "year int, quarter int, cnpj string, amount decimal(18,2)")
    dim = spark.createDataFrame([("1", "M"), ("2", "M"), ("3", "M"), ("4", ""), ("5", None)], "cnpj string, modality string")
    found = {r.modality: r for r in analytics.market_concentration(fact, dim).collect()}
    assert {m: (r.insurer_count, int(r.total_amount), r.leader_cnpj, r.leader_share, r.hhi) for m, r in found.items()} == {
        "M": (2, 100, "1", 75.0, 6250.0), "Desconhecida": (2, 16, "4", 50.0, 5000.0)}


def test_projection_against_the_triangle(spark, small_dir, claims):
    rows = []
    for r in claims:
        name = r.member.split("/")[-1].upper()
        if r.event_date and len(name) == 10 and name[0] in "1234" and name[1] == "T" and name[2:6].isdigit() and name.endswith(".CSV"):
            event, file = r.year * 4 + r.quarter - 1, int(name[2:6]) * 4 + int(name[0]) - 1
            if file >= event:
                rows.append((event, file - event, plain(r.cnpj), r.amount))
    first, last = min(e + d for e, d, _, _ in rows), max(e + d for e, d, _, _ in rows)
    rows = [r for r in rows if r[0] >= first]

    def growth(age):
        at = [sum(a for e, d, _, a in rows if e <= last - age - 1 and d <= top) for top in (age, age + 1)]
        return float(at[1]) / float(at[0]) if at[0] else 1.0

    ages = [growth(age) for age in range(last - first)]
    expected = {}
    for e, _, c, a in rows:
        expected[e, c] = expected.get((e, c), 0) + a
    found = jobs.project_late_expenses(spark, small_dir).collect()
    assert {(r.year * 4 + r.quarter - 1, r.cnpj): r.reported_amount for r in found} == expected
    for r in found:
        factor = 1.0
        for age in range(last - (r.year * 4 + r.quarter - 1), last - first):
            factor *= ages[age]
        assert r.factor == pytest.approx(factor) and r.projected_amount == pytest.approx(float(r.reported_amount) * factor)


def test_projection_without_claims(spark):
    empty = spark.createDataFrame([], "cnpj string, event int, lag int, amount decimal(28,2)")
    assert revisions.project_late_expenses(empty).collect() == []


def test_late_expenses_revise_published_quarters(spark, tmp_path):
    def expense(*values):
        return dict(zip(("cnpj", "published_cnpj", "legal_name", "quarter", "year", "amount"), values))

    columns = "cnpj string, published_cnpj string, legal_name string, quarter int, year int, amount int"

    def table(rows):
        return spark.createDataFrame([expense(*r) for r in rows], columns).withColumn("amount", F.col("amount").cast("decimal(18,2)"))

    records = table([("11", "1-1", "A", 1, 2022, 5), ("11", "1-1", "A", 1, 2022, 5), ("8", "8", "unknown insurer", 1, 2022, 1), ("11", "11", "A", 2, 2022, 3)])
    late = table([("11", "1.1", "A", 1, 2022, 2), (None, None, "B", 1, 2022, 4), ("11", "11", "A", 3, 2022, 9)])
    revised = revisions.revise_published_quarters(records.filter("cnpj = '11'"), late)
    assert {(r.quarter, r.cnpj): tuple(map(int, r[3:])) for r in revised.collect()} == {
        (1, "11"): (10, 2, 12, 1), (1, None): (0, 4, 4, 1), (2, "11"): (3, 0, 3, 0)}
    manifest = revisions.publish_revised(records, late, revised, str(tmp_path)).collect()
    assert [(r.year, r.quarter, r.row_count, int(r.total_amount)) for r in manifest] == [(2022, 1, 5, 17)]
    again = published.read_published_zip(spark, str(tmp_path / "archives")).collect()
    assert sorted((r.cnpj or "", r.legal_name, int(r.amount)) for r in again) == [
        ("", "B", 4), ("1-1", "A", 5), ("1-1", "A", 5), ("1.1", "A", 2), ("8", "unknown insurer", 1)]


def test_revision_of_delivered_archives(spark, small_dir):
    revised = jobs.revise_published_quarters(spark, small_dir)
    sums = revised.agg(F.sum("published_amount"), F.sum("late_amount"), F.sum("revised_amount")).first()
    assert sums[0] == jobs.backfill_facts(spark, small_dir).agg(F.sum("amount")).first()[0]
    assert sums[0] + sums[1] == sums[2]


def test_retry_finds_insurers_by_tax_id_or_number(spark):
    rejects = spark.createDataFrame(
        [("a", "m", i, c, dt.date(2022, 1, 1), 1, 2022, Decimal(1), n) for i, (c, n) in enumerate(
            [("10", None), ("Reg: 7", "000007"), ("Reg: 8", "000008"), ("99", None)])],
        "archive string, member string, line_no long, cnpj string, event_date date, quarter int, year int, amount decimal(18,2), number string")
    days = [dt.date(2021, 1, 1), dt.date(2022, 1, 1)]
    history = spark.createDataFrame(
        [("10", days[0], "1"), ("30", days[0], "7"), ("22", days[1], '"7"'), ("21", days[1], "000007"), ("40", days[1], None)],
        "cnpj string, valid_from date, registration_id string")
    found = revisions.match_history(rejects, history).orderBy("line_no").collect()
    assert [(r.status, r.cnpj) for r in found] == [("loaded", "10"), ("loaded", "21"), ("rejected", "Reg: 8"), ("rejected", "99")]


def test_second_retry_loads_nothing(spark, small_dir, tmp_path):
    state = str(tmp_path / "state")
    first = jobs.retry_rejected_expenses(spark, small_dir, state).collect()
    reasons = jobs.quarantine_rejects(spark, small_dir).filter("reason = 'unknown_cnpj'")
    assert sorted(tuple(r[:3]) for r in first) == sorted(tuple(r[:3]) for r in reasons.collect())
    loaded = sum(r.status == "loaded" for r in first)
    facts = jobs.load_fact_expense(spark, small_dir).count()
    assert revisions.loaded_facts(spark, state).count() == facts + loaded
    again = jobs.retry_rejected_expenses(spark, small_dir, state).collect()
    assert sorted(map(str, again)) == sorted(str(r) for r in first if r.status == "rejected")
    assert revisions.loaded_facts(spark, state).count() == facts + loaded


def test_shared_keys_are_listed_row_by_row(spark):
    stats = spark.createDataFrame(
        [("A", "1", "SP", "M"), ("B", "1", "SP", "M"), ("C", "1", "RJ", "M"), ("D", None, "N/I", "M"), ("E", None, "N/I", None)],
        "legal_name string, registration_id string, state string, modality string")
    found = sorted((r.legal_name, r.groups) for r in stage_two.agg_key_collisions(stats).collect())
    assert found == [("A", 2), ("B", 2), ("D", 2), ("E", 2)]
