"""Each job over the smallest data folder equals the brute-force model."""

import collections
import os

import pytest
from pyspark.sql import Row

import model as M
from claimledger import jobs

EXP = ["archive", "member", "line_no", "registration", "cnpj", "legal_name", "raw_date",
       "event_date", "quarter", "year", "account", "amount", "amount_parsed"]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


@pytest.fixture(scope="module")
def world(small_dir):
    def t(n):
        return M.load(os.path.join(small_dir, f"{n}.parquet"))

    L, R, Q, P = t("ledger_lines"), t("insurer_registry"), t("lookup_requests"), t("listing_pages")
    A = t("landed_archives")
    landed_lines = [dict(archive=p, member=m, line_no=n, raw=r) for p, m, n, r in M.read_archives(A)[0]]
    claims = M.consolidate(L, R)
    clean = M.clean_registry(R)
    dim = M.load_dim(clean)
    fact, rejected = M.load_fact(claims, dim)
    enriched = M.enrich(claims, clean)
    stats = M.summarize(enriched)
    hist = M.expense_history(Q, clean, claims)
    key = {(c["archive"], c["member"], c["line_no"]): c for c in claims}
    malformed = M.read_ledger(L)[1]
    return {
        "consolidate_claims": [tuple(c[k] for k in EXP) for c in claims],
        "detect_encodings": M.detect_encodings(L),
        "map_headers": M.map_headers(L),
        "split_malformed_lines": [tuple(b.values()) for b in malformed],
        "clean_registry": clean,
        "load_dim_insurer": dim,
        "check_dim_constraints": M.dim_violations(clean)[0],
        "validate_tax_ids": [(r["source_file"], r["line_no"], r["cnpj"], M.digits(r["cnpj"]), M.cnpj_valid(r["cnpj"])) for r in R],
        "load_fact_expense": [tuple(f[c] for c in ["archive", "member", "line_no", "cnpj", "event_date", "quarter", "year", "amount"]) for f in fact],
        "enforce_foreign_key": [(a, m, n, M.strip_punct(key[(a, m, n)]["cnpj"]), key[(a, m, n)]["amount"]) for (a, m, n, r) in rejected if r == "unknown_cnpj"],
        "quarantine_rejects": [(b["archive"], b["member"], b["line_no"], "too_many_fields") for b in malformed] + rejected,
        "enrich_expenses": enriched,
        "summarize_insurers": stats,
        "dashboard_states": M.dashboard_states(stats),
        "market_average": M.market_average(fact),
        "flag_above_market": M.flag_above(fact),
        "above_market": M.above_market(fact, dim),
        "above_market_by_quarter": M.above_market_by_quarter(fact, dim),
        "quarterly_insurer_totals": M.quarterly_totals(fact),
        "top_growth": M.top_growth(fact, dim),
        "top_growth_by_quarter": M.top_growth_by_quarter(fact, dim),
        "top_states": M.top_states(fact, dim),
        "audit_amounts": M.audit_amounts(claims),
        "audit_dates": M.audit_dates(claims),
        "name_conflicts": M.name_conflicts(claims),
        "quality_report": M.quality_report(claims),
        "audit_tax_ids": M.audit_tax_ids(claims),
        "late_rows": M.late_rows(claims),
        "nested_account_overlap": M.nested_account_overlap(claims),
        "orphan_registrations": M.orphan_registrations(claims),
        "repeated_lines": M.repeated_lines(L),
        "duplicate_deliveries": M.duplicate_deliveries(L),
        "list_insurers": M.list_insurers(Q, clean),
        "insurer_detail": M.insurer_detail(Q, clean),
        "expense_history": hist,
        "expense_report": M.expense_report(hist),
        "extract_links": M.extract_links(P),
        "resolve_links": M.resolve_links(P),
        "publish_expenses_csv": [tuple(c[k] for k in ["cnpj", "legal_name", "quarter", "year", "amount"]) for c in claims],
        "reload_published": [tuple(c[k] for k in ["cnpj", "legal_name", "quarter", "year", "amount"]) for c in claims],
        "parse_amounts": M.parse_amounts(L),
        "derive_period": M.derive_period(L),
        "clean_registration": M.clean_registration(L, R),
        "match_registrations": M.match_registrations(L, R),
        "row_counts": M.row_counts(L, claims, dim, fact),
        "file_scorecard": M.file_scorecard(L, claims),
        "upsert_dim_insurer": M.upsert(R),
        "load_agg_insurer_state": stats,
        "latest_archives": M.latest_archives(P),
        "pick_registry_file": M.pick_registry_file(P),
        "identity_components": M.identity_components(R, claims),
        "dashboard_requests": [
            (q["request_id"], i, s, t)
            for q in Q if q["route"] == "dashboard"
            for i, (s, t) in enumerate(M.dashboard_states(stats), start=1)
        ],
        "load_star_schema": [
            ("dim_insurer", len(dim), len({v[0] for v in M.dim_violations(clean)[0]})),
            ("fact_expense", len(fact), len(rejected)),
            ("agg_insurer_state", len(stats), 0),
        ],
        "quarter_coverage": M.quarter_coverage(fact, dim),
        "consolidate_landed_archives": [tuple(c[k] for k in EXP) for c in M.consolidate(landed_lines, R)],
        "resume_consolidate": [tuple(c[k] for k in EXP) for c in claims],
        "stream_consolidate": [tuple(c[k] for k in EXP) for c in claims],
        "stream_quality_report": M.quality_report(claims),
    }


NAMES = [
    "consolidate_claims", "detect_encodings", "map_headers", "split_malformed_lines", "clean_registry",
    "load_dim_insurer", "check_dim_constraints", "validate_tax_ids", "load_fact_expense", "enforce_foreign_key",
    "quarantine_rejects", "enrich_expenses", "summarize_insurers", "dashboard_states", "market_average",
    "flag_above_market", "above_market", "above_market_by_quarter", "quarterly_insurer_totals", "top_growth",
    "top_growth_by_quarter", "top_states", "audit_amounts", "audit_dates", "name_conflicts", "quality_report",
    "audit_tax_ids", "late_rows", "nested_account_overlap", "orphan_registrations", "repeated_lines",
    "duplicate_deliveries", "list_insurers", "insurer_detail", "expense_history", "expense_report",
    "extract_links", "resolve_links", "publish_expenses_csv", "reload_published", "parse_amounts",
    "derive_period", "clean_registration", "match_registrations", "row_counts", "file_scorecard",
    "upsert_dim_insurer", "load_agg_insurer_state", "latest_archives", "pick_registry_file",
    "identity_components", "dashboard_requests", "load_star_schema", "quarter_coverage", "consolidate_landed_archives", "resume_consolidate",
    "stream_consolidate", "stream_quality_report",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_equals_model(spark, small_dir, world, name):
    got = collections.Counter(norm(r) for r in getattr(jobs, name)(spark, small_dir).collect())
    exp = collections.Counter(norm(r) for r in world[name])
    assert got == exp
