"""One function per named job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as Parquet
(``ledger_lines``, ``insurer_registry``, ``landed_archives``,
``listing_pages``, ``ingest_manifest``, ``lookup_requests``).  Jobs that
write (tables, CSV, archives, quarantine) write into a fresh run folder under
the session's ``spark.checkpoint.dir`` and return what they stored, read
back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimledger.functions.cleaning import (
    amount_auto,
    amount_br,
    amount_plain,
    clean_ledger_registration,
    clean_registry_registration,
    is_ascii_digits,
    money_or_zero,
    pad_registration,
    parse_event_date,
)
from claimledger.operators.identity import attach_identity
from claimledger.plans import analytics, consolidate, deliveries, history, lookup, quality, registry, revisions, stage_two, warehouse
from claimledger.session import stored_table
from claimledger.sources import archives, ledger, listings, published
from claimledger.sources.records import split_records
from claimledger.sources.registry import registry_keys
from claimledger.streaming import archives as stream_archives
from claimledger.streaming import consolidate as stream_ledger
from claimledger.workflow import Workflow

# ---------------------------------------------------------------- ledger input


def detect_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger file: encoding (UTF-8 when every line is valid, else Latin-1), BOM, line count and header."""
    w = Workflow(spark, data_dir)
    return w.profile.select(*ledger.FILE_KEY, "encoding", "has_bom", "line_count", "header")


def map_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header positions mapped to canonical ledger columns, with unknown names left null."""
    w = Workflow(spark, data_dir)
    return ledger.map_headers(w.lines, w.profile)


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line bound to canonical string columns by its own file's encoding and header."""
    return Workflow(spark, data_dir).read_rows


def split_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines into a table and return it."""
    w = Workflow(spark, data_dir)
    path = os.path.join(w.out_dir("split_malformed_lines"), "quarantine")
    w.malformed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw amount read in the Brazilian, plain and automatic styles, with a parse flag."""
    rows = Workflow(spark, data_dir).read_rows
    raw = F.col("amount_raw")
    return rows.select(
        *ledger.LINE_KEY,
        "amount_raw",
        money_or_zero(amount_br(raw)).alias("amount_br"),
        money_or_zero(amount_plain(raw)).alias("amount_plain"),
        money_or_zero(amount_auto(raw)).alias("amount_auto"),
        amount_br(raw).isNotNull().alias("parsed"),
    )


def derive_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement date, quarter and year of every data line, keeping the raw text."""
    rows = Workflow(spark, data_dir).read_rows
    d = parse_event_date(F.col("raw_date"))
    return rows.select(
        *ledger.LINE_KEY,
        "raw_date",
        d.alias("event_date"),
        F.quarter(d).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
    )


def clean_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw registrations of both sides with their cleaned and padded forms."""
    w = Workflow(spark, data_dir)
    led = w.read_rows.select(F.col("registration_raw").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    led = led.select(F.lit("ledger").alias("side"), "raw", clean_ledger_registration(F.col("raw")).alias("cleaned"))
    reg = w.registry.select(F.col("registro_operadora").alias("raw")).filter(F.col("raw").isNotNull()).distinct()
    reg = reg.select(F.lit("registry").alias("side"), "raw", clean_registry_registration(F.col("raw")).alias("cleaned"))
    both = led.unionByName(reg)
    return both.select(
        "side", "raw", "cleaned",
        pad_registration(F.col("cleaned")).alias("padded"),
        is_ascii_digits(F.col("cleaned")).alias("digits_only"),
    )


def match_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct raw ledger registration resolves, aggregated before the lookup."""
    w = Workflow(spark, data_dir)
    distinct = (
        w.read_rows.filter(F.col("registration_raw").isNotNull())
        .groupBy("registration_raw")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .withColumn("registration", clean_ledger_registration(F.col("registration_raw")))
    )
    hit = attach_identity(distinct, registry_keys(w.registry))
    return hit.select(
        "registration_raw",
        "registration",
        "probe",
        F.col("hit.registry_key").alias("registry_key"),
        F.col("hit.cnpj").alias("cnpj"),
        F.col("hit.legal_name").alias("legal_name"),
        "line_count",
    )


# --------------------------------------------------------------- consolidation


def consolidate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job; writes every output and returns the stored expense table."""
    w = Workflow(spark, data_dir)
    paths = consolidate.consolidation_paths(w.out_dir("consolidate_claims"))
    return consolidate.run_consolidation(spark, w.lines, w.registry, paths, profile=w.profile)


def consolidate_landed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the CSV members still inside landed archives with the ledger rules."""
    w = Workflow(spark, data_dir)
    lines, failures = archives.read_archives(w.table("landed_archives"))
    as_ledger = lines.withColumnRenamed("path", "archive")
    out = w.out_dir("consolidate_landed_archives")
    failures.write.mode("overwrite").parquet(os.path.join(out, "unreadable_archives"))
    rows = consolidate.consolidate_claims(as_ledger, w.registry)
    consolidate.write_expenses(rows, os.path.join(out, "expenses"), mode="append")
    return consolidate.read_expenses(spark, os.path.join(out, "expenses"))


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the CSV members of landed ZIP archives; archives that do not open are reported."""
    w = Workflow(spark, data_dir)
    lines, failures = archives.read_archives(w.table("landed_archives"))
    failures.write.mode("overwrite").parquet(os.path.join(w.out_dir("read_archives"), "unreadable_archives"))
    return lines


def publish_expenses_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the consolidated expenses as five-column CSV and read them back typed."""
    w = Workflow(spark, data_dir)
    path = os.path.join(w.out_dir("publish_expenses_csv"), "published_csv")
    published.publish_expenses_csv(w.claims, path)
    return published.read_published_csv(spark, path)


def export_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ZIP of BOM-prefixed CSV per year and quarter, written by executors; returns the manifest."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("export_archives")
    manifest_path = os.path.join(out, "manifest")
    published.export_archives(w.claims, os.path.join(out, "archives")).write.mode("overwrite").parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def reload_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV and ZIP files, then reload the first location that exists."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("reload_published")
    csv_dir, zip_dir = os.path.join(out, "published_csv"), os.path.join(out, "archives")
    published.publish_expenses_csv(w.claims, csv_dir)
    published.export_archives(w.claims, zip_dir).write.mode("overwrite").parquet(os.path.join(out, "manifest"))
    return published.reload_published(spark, [("csv", csv_dir), ("zip", zip_dir)])


# ------------------------------------------------------------------- discovery


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept link of each fetched directory page, in document order."""
    return listings.extract_links(Workflow(spark, data_dir).table("listing_pages"))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted links resolved to absolute URLs against their pages."""
    return listings.resolve_links(listings.extract_links(Workflow(spark, data_dir).table("listing_pages")))


def latest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, the three newest quarterly archives, walking year folders newest first."""
    return listings.latest_archives(listings.extract_links(Workflow(spark, data_dir).table("listing_pages")))


def pick_registry_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl, the registry file to download from the registry listing page."""
    pages = Workflow(spark, data_dir).table("listing_pages")
    return listings.pick_registry_file(listings.extract_links(pages), pages)


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that no earlier run ingested.  They are ingested here and recorded for the next run."""
    return ingest_new_files(spark, data_dir).select("file_name", "source")


def ingest_new_files(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Incremental run: consolidate and record every delivered file that no earlier run ingested.

    ``state_dir`` holds the expense table and the manifest between runs; without
    it, a run starts from the ``ingest_manifest`` table alone.
    """
    w = Workflow(spark, data_dir)
    return deliveries.ingest_new_files(
        w.lines, w.table("landed_archives"), w.table("ingest_manifest"), w.registry, state_dir or w.out_dir("ingest_new_files"))


def consolidate_extracted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate a folder of extracted ledger files, whole files with quoted line breaks and repeated columns."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("consolidate_extracted_files")
    records = stored_table(deliveries.ledger_records(w.table("extracted_files")), os.path.join(out, "records"))
    good, rejected, silent = split_records(records)
    stored_table(rejected, os.path.join(out, "quarantine"))
    stored_table(silent, os.path.join(out, "files_without_rows"))
    claims = deliveries.consolidate_records(good, w.registry)
    return stored_table(claims, os.path.join(out, "expenses"), ("year", "quarter"), mode="append")


def backfill_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table from the ZIP archives that earlier runs published."""
    w = Workflow(spark, data_dir)
    return deliveries.backfill_facts(w.table("published_archives"), w.dim, w.out_dir("backfill_facts"))


# ------------------------------------------------------------------- revisions


def correct_misread_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expense table with amounts read by their own notation; returns the totals that change."""
    w = Workflow(spark, data_dir)
    corrected = revisions.corrected_expenses(w.claim_rows)
    return revisions.correct_misread_amounts(
        stored_table(corrected, os.path.join(w.out_dir("correct_misread_amounts"), "expenses"), ("year", "quarter")))


def revise_published_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add late expenses to the quarters published earlier, and publish those that gained any anew."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("revise_published_quarters")
    facts = deliveries.backfill_facts(w.table("published_archives"), w.dim, out)
    late = stored_table(revisions.late_expenses(w.claims, w.dim), os.path.join(out, "late_expenses"))
    revised = stored_table(revisions.revise_published_quarters(facts, late), os.path.join(out, "revised_totals"))
    revisions.publish_revised(deliveries.classified_records(spark, out), late, revised, out)
    return revised


def project_late_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What recent quarters will total once late rows have arrived, per insurer."""
    w = Workflow(spark, data_dir)
    sums = stored_table(revisions.late_sums(w.claims), os.path.join(w.out_dir("project_late_expenses"), "late_sums"))
    return revisions.project_late_expenses(sums)


def retry_rejected_expenses(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load expenses once rejected for an unknown insurer that a registry snapshot names by now.

    ``state_dir`` holds the fact table and the quarantine between runs.
    """
    w = Workflow(spark, data_dir)
    return revisions.retry_rejected_expenses(
        revisions.first_load(w.claims, w.dim), registry_history(spark, data_dir), state_dir or w.out_dir("retry_rejected_expenses"))


# ------------------------------------------------------------ registry history


def ingest_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tax ID of every delivered registry file, plain or zipped, whatever its headers."""
    w = Workflow(spark, data_dir)
    files, out = w.table("registry_files"), w.out_dir("ingest_registry_files")
    good, rejected, silent = split_records(stored_table(history.registry_records(files), os.path.join(out, "records")))
    stored_table(rejected, os.path.join(out, "quarantine"))
    stored_table(silent, os.path.join(out, "files_without_rows"))
    return stored_table(history.registry_rows(good, files), os.path.join(out, "registry_rows"))


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each insurer was registered with which name, number, state and modality."""
    return history.registry_history(ingest_registry_files(spark, data_dir))


def state_totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses per quarter and state, in the state where the insurer was registered at the time."""
    return history.state_totals_as_of(Workflow(spark, data_dir).fact, registry_history(spark, data_dir))


# --------------------------------------------------------------------- quality


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole audit job: the ingest's findings as one table, written and read back."""
    w = Workflow(spark, data_dir)
    path = os.path.join(w.out_dir("quality_report"), "findings")
    claims = w.cached_claims()
    quality.quality_report(claims).write.mode("overwrite").parquet(path)
    claims.unpersist()
    return spark.read.parquet(path)


def check_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which extracted ledger files are complete, short, long, missing or not listed by their archive."""
    w = Workflow(spark, data_dir)
    return quality.check_extraction(w.lines, w.table("ledger_members"))


def name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tax IDs seen with more than one legal name across the consolidated files."""
    return quality.name_conflicts(Workflow(spark, data_dir).claims)


def audit_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: claim rows, negative, zero and unparsed amounts."""
    return quality.audit_amounts(Workflow(spark, data_dir).claims)


def audit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: undated claim rows and the first raw date values seen."""
    return quality.audit_dates(Workflow(spark, data_dir).claims)


def audit_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim rows whose tax ID fails the check digits, and how many distinct IDs."""
    return quality.audit_tax_ids(Workflow(spark, data_dir).claims)


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim rows dated in another quarter than the file that delivered them."""
    return quality.late_rows(Workflow(spark, data_dir).claims)


def nested_account_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim rows whose account has an ancestor account in the same file, insurer and date."""
    return quality.nested_account_overlap(Workflow(spark, data_dir).claims)


def orphan_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations with claims but no registry match, with their volume."""
    return quality.orphan_registrations(Workflow(spark, data_dir).claim_rows)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-line byte strings that occur more than once, within or across files."""
    return quality.repeated_lines(Workflow(spark, data_dir).lines)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of ledger files with identical content under different archives."""
    return quality.duplicate_deliveries(Workflow(spark, data_dir).lines)


def file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per ledger file: encoding, layout, malformed, claims, bad values."""
    w = Workflow(spark, data_dir)
    return quality.file_scorecard(w.profile, w.data_rows, w.claim_rows)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line or claim row rejected on the way to the fact table, with one reason."""
    w = Workflow(spark, data_dir)
    path = os.path.join(w.out_dir("quarantine_rejects"), "quarantine")
    warehouse.quarantine_rejects(w.malformed, w.claims, w.dim).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read per file, expense rows written, and rows loaded into dimension and fact."""
    w = Workflow(spark, data_dir)
    return consolidate.row_counts(spark, w.profile, w.read_rows, w.claims, w.dim, w.fact)


# -------------------------------------------------------------------- registry


def clean_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the registry and publish it as CSV; returns the cleaned rows."""
    w = Workflow(spark, data_dir)
    path = os.path.join(w.out_dir("clean_registry"), "registry_csv")
    published.write_csv(w.clean_registry, published.REGISTRY_COLUMNS, published.REGISTRY_HEADER, path)
    return w.clean_registry


def validate_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row with its digits-only tax ID and check-digit validity."""
    return registry.validate_tax_ids(Workflow(spark, data_dir).registry)


def check_dim_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken key, uniqueness, not-null or length rule of the dimension candidates."""
    return registry.check_dim_constraints(Workflow(spark, data_dir).clean_registry)


def load_dim_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the insurer dimension from the cleaned registry, writing its rule violations."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("load_dim_insurer")
    w.dim.write.mode("overwrite").parquet(os.path.join(out, "dim_insurer"))
    registry.check_dim_constraints(w.clean_registry).write.mode("overwrite").parquet(os.path.join(out, "violations"))
    return spark.read.parquet(os.path.join(out, "dim_insurer"))


def upsert_dim_insurer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the update snapshot into a stored dimension, then return the merge report."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("upsert_dim_insurer")
    return registry.merge_into_stored_dim(spark, w.registry, w.dim, out)


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of registrations and tax IDs linked by registry or ledger rows."""
    w = Workflow(spark, data_dir)
    return registry.identity_components(w.registry, w.claim_rows)


# ------------------------------------------------------------------- stage two


def enrich_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense rows with a tax-ID flag and registration, state and modality from the registry."""
    return Workflow(spark, data_dir).enriched


def summarize_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics job; writes the flagged expenses, the statistics and their sorted CSV."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("summarize_insurers")
    enriched_path = os.path.join(out, "enriched_expenses")
    w.enriched.write.mode("overwrite").parquet(enriched_path)
    stats_path = os.path.join(out, "statistics")
    stage_two.summarize_insurers(spark.read.parquet(enriched_path)).write.mode("overwrite").parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    published.write_csv(
        stats.orderBy(F.desc("total_amount"), *stage_two.STATS_KEY),
        stage_two.STATS_KEY + ["total_amount", "mean_amount", "stddev_amount", "row_count"],
        stage_two.STATS_HEADER,
        os.path.join(out, "statistics_csv"),
    )
    return stats


def dashboard_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five states by total expense from the statistics, unmatched rows under N/I."""
    return stage_two.dashboard_states(Workflow(spark, data_dir).stats)


def load_agg_insurer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the per-insurer statistics and report groups sharing (registration_id, state)."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("load_agg_insurer_state")
    agg = warehouse.load_agg_insurer_state(w.stats)
    agg.write.mode("overwrite").parquet(os.path.join(out, "agg_insurer_state"))
    stored = spark.read.parquet(os.path.join(out, "agg_insurer_state"))
    stage_two.agg_key_collisions(stored).write.mode("overwrite").parquet(os.path.join(out, "key_collisions"))
    return stored


# ------------------------------------------------------------------- warehouse


def load_fact_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dated claim rows with known tax IDs into the fact table; write the rejects."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("load_fact_expense")
    consolidate.write_expenses(w.fact, os.path.join(out, "fact_expense"))
    warehouse.fact_rejects(w.claims, w.dim).write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    return spark.read.schema(w.fact.schema).parquet(os.path.join(out, "fact_expense")).select(*warehouse.FACT_COLUMNS)


def enforce_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated claim rows whose tax ID is not in the dimension (the orphans)."""
    w = Workflow(spark, data_dir)
    return warehouse.enforce_foreign_key(w.claims, w.dim)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star schema and (re)load dimension, fact and aggregate, with counts."""
    w = Workflow(spark, data_dir)
    return warehouse.load_star_schema(spark, w, w.out_dir("load_star_schema"))


def cascade_delete_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every dimension insurer whose registration ends in 7, with its facts."""
    w = Workflow(spark, data_dir)
    ids = w.dim.filter(F.col("registration_id").endswith("7")).select("registration_id")
    return warehouse.run_cascade_delete(spark, w.dim, w.fact, ids, w.out_dir("cascade_delete_insurers"))


# ------------------------------------------------------------------- analytics


def top_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five insurers whose latest ledger row grew most over their earliest one."""
    w = Workflow(spark, data_dir)
    return analytics.top_growth(w.fact, w.dim)


def top_growth_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five insurers whose last quarterly total grew most over their first one."""
    w = Workflow(spark, data_dir)
    return analytics.top_growth_by_quarter(w.fact, w.dim)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five states with the highest total, with insurer count and mean per insurer."""
    w = Workflow(spark, data_dir)
    return analytics.top_states(w.fact, w.dim)


def approx_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top states with a HyperLogLog estimate of distinct insurers, for very large facts."""
    w = Workflow(spark, data_dir)
    return analytics.approx_top_states(w.fact, w.dim)


def market_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total and mean amount per year and quarter: the market benchmark."""
    return Workflow(spark, data_dir).market


def flag_above_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row flagged when strictly above its quarter's exact mean."""
    w = Workflow(spark, data_dir)
    # Stored first: the quarters' means and the flags both read the facts.
    return analytics.flag_above_market(stored_table(w.fact, os.path.join(w.out_dir("flag_above_market"), "fact")))


def above_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurer names with at least two fact rows above the quarterly mean, most first."""
    w = Workflow(spark, data_dir)
    fact = stored_table(w.fact, os.path.join(w.out_dir("above_market"), "fact"))
    return analytics.above_market(fact, w.dim)


def account_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim totals per insurer and quarter without counting parent and child accounts twice."""
    return analytics.account_hierarchy_totals(Workflow(spark, data_dir).claims)


def account_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses per quarter at every level of the chart of accounts."""
    w = Workflow(spark, data_dir)
    sums = analytics.sums_with_parents(w.claim_rows, F.min("description").alias("description"))
    return analytics.account_drilldown(stored_table(sums, os.path.join(w.out_dir("account_drilldown"), "sums")))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurers, leader's share and Herfindahl index per modality and quarter."""
    w = Workflow(spark, data_dir)
    return analytics.market_concentration(w.fact, w.dim)


def above_market_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurers whose quarterly total beat the mean quarterly total at least twice."""
    w = Workflow(spark, data_dir)
    return analytics.above_market_by_quarter(w.fact, w.dim)


def quarter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per insurer, the quarters of the fact window with claim rows and the missing ones."""
    w = Workflow(spark, data_dir)
    return analytics.quarter_coverage(w.fact, w.dim)


def quarterly_insurer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, row count and negative rows per tax ID and quarter."""
    return analytics.quarterly_insurer_totals(Workflow(spark, data_dir).fact)


# --------------------------------------------------------------------- lookups


def list_insurers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page of matching registry rows, with paging metadata, per search request."""
    w = Workflow(spark, data_dir)
    return lookup.list_insurers(w.requests, w.clean_registry)


def search_insurers_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insurer search with the search text as a regular expression."""
    w = Workflow(spark, data_dir)
    return lookup.search_insurers_regex(w.requests, w.clean_registry)


def insurer_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry row of each requested registration, matched exactly."""
    w = Workflow(spark, data_dir)
    return lookup.insurer_detail(w.requests, w.clean_registry)


def _requested_expenses(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """The resolved expense requests and, stored, the expense rows that they ask for."""
    w = Workflow(spark, data_dir)
    resolved = lookup.resolve_registrations(w.requests, w.clean_registry)
    return resolved, stored_table(lookup.requested_expenses(resolved, w.claims), os.path.join(w.out_dir(job), "requested"))


def expense_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All expense rows of each requested insurer in file order."""
    return lookup.expense_history(*_requested_expenses(spark, data_dir, "expense_history"))


def expense_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense history rows with quarter/year and Brazilian currency text."""
    return lookup.expense_report(*_requested_expenses(spark, data_dir, "expense_report"))


def dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dashboard request with the ranked top states."""
    w = Workflow(spark, data_dir)
    return lookup.dashboard_requests(w.requests, stage_two.dashboard_states(w.stats))



# ------------------------------------------------------- streaming and restart


def _schema_of(w: Workflow, name: str):
    return w.table(name).schema


def stream_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate ``ledger_lines`` read as a stream; returns the final expense table."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("stream_consolidate")
    stream = stream_ledger.ledger_stream(spark, data_dir, "ledger_lines.parquet", _schema_of(w, "ledger_lines"))
    handler = stream_ledger.StreamingConsolidation(spark, w.registry, os.path.join(out, "tables"))
    stream_ledger.run_stream(spark, stream, handler, os.path.join(out, "checkpoint"))
    return handler.expenses()


def stream_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings maintained while ``ledger_lines`` is read as a stream."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("stream_quality_report")
    stream = stream_ledger.ledger_stream(spark, data_dir, "ledger_lines.parquet", _schema_of(w, "ledger_lines"))
    handler = stream_ledger.StreamingConsolidation(spark, w.registry, os.path.join(out, "tables"))
    stream_ledger.run_stream(spark, stream, handler, os.path.join(out, "checkpoint"))
    return handler.findings()


def stream_read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of landed archives read as a stream, skipping files in the manifest."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("stream_read_archives")
    stream = stream_archives.archive_stream(spark, data_dir, "landed_archives.parquet", _schema_of(w, "landed_archives"))
    sink = os.path.join(out, "archive_lines")
    q = stream_archives.start_archive_lines(stream, w.table("ingest_manifest"), sink, os.path.join(out, "checkpoint"))
    q.awaitTermination()
    lines, failures = stream_archives.stored_archive_lines(spark, sink)
    failures.write.mode("overwrite").parquet(os.path.join(out, "unreadable_archives"))
    return lines


def resume_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restartable consolidation with per-file commits into a manifest."""
    w = Workflow(spark, data_dir)
    out = w.out_dir("resume_consolidate")
    return stream_ledger.resume_consolidate(spark, w.lines, w.registry, out)
