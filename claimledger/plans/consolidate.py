"""Stage one: raw ledger lines to one cleaned claim-expense row per ledger line.

The plan is a single pass over the lines after the per-file profile: decode,
split, bind columns, keep claim accounts, resolve the insurer through three
broadcast lookups and parse amounts and dates.  The ledger is never shuffled;
the only exchanges are the small per-file profile and registry-key
aggregates.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimledger.functions.cleaning import (
    CLAIM_WORDS,
    CNPJ_PLACEHOLDER,
    MONEY,
    NAME_PLACEHOLDER,
    amount_br,
    clean_ledger_registration,
    money_or_zero,
    parse_event_date,
)
from claimledger.operators.identity import attach_identity
from claimledger.sources.ledger import FILE_KEY, LINE_KEY, profile_files, read_ledger
from claimledger.sources.registry import registry_keys

EXPENSE_COLUMNS = [
    "archive",
    "member",
    "line_no",
    "registration",
    "cnpj",
    "legal_name",
    "raw_date",
    "event_date",
    "quarter",
    "year",
    "account",
    "amount",
    "amount_parsed",
]

EXPENSE_SCHEMA = (
    "archive string, member string, line_no bigint, registration string, cnpj string, "
    "legal_name string, raw_date string, event_date date, quarter int, year int, "
    "account string, amount decimal(18,2), amount_parsed boolean"
)


def is_claim(description: Column) -> Column:
    """True when the description names a claim account (any case); null never matches."""
    low = F.lower(description)
    cond = None
    for word in CLAIM_WORDS:
        c = F.contains(low, F.lit(word))
        cond = c if cond is None else cond | c
    return F.coalesce(cond, F.lit(False))


def claim_rows(lines: DataFrame, registry: DataFrame, profile: DataFrame | None = None,
               parsed: DataFrame | None = None) -> DataFrame:
    """Claim rows with every expense column plus lookup details.

    Extra columns: ``probe`` (which registry probe hit, or null), ``cnpj_raw``,
    ``legal_name_raw``, ``amount_raw`` and ``description`` (as the ledger supplied them).  ``parsed`` reuses
    an existing ``data_rows`` result instead of parsing ``lines`` again.
    """
    prof = profile if profile is not None else (profile_files(lines) if parsed is None else None)
    rows = read_ledger(lines, prof, keep_meta=True, rows=parsed).filter(
        F.col("usable") & is_claim(F.col("description"))
    )
    rows = rows.withColumn("registration", clean_ledger_registration(F.col("registration_raw")))
    rows = attach_identity(rows, registry_keys(registry))
    reg = F.col("registration")
    cnpj = F.coalesce(
        F.col("cnpj_raw"),
        F.col("hit.cnpj"),
        F.when(reg.isNotNull(), F.concat(F.lit(CNPJ_PLACEHOLDER), reg)),
    )
    name = F.coalesce(
        F.col("legal_name_raw"),
        F.col("hit.legal_name"),
        F.when(reg.isNotNull(), F.concat(F.lit(NAME_PLACEHOLDER), reg)),
    )
    parsed_amount = amount_br(F.col("amount_raw"))
    event_date = parse_event_date(F.col("raw_date"))
    return rows.select(
        *LINE_KEY,
        "registration",
        cnpj.alias("cnpj"),
        name.alias("legal_name"),
        "raw_date",
        event_date.alias("event_date"),
        F.quarter(event_date).cast("int").alias("quarter"),
        F.year(event_date).cast("int").alias("year"),
        "account",
        money_or_zero(parsed_amount).cast(MONEY).alias("amount"),
        parsed_amount.isNotNull().alias("amount_parsed"),
        "probe",
        "cnpj_raw",
        "legal_name_raw",
        "amount_raw",
        "description",
    )


def consolidate_claims(lines: DataFrame, registry: DataFrame, profile: DataFrame | None = None,
                       parsed: DataFrame | None = None) -> DataFrame:
    """The consolidated expense table (columns ``EXPENSE_COLUMNS``)."""
    return claim_rows(lines, registry, profile, parsed).select(*EXPENSE_COLUMNS)


def write_expenses(expenses: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the expense table as Parquet partitioned by ``year`` and ``quarter``.

    Rows are sorted by partition columns within each task so that each task
    keeps one open file at a time; no shuffle is added.
    """
    (
        expenses.sortWithinPartitions("year", "quarter")
        .write.mode(mode)
        .partitionBy("year", "quarter")
        .parquet(path)
    )


def typed_expenses(df: DataFrame) -> DataFrame:
    """The expense columns of ``df`` in order, with their declared types."""
    pairs = (part.split(" ") for part in EXPENSE_SCHEMA.split(", "))
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in pairs])


def read_expenses(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored expense table back with its declared column types."""
    return typed_expenses(spark.read.schema(EXPENSE_SCHEMA).parquet(path))


def consolidation_paths(out_dir: str) -> dict[str, str]:
    names = ("expenses", "published_csv", "quality_report", "row_counts", "quarantine")
    return {n: os.path.join(out_dir, n) for n in names}


def row_counts(spark: SparkSession, profile: DataFrame, read_rows: DataFrame, claims: DataFrame,
               dim: DataFrame | None = None, fact: DataFrame | None = None) -> DataFrame:
    """Rows read per file (every file, zero allowed), rows written and rows loaded."""
    per_file = read_rows.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    read = profile.select(*FILE_KEY).join(per_file, FILE_KEY, "left").select(
        F.lit("read").alias("stage"),
        F.concat(F.col("archive"), F.lit("::"), F.col("member")).alias("scope"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("rows"),
    )
    parts = [read, claims.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("written").alias("stage"), F.lit("expenses").alias("scope"), F.col("rows").cast("bigint"))]
    for name, df in (("dim_insurer", dim), ("fact_expense", fact)):
        if df is not None:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit("loaded").alias("stage"), F.lit(name).alias("scope"), F.col("rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_consolidation(spark: SparkSession, lines: DataFrame, registry: DataFrame, paths: dict[str, str],
                      profile: DataFrame | None = None) -> DataFrame:
    """The whole ingest job.

    Writes, under ``paths``: the quarantined malformed lines, the expense
    table partitioned by year and quarter, the published five-column CSV, the
    quality findings and the row counts.  Everything after the expense table
    reads the stored table, so the raw ledger is parsed once and later steps
    do not depend on a long lineage.  Returns the stored expense table.
    """
    from pyspark import StorageLevel

    from claimledger.plans.quality import quality_report
    from claimledger.sources.ledger import data_rows, split_malformed_lines
    from claimledger.sources.published import publish_expenses_csv

    prof = profile if profile is not None else profile_files(lines).persist()
    # One parse of the ledger feeds the quarantine, the expenses and the
    # read counts.  Cached blocks lost with an executor are recomputed.
    parsed = data_rows(lines, prof).persist(StorageLevel.MEMORY_AND_DISK)
    split_malformed_lines(lines, rows=parsed).write.mode("overwrite").parquet(paths["quarantine"])
    write_expenses(consolidate_claims(lines, registry, parsed=parsed), paths["expenses"])
    stored = read_expenses(spark, paths["expenses"])
    publish_expenses_csv(stored, paths["published_csv"])
    quality_report(stored).write.mode("overwrite").parquet(paths["quality_report"])
    read_rows = read_ledger(lines, rows=parsed)
    row_counts(spark, prof, read_rows, stored).write.mode("overwrite").parquet(paths["row_counts"])
    parsed.unpersist()
    return stored
