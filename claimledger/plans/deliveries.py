"""Jobs over whole delivered files: extracted ledgers, published archives and incremental runs."""

from __future__ import annotations

import os
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimledger.functions.cleaning import amount_auto, money_or_zero, strip_id_punctuation
from claimledger.operators.columns import positions_by_alias
from claimledger.plans.consolidate import EXPENSE_COLUMNS, EXPENSE_SCHEMA, consolidate_claims, typed_expenses
from claimledger.session import broadcast_if_small, stored_table
from claimledger.sources import manifest
from claimledger.sources.archives import read_archives
from claimledger.sources.ledger import CANONICAL_COLUMNS, HEADER_ALIASES
from claimledger.sources.published import published_records
from claimledger.sources.records import read_records

FACT_COLUMNS = ["path", "member", "record_no", "cnpj", "event_date", "quarter", "year", "amount"]


def ledger_records(files: DataFrame) -> DataFrame:
    """``read_records`` of ledger files; several headers may feed one column."""
    csv_files = files.filter(F.lower("path").endswith(".csv"))
    layout = partial(positions_by_alias, aliases=HEADER_ALIASES)
    return read_records(csv_files, layout, CANONICAL_COLUMNS, required=["description", "amount_raw"])


def consolidate_records(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Claim rows of ``ledger_records`` with values, by the rules of the line-by-line ledger."""
    rows = records.select(
        F.col("path").alias("archive"), F.col("member"), F.col("record_no").alias("line_no"),
        *[F.nullif(c, F.lit("")).alias(c) for c in CANONICAL_COLUMNS], F.lit(False).alias("malformed"), F.lit(True).alias("usable"))
    claims = consolidate_claims(None, registry, parsed=rows)
    return claims.withColumnsRenamed({"archive": "path", "line_no": "record_no"}).drop("member")


def classify_published(records: DataFrame, dim: DataFrame) -> DataFrame:
    """Published expense records as fact rows with ``reason``, null where a record can be loaded.

    A record needs a quarter from 1 to 4, a year, and a tax ID that is missing or
    in the dimension.
    """
    def whole(c: str) -> F.Column:
        return F.when(F.col(c).rlike(r"^[0-9]+(\.0+)?$"), F.split(c, r"\.")[0].try_cast("int"))

    rows = records.select(
        "path", "member", "record_no", F.col("cnpj").alias("published_cnpj"), "legal_name",
        strip_id_punctuation(F.nullif("cnpj", F.lit(""))).alias("cnpj"),
        whole("quarter").alias("quarter"), whole("year").alias("year"),
        money_or_zero(amount_auto(F.col("amount"))).cast("decimal(18,2)").alias("amount"))
    known = broadcast_if_small(dim.select(F.col("cnpj").alias("known")).filter(F.col("known").isNotNull()).distinct())
    rows = rows.join(known, rows["cnpj"] == F.col("known"), "left")
    dated = F.coalesce(F.col("quarter").between(1, 4) & F.col("year").between(1, 9999), F.lit(False))
    reason = F.when(~dated, F.lit("no quarter or year")).when(F.col("cnpj").isNotNull() & F.col("known").isNull(), F.lit("unknown cnpj"))
    first_day = F.when(dated, F.make_date("year", F.col("quarter") * 3 - 2, F.lit(1)))
    return rows.withColumn("event_date", first_day).select(*FACT_COLUMNS, "published_cnpj", "legal_name", reason.alias("reason"))


def classified_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ``classify_published`` rows that ``backfill_facts`` stored in ``out_dir``."""
    return spark.read.parquet(os.path.join(out_dir, "classified"))


def backfill_facts(archives: DataFrame, dim: DataFrame, out_dir: str) -> DataFrame:
    """Load the fact table in ``out_dir`` from published ZIP archives; returns the loaded rows.

    Also writes ``rejected_records`` and ``unreadable_files`` there, with reasons.
    """
    records = stored_table(published_records(archives.filter(F.lower("path").endswith(".zip"))), os.path.join(out_dir, "records"))
    rows = stored_table(classify_published(records.filter("reason is null"), dim), os.path.join(out_dir, "classified"))
    over_long = records.filter("reason is not null and record_no is not null").select("path", "member", "record_no", "reason")
    rejected = rows.filter("reason is not null").select("path", "member", "record_no", "reason").unionByName(over_long)
    stored_table(rejected, os.path.join(out_dir, "rejected_records"))
    stored_table(records.filter("record_no is null").select("path", "member", "reason"), os.path.join(out_dir, "unreadable_files"))
    return stored_table(rows.filter("reason is null").select(FACT_COLUMNS), os.path.join(out_dir, "fact_expense"), ("year", "quarter"))


def _recorded(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(manifest.MANIFEST_SCHEMA).parquet(os.path.join(state_dir, "manifest"))


def ingested_expenses(spark: SparkSession, state_dir: str) -> DataFrame:
    """The expense table of ``ingest_new_files``: rows of all runs that were recorded."""
    runs = _recorded(spark, state_dir).select("run").distinct()
    rows = spark.read.schema(f"{EXPENSE_SCHEMA}, source string, run string").parquet(os.path.join(state_dir, "expenses"))
    return typed_expenses(rows.join(runs, "run", "left_semi"))


def ingest_new_files(lines: DataFrame, landed: DataFrame, seen: DataFrame, registry: DataFrame, state_dir: str) -> DataFrame:
    """Consolidate every file that neither ``seen`` nor an earlier run in ``state_dir`` has ingested.

    ``lines`` holds extracted ledgers and ``landed`` ZIP archives.  New claims are
    appended to the expense table first and the files are recorded afterwards,
    with the run that stored their claims.  Only recorded runs count (see
    ``ingested_expenses``), so a run that stops half-way adds nothing and its
    files are taken again.  Archives that do not open are reported under
    ``unreadable_archives``, listed as failed and tried again by the next run.

    Returns one row per new file: file_name, source, status, claim_rows,
    undated_rows and total_amount.
    """
    spark, run = lines.sparkSession, uuid.uuid4().hex

    def place(name: str) -> str:
        return os.path.join(state_dir, name)

    # An empty first write makes the tables readable before anything is recorded.
    spark.createDataFrame([], manifest.MANIFEST_SCHEMA).write.mode("append").parquet(place("manifest"))
    earlier = seen.select("file_name").union(_recorded(spark, state_dir).select("file_name"))
    new = stored_table(manifest.new_files(manifest.ingest_candidates(lines, landed), earlier), place(f"runs/{run}/new_files"))
    names = {s: broadcast_if_small(new.filter(F.col("source") == s).select("file_name")) for s in ("ledger", "landed")}

    extracted = lines.join(names["ledger"], lines["archive"] == names["ledger"]["file_name"], "left_semi")
    arrived = landed.join(names["landed"], landed["path"] == names["landed"]["file_name"], "left_semi")
    opened, failures = read_archives(arrived)
    failed = stored_table(failures, place(f"runs/{run}/unreadable_archives"))
    claims = consolidate_claims(extracted, registry).withColumn("source", F.lit("ledger")).unionByName(
        consolidate_claims(opened.withColumnRenamed("path", "archive"), registry).withColumn("source", F.lit("landed")))
    claims.withColumn("run", F.lit(run)).sortWithinPartitions("year", "quarter").write.mode("append").partitionBy(
        "run", "year", "quarter").parquet(place("expenses"))

    stored = spark.read.schema(f"{EXPENSE_SCHEMA}, source string, run string").parquet(place("expenses")).filter(F.col("run") == run)
    totals = stored.groupBy(F.col("archive").alias("file_name"), "source").agg(
        F.count("*").alias("claim_rows"), F.count_if(F.col("event_date").isNull()).alias("undated_rows"), F.sum("amount").alias("total"))
    bad = failed.select(F.col("path").alias("file_name"), F.lit("landed").alias("source"), F.lit("failed").alias("status")).distinct()
    report = new.join(totals, ["file_name", "source"], "left").join(bad, ["file_name", "source"], "left").select(
        "file_name", "source", F.coalesce("status", F.lit("ingested")).alias("status"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("claim_rows", "undated_rows")],
        F.coalesce("total", F.lit(0)).cast("decimal(28,2)").alias("total_amount"), "size_bytes")
    report = stored_table(report, place(f"runs/{run}/report"))
    manifest.record_ingested(report.filter("status = 'ingested'"), run, place("manifest"))
    return report.drop("size_bytes")
