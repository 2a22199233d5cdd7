"""Jobs that bring earlier results up to date: misread amounts, late expenses, insurers that became known."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimledger.functions.cleaning import (
    CNPJ_PLACEHOLDER,
    MONEY,
    amount_auto,
    clean_registry_registration,
    money_or_zero,
    pad_registration,
    strip_id_punctuation,
)
from claimledger.plans.consolidate import EXPENSE_COLUMNS
from claimledger.plans.quality import with_file_quarter
from claimledger.plans.warehouse import classify_facts
from claimledger.session import broadcast_if_small, stored_table
from claimledger.sources.published import PUBLISHED_COLUMNS, export_archives

SUM_TYPE = "decimal(28,2)"
PERIOD = ["year", "quarter"]

# ------------------------------------------------------------- misread amounts


def corrected_expenses(claims: DataFrame) -> DataFrame:
    """The expense table with amounts read by their own notation, and ``stated_amount`` as consolidated.

    Consolidation drops every point, which turns ``1234.56`` into 123456.00.
    """
    read = amount_auto(F.col("amount_raw"))
    fixed = claims.withColumns({
        "stated_amount": F.col("amount"), "amount": money_or_zero(read).cast(MONEY), "amount_parsed": read.isNotNull()})
    return fixed.select(*EXPENSE_COLUMNS, "stated_amount")


def correct_misread_amounts(corrected: DataFrame) -> DataFrame:
    """Stated and corrected totals per tax ID and quarter that has a misread row."""
    groups = corrected.groupBy(strip_id_punctuation(F.col("cnpj")).alias("cnpj"), *PERIOD).agg(
        F.count_if(F.col("amount") != F.col("stated_amount")).alias("misread_rows"),
        F.sum("stated_amount").cast(SUM_TYPE).alias("stated_amount"),
        F.sum("amount").cast(SUM_TYPE).alias("corrected_amount"),
    )
    return groups.filter(F.col("misread_rows") > 0)


# --------------------------------------------------------------- late expenses


def late_expenses(claims: DataFrame, dim: DataFrame) -> DataFrame:
    """Claims that can be loaded as facts and came in a file of a later quarter than their own."""
    loadable = classify_facts(claims.withColumn("published_cnpj", F.col("cnpj")), dim).filter(F.col("reject_reason").isNull())
    return with_file_quarter(loadable).filter(F.col("quarters_late") > 0).select(*PUBLISHED_COLUMNS, "published_cnpj")


def revise_published_quarters(published: DataFrame, late: DataFrame) -> DataFrame:
    """Published, late and revised totals per tax ID of every quarter that was published.

    ``published`` are the fact rows of published archives, ``late`` are
    ``late_expenses``.  Both are inputs only, so running again never adds twice.
    """
    quarters = broadcast_if_small(published.select(*PERIOD).distinct())
    late = late.join(quarters, PERIOD, "left_semi")
    sides = published.select(*PERIOD, "cnpj", F.col("amount").alias("published")).unionByName(
        late.select(*PERIOD, "cnpj", F.col("amount").alias("late")), allowMissingColumns=True)

    def total(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)

    return sides.groupBy(*PERIOD, "cnpj").agg(
        total(F.col("published")).alias("published_amount"), total(F.col("late")).alias("late_amount"),
        total(F.coalesce("published", "late")).alias("revised_amount"), F.count("late").alias("late_count"))


def publish_revised(records: DataFrame, late: DataFrame, revised: DataFrame, out_dir: str) -> DataFrame:
    """Publish every quarter that gained expenses anew: its earlier records and the late ones.

    ``records`` are ``classify_published`` rows, also those that could not be loaded:
    a revision takes nothing out.  Tax IDs are written as they were before they were
    stripped.  Returns the manifest of the archives.
    """
    gained = broadcast_if_small(revised.filter(F.col("late_count") > 0).select(*PERIOD).distinct())
    columns = [*PUBLISHED_COLUMNS, "published_cnpj"]
    rows = records.select(columns).unionByName(late.select(columns)).join(gained, PERIOD, "left_semi")
    rows = rows.withColumn("cnpj", F.col("published_cnpj"))
    return stored_table(export_archives(rows, os.path.join(out_dir, "archives")), os.path.join(out_dir, "manifest"))


def late_sums(claims: DataFrame) -> DataFrame:
    """Claims per tax ID, quarter of the expense (``event``, counted from year 0) and quarters until its file (``lag``)."""
    rows = with_file_quarter(claims).filter(F.col("quarters_late") >= 0)
    return rows.groupBy(
        strip_id_punctuation(F.col("cnpj")).alias("cnpj"), (F.col("year") * 4 + F.col("quarter") - 1).alias("event"),
        F.col("quarters_late").alias("lag")).agg(F.sum("amount").cast(SUM_TYPE).alias("amount"))


def project_late_expenses(sums: DataFrame) -> DataFrame:
    """What each insurer's quarters will total once late rows have arrived.

    ``sums`` are stored ``late_sums``.  A quarter of age d is expected to grow as
    the quarters before it did from age d to d + 1 (chain ladder), over all
    insurers.  Quarters before the first file are left out: their first rows are unknown.
    """
    files = sums.agg(F.min(F.col("event") + F.col("lag")).alias("first"), F.max(F.col("event") + F.col("lag")).alias("last")).first()
    first, last = files["first"] or 0, files["last"] or 0
    sums = sums.filter(F.col("event") >= first)

    # A cell of the triangle counts at every age from its lag on that its quarter has left behind.
    cells = sums.groupBy("event", "lag").agg(F.sum("amount").alias("amount"))
    from_age, to_age = F.greatest(F.col("lag") - 1, F.lit(0)), F.lit(last - 1) - F.col("event")
    grown = cells.filter(from_age <= to_age).select("lag", "amount", F.explode(F.sequence(from_age, to_age)).alias("age"))
    growth = grown.groupBy("age").agg(
        F.sum("amount").cast("double").alias("after"), F.sum(F.when(F.col("lag") <= F.col("age"), F.col("amount"))).cast("double").alias("before"))
    ages = sums.sparkSession.range(last - first).select(F.col("id").cast("int").alias("age"))
    factor = F.when(F.col("before") != 0, F.col("after") / F.col("before")).otherwise(F.lit(1.0))
    # One row per age, however many claims there are.
    older = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    factors = ages.join(growth, "age", "left").select((F.lit(last) - F.col("age")).alias("event"), F.product(factor).over(older).alias("factor"))

    reported = sums.groupBy("event", "cnpj").agg(F.sum("amount").cast(SUM_TYPE).alias("reported_amount"))
    rows = reported.join(broadcast_if_small(factors), "event", "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    return rows.select(
        F.floor(F.col("event") / 4).cast("int").alias("year"), (F.col("event") % 4 + 1).cast("int").alias("quarter"), "cnpj",
        "reported_amount", "factor", (F.col("reported_amount").cast("double") * F.col("factor")).alias("projected_amount"))


# ------------------------------------------------- insurers that became known

RETRY_COLUMNS = ["archive", "member", "line_no", "status", "cnpj", "event_date", "quarter", "year", "amount"]
LOADS_SCHEMA = (
    "archive string, member string, line_no bigint, cnpj string, event_date date, quarter int, year int, "
    "amount decimal(18,2), number string, run string, status string"
)
RUNS_SCHEMA = "run string, position int"


def first_load(claims: DataFrame, dim: DataFrame) -> DataFrame:
    """Dated claims with ``status``: ``loaded``, or ``rejected`` if the dimension lacks their tax ID.

    ``number`` is the padded registration of claims that have a placeholder as tax ID.
    """
    placeholder = F.concat(F.lit(CNPJ_PLACEHOLDER), F.col("registration"))
    number = F.when(F.col("cnpj") == placeholder, pad_registration(F.col("registration")))
    rows = classify_facts(claims.withColumn("number", number).filter(F.col("event_date").isNotNull()), dim)
    status = F.when(F.col("reject_reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    return rows.withColumn("status", status).select(*RETRY_COLUMNS, "number")


def match_history(rejects: DataFrame, history: DataFrame) -> DataFrame:
    """``rejects`` with a new ``status``: ``loaded`` if the registry's history knows the insurer.

    A tax ID counts as it stands.  A placeholder takes the tax ID that last had
    its registration number, the smallest of several.  Past insurers count too.
    """
    known = broadcast_if_small(history.select(F.col("cnpj").alias("known")).distinct())
    padded = pad_registration(clean_registry_registration(F.col("registration_id")))
    latest = F.struct(-F.unix_date("valid_from"), F.col("cnpj"))
    owners = history.groupBy(padded.alias("number")).agg(F.min_by("cnpj", latest).alias("owner")).filter(F.col("number").isNotNull())
    rows = rejects.join(known, rejects["cnpj"] == F.col("known"), "left").join(broadcast_if_small(owners), "number", "left")
    found = F.coalesce("known", "owner")
    status = F.when(found.isNotNull(), F.lit("loaded")).otherwise(F.lit("rejected"))
    return rows.withColumns({"status": status, "cnpj": F.coalesce(found, "cnpj")}).select(*RETRY_COLUMNS, "number")


def _runs(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(RUNS_SCHEMA).parquet(os.path.join(state_dir, "runs"))


def _loads(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(LOADS_SCHEMA).parquet(os.path.join(state_dir, "loads"))


def _store_run(rows: DataFrame, position: int, state_dir: str) -> str:
    """Append ``rows`` under a new run and record it once they are stored."""
    run = uuid.uuid4().hex
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", "status").parquet(os.path.join(state_dir, "loads"))
    recorded = rows.sparkSession.createDataFrame([(run, position)], RUNS_SCHEMA)
    recorded.write.mode("append").parquet(os.path.join(state_dir, "runs"))
    return run


def loaded_facts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The fact table in ``state_dir``: rows that the first load and all retries loaded."""
    rows = _loads(spark, state_dir).filter(F.col("status") == "loaded")
    return rows.join(_runs(spark, state_dir).select("run"), "run", "left_semi").select(*RETRY_COLUMNS).drop("status")


def retry_rejected_expenses(first: DataFrame, history: DataFrame, state_dir: str) -> DataFrame:
    """Load the expenses in quarantine whose insurer the registry's history knows by now.

    ``state_dir`` keeps the fact table (``loaded_facts``) and the quarantine, the
    rows that the latest run rejected.  Both start with ``first`` (``first_load``),
    which later calls don't read.  A run stores its loaded and rejected rows in one step and
    is recorded afterwards; one that stops half-way counts for nothing, so no row
    is lost or loaded twice.  Returns one row per retried expense, repeated lines included.
    """
    spark = first.sparkSession
    # An empty first write makes the table readable.
    spark.createDataFrame([], RUNS_SCHEMA).write.mode("append").parquet(os.path.join(state_dir, "runs"))
    latest = _runs(spark, state_dir).agg(F.max_by("run", "position").alias("run"), F.max("position").alias("position")).first()
    run, position = latest["run"], latest["position"]
    if run is None:
        run, position = _store_run(first, 1, state_dir), 1
    quarantine = _loads(spark, state_dir).filter((F.col("run") == run) & (F.col("status") == "rejected"))
    run = _store_run(match_history(quarantine.drop("run", "status"), history), position + 1, state_dir)
    return _loads(spark, state_dir).filter(F.col("run") == run).select(*RETRY_COLUMNS)
