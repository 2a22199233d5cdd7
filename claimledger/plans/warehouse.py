"""Stage three: the star schema (dimension, fact, aggregate) and its constraints.

Parquet tables have no primary or foreign keys, so the declared constraints
are enforced as DataFrame operations that split rows into loaded and
rejected, each rejection carrying its reason.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimledger.functions.cleaning import MONEY, strip_id_punctuation
from claimledger.plans.stage_two import STATS_KEY, enrich_expenses, summarize_insurers
from claimledger.session import broadcast_if_small, stored_table

FACT_COLUMNS = ["archive", "member", "line_no", "cnpj", "event_date", "quarter", "year", "amount"]

STAR_TABLES = ("dim_insurer", "fact_expense", "agg_insurer_state")

DDL = {
    "dim_insurer": (
        "registration_id string, cnpj string, legal_name string, modality string, state string"
    ),
    "fact_expense": (
        "archive string, member string, line_no bigint, cnpj string, event_date date, "
        "amount decimal(18,2), year int, quarter int"
    ),
    "agg_insurer_state": (
        "legal_name string, registration_id string, modality string, state string, "
        "total_amount decimal(18,2), mean_amount decimal(18,2), stddev_amount decimal(18,2), "
        "row_count bigint"
    ),
}


def _dim_keys(dim: DataFrame) -> DataFrame:
    return broadcast_if_small(
        dim.select(F.col("cnpj").alias("_dim_cnpj")).filter(F.col("_dim_cnpj").isNotNull()).distinct()
    )


def classify_facts(expenses: DataFrame, dim: DataFrame) -> DataFrame:
    """Claim rows with the stripped cnpj and ``reject_reason`` (null when loadable).

    A row loads when it is dated and its stripped cnpj is null or a dimension
    cnpj; otherwise the reason is ``null_event_date`` or ``unknown_cnpj``.
    """
    rows = expenses.withColumn("cnpj", strip_id_punctuation(F.col("cnpj")))
    j = rows.join(_dim_keys(dim), rows["cnpj"] == F.col("_dim_cnpj"), "left")
    reason = (
        F.when(F.col("event_date").isNull(), F.lit("null_event_date"))
        .when(F.col("cnpj").isNotNull() & F.col("_dim_cnpj").isNull(), F.lit("unknown_cnpj"))
    )
    return j.withColumn("reject_reason", reason).drop("_dim_cnpj")


def load_fact_expense(expenses: DataFrame, dim: DataFrame) -> DataFrame:
    """Typed claim expenses that pass the date and foreign-key rules."""
    rows = classify_facts(expenses, dim).filter(F.col("reject_reason").isNull())
    return rows.select(
        "archive",
        "member",
        "line_no",
        "cnpj",
        "event_date",
        F.quarter("event_date").cast("int").alias("quarter"),
        F.year("event_date").cast("int").alias("year"),
        F.col("amount").cast(MONEY).alias("amount"),
    )


def enforce_foreign_key(expenses: DataFrame, dim: DataFrame) -> DataFrame:
    """Dated claim rows whose stripped cnpj is non-null and not in the dimension."""
    rows = classify_facts(expenses.filter(F.col("event_date").isNotNull()), dim)
    return rows.filter(F.col("reject_reason") == F.lit("unknown_cnpj")).select(
        "archive", "member", "line_no", "cnpj", "amount"
    )


def fact_rejects(expenses: DataFrame, dim: DataFrame) -> DataFrame:
    """Claim rows not loaded into the fact table, with their reason."""
    rows = classify_facts(expenses, dim).filter(F.col("reject_reason").isNotNull())
    return rows.select("archive", "member", "line_no", F.col("reject_reason").alias("reason"))


def quarantine_rejects(malformed: DataFrame, expenses: DataFrame, dim: DataFrame) -> DataFrame:
    """Every rejected line or claim row, each with one reason."""
    lines = malformed.select("archive", "member", "line_no", F.lit("too_many_fields").alias("reason"))
    return lines.unionByName(fact_rejects(expenses, dim))


def load_agg_insurer_state(stats: DataFrame) -> DataFrame:
    """Statistics rows, typed for the aggregate table (keyed on the four statistic keys)."""
    return stats.select(
        *STATS_KEY,
        *[F.col(c).cast(MONEY).alias(c) for c in ("total_amount", "mean_amount", "stddev_amount")],
        F.col("row_count").cast("bigint"),
    )


def cascade_delete(dim: DataFrame, fact: DataFrame, registration_ids: DataFrame):
    """Remove insurers and all their facts.

    ``registration_ids`` has one column ``registration_id``.  Returns the new
    dimension, the new fact table and a report of one row per deleted
    insurer with the number of facts removed.  The aggregate is not touched.
    """
    ids = registration_ids.select("registration_id").distinct()
    deleted = dim.join(ids, "registration_id", "left_semi").select("registration_id", "cnpj")
    gone = broadcast_if_small(deleted.select(F.col("cnpj").alias("_gone")).filter(F.col("_gone").isNotNull()).distinct())
    marked = fact.join(gone, fact["cnpj"] == F.col("_gone"), "left")
    new_fact = marked.filter(F.col("_gone").isNull()).drop("_gone")
    removed = (
        marked.filter(F.col("_gone").isNotNull())
        .groupBy(F.col("_gone").alias("cnpj"))
        .agg(F.count(F.lit(1)).alias("facts_removed"))
    )
    report = deleted.join(removed, "cnpj", "left").select(
        "registration_id",
        "cnpj",
        F.coalesce(F.col("facts_removed"), F.lit(0)).cast("bigint").alias("facts_removed"),
    )
    new_dim = dim.join(ids, "registration_id", "left_anti")
    return new_dim, new_fact, report


def create_star_schema(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and its three tables when absent (idempotent)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, ddl in DDL.items():
        part = " PARTITIONED BY (year, quarter)" if name == "fact_expense" else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet{part} "
            f"LOCATION '{os.path.join(location, name)}'"
        )


def replace_table(spark: SparkSession, df: DataFrame, database: str, name: str) -> None:
    """Replace the contents of a star-schema table (a rerun gives identical tables)."""
    target = f"{database}.{name}"
    cols = [f.name for f in spark.table(target).schema.fields]
    df.select(*cols).write.insertInto(target, overwrite=True)


def load_star_schema(spark: SparkSession, w, out_dir: str, database: str | None = None) -> DataFrame:
    """Create the star schema and (re)load dimension, fact and aggregate.

    Loads the dimension before the fact, writes the violation and rejection
    tables, and replaces table contents on rerun so loading twice gives the
    same tables.  Each ``out_dir`` has a database of its own unless ``database``
    names one.  Returns one row per table as counted after this load:
    table_name, loaded, rejected.
    """
    from claimledger.plans.registry import check_dim_constraints

    database = database or f"claims_star_{sha256(out_dir.encode()).hexdigest()[:12]}"

    create_star_schema(spark, database, os.path.join(out_dir, "warehouse"))
    violations = check_dim_constraints(w.clean_registry)
    violations.write.mode("overwrite").parquet(os.path.join(out_dir, "dim_violations"))
    replace_table(spark, w.dim, database, "dim_insurer")
    dim = spark.table(f"{database}.dim_insurer")
    # Stored once: the rejects, the facts and the statistics all read the claims.
    used = ["archive", "member", "line_no", "cnpj", "legal_name", "event_date", "quarter", "year", "amount"]
    claims = stored_table(w.claims.select(*used), os.path.join(out_dir, "claims"))
    rejects = fact_rejects(claims, dim)
    rejects.write.mode("overwrite").parquet(os.path.join(out_dir, "fact_rejects"))
    replace_table(spark, load_fact_expense(claims, dim), database, "fact_expense")
    stats = summarize_insurers(enrich_expenses(claims, w.clean_registry))
    replace_table(spark, load_agg_insurer_state(stats), database, "agg_insurer_state")
    stored_violations = spark.read.parquet(os.path.join(out_dir, "dim_violations"))
    stored_rejects = spark.read.parquet(os.path.join(out_dir, "fact_rejects"))

    def count(df):
        return df.agg(F.count(F.lit(1)).alias("n"))

    rows = [
        count(spark.table(f"{database}.{name}")).select(F.lit(name).alias("table_name"), F.col("n").alias("loaded"))
        for name in STAR_TABLES
    ]
    rejected = [
        stored_violations.select("line_no").distinct().agg(F.count(F.lit(1)).alias("rejected")).select(
            F.lit("dim_insurer").alias("table_name"), "rejected"),
        count(stored_rejects).select(F.lit("fact_expense").alias("table_name"), F.col("n").alias("rejected")),
        spark.range(1).select(F.lit("agg_insurer_state").alias("table_name"), F.lit(0).cast("bigint").alias("rejected")),
    ]
    loaded = rows[0].unionByName(rows[1]).unionByName(rows[2])
    rej = rejected[0].unionByName(rejected[1]).unionByName(rejected[2])
    counts = loaded.join(rej, "table_name").select(
        "table_name", F.col("loaded").cast("bigint"), F.col("rejected").cast("bigint")
    )
    path = os.path.join(out_dir, "load_counts")
    counts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_cascade_delete(spark: SparkSession, dim: DataFrame, fact: DataFrame, ids: DataFrame, out_dir: str) -> DataFrame:
    """Store dimension and fact, delete the insurers, and store the new snapshots.

    Returns the per-insurer deletion report.
    """
    v1_dim, v1_fact = os.path.join(out_dir, "dim_insurer", "v1"), os.path.join(out_dir, "fact_expense", "v1")
    dim.write.mode("overwrite").parquet(v1_dim)
    fact.write.mode("overwrite").partitionBy("year", "quarter").parquet(v1_fact)
    stored_ids = os.path.join(out_dir, "deleted_ids")
    ids.write.mode("overwrite").parquet(stored_ids)
    new_dim, new_fact, report = cascade_delete(
        spark.read.schema(dim.schema).parquet(v1_dim), spark.read.schema(fact.schema).parquet(v1_fact),
        spark.read.schema(ids.schema).parquet(stored_ids),
    )
    new_dim.write.mode("overwrite").parquet(os.path.join(out_dir, "dim_insurer", "v2"))
    new_fact.write.mode("overwrite").partitionBy("year", "quarter").parquet(os.path.join(out_dir, "fact_expense", "v2"))
    report_path = os.path.join(out_dir, "deletion_report")
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)
