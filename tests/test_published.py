"""Published CSV and ZIP deliveries read back to exactly the consolidated rows."""

import collections
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from claimledger.plans.consolidate import consolidate_claims
from claimledger.sources import published

FIVE = ["cnpj", "legal_name", "quarter", "year", "amount"]


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_zip_export_round_trip(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "ledger_lines.parquet"))
    registry = spark.read.parquet(os.path.join(small_dir, "insurer_registry.parquet"))
    claims = consolidate_claims(lines, registry)
    out = tempfile.mkdtemp(prefix="export-")
    manifest = published.export_archives(claims, os.path.join(out, "zips")).collect()
    assert sum(r.row_count for r in manifest) == claims.count()
    per_period = {
        (r.year, r.quarter): r.total for r in claims.groupBy("year", "quarter").agg(F.sum("amount").alias("total")).collect()
    }
    assert {(r.year, r.quarter): r.total_amount for r in manifest} == per_period
    for r in manifest:
        with zipfile.ZipFile(r.archive) as zf:
            names = zf.namelist()
            assert len(names) == 1
            assert zf.read(names[0]).startswith("﻿CNPJ;RazaoSocial;Trimestre;Ano;Valor Despesas\n".encode("utf-8"))
    back = published.read_published_zip(spark, os.path.join(out, "zips"))
    assert bag(back) == bag(claims.select(*FIVE))


def test_csv_keeps_spaces_quotes_and_nulls(spark):
    # Made-up rows that exercise quoting, inner quotes, separators and spaces.
    rows = [
        ("123", "  ACME ; \"X\" LTDA ", 1, 2024, "10.50"),
        (None, "", None, None, "-3.00"),
        ("Reg: 000301", "ID: 000301", 4, 2023, "0.00"),
    ]
    df = spark.createDataFrame(rows, "cnpj string, legal_name string, quarter int, year int, amount string").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)")
    )
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    published.publish_expenses_csv(df, path)
    assert bag(published.read_published_csv(spark, path)) == bag(df)
