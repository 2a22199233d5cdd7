"""Jobs that use the claims in several places parse the ledger once."""

import os

import pytest
from pyspark.sql import functions as F

from claimledger import jobs
from claimledger.plans import consolidate


@pytest.mark.parametrize("name", ["expense_history", "expense_report", "identity_components", "load_star_schema"])
def test_ledger_is_parsed_once(spark, small_dir, monkeypatch, name):
    claims = spark.read.parquet(os.path.join(small_dir, "ledger_lines.parquet"))
    expected = consolidate.claim_rows(claims, spark.read.parquet(os.path.join(small_dir, "insurer_registry.parquet"))).count()
    parsed = spark.sparkContext.accumulator(0)
    build = consolidate.claim_rows

    def counted(*args, **kwargs):
        rows = build(*args, **kwargs)

        def seen(batches):
            for batch in batches:
                parsed.add(batch.num_rows)
                yield batch

        return rows.mapInArrow(seen, rows.schema)

    monkeypatch.setattr(consolidate, "claim_rows", counted)
    assert getattr(jobs, name)(spark, small_dir).agg(F.count("*")).first()[0] > 0
    assert parsed.value == expected
