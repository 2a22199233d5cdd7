"""Shared, lazily built inputs of the jobs over one data folder.

A ``Workflow`` reads the raw tables of a folder and builds each intermediate
result (file profile, claim rows, cleaned registry, dimension, fact table,
statistics) at most once per instance, so a job that needs several of them
plans them together.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from claimledger.plans import analytics, consolidate, registry, stage_two, warehouse
from claimledger.session import work_dir
from claimledger.sources import ledger


class Workflow:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.data_dir, f"{name}.parquet"))

    def out_dir(self, job: str) -> str:
        return work_dir(self.spark, job)

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("ledger_lines")

    @cached_property
    def registry(self) -> DataFrame:
        return self.table("insurer_registry")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("lookup_requests")

    @cached_property
    def profile(self) -> DataFrame:
        return ledger.profile_files(self.lines).persist()

    @cached_property
    def data_rows(self) -> DataFrame:
        return ledger.data_rows(self.lines, self.profile)

    @cached_property
    def read_rows(self) -> DataFrame:
        return ledger.read_ledger(self.lines, rows=self.data_rows)

    @cached_property
    def malformed(self) -> DataFrame:
        return ledger.split_malformed_lines(self.lines, rows=self.data_rows)

    @cached_property
    def claim_rows(self) -> DataFrame:
        return consolidate.claim_rows(self.lines, self.registry, parsed=self.data_rows)

    @cached_property
    def claims(self) -> DataFrame:
        return self.claim_rows.select(*consolidate.EXPENSE_COLUMNS)

    def cached_claims(self) -> DataFrame:
        """The claims, cached for jobs that read them in several branches.

        Evicted or lost blocks are recomputed from the lineage.
        """
        return self.claims.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def clean_registry(self) -> DataFrame:
        return registry.clean_registry(self.registry).persist()

    @cached_property
    def dim(self) -> DataFrame:
        return registry.load_dim_insurer(self.clean_registry).persist()

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.load_fact_expense(self.claims, self.dim)

    @cached_property
    def enriched(self) -> DataFrame:
        return stage_two.enrich_expenses(self.claims, self.clean_registry)

    @cached_property
    def stats(self) -> DataFrame:
        return stage_two.summarize_insurers(self.enriched)

    @cached_property
    def market(self) -> DataFrame:
        return analytics.market_average(self.fact)
