"""Consolidation of ledger lines that arrive as a stream, and a restartable batch run.

Streaming (``StreamingConsolidation``): lines carry no mark for the end of their
file, and a file may pause while others arrive.  So every micro-batch stages its
lines and consolidates the files it touched anew, from all of their lines so
far; the encoding and header choice always covers the whole file.  A file's rows
are those of the last batch that touched it.  Every write is keyed by the batch
id and overwrites only its own partitions, so a batch replayed after a restart
from the checkpoint rewrites the same rows instead of adding them again.

Restartable batch (``resume_consolidate``): files are committed in groups of
neighbouring archives.  A group's expense rows are written under a new commit id,
which is then recorded in a manifest with the group's files.  A rerun skips files
in the manifest, and readers only see rows of recorded commits, so a stop at any
point leaves each file wholly present or absent.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimledger.plans.consolidate import EXPENSE_SCHEMA, consolidate_claims, typed_expenses
from claimledger.plans.quality import file_findings, name_findings, name_pairs
from claimledger.session import parquet_stream
from claimledger.sources.ledger import FILE_KEY, LINE_KEY, profile_files
from claimledger.sources.published import path_exists

LINE_COLUMNS = ["archive", "member", "line_no", "raw"]
# Staged lines are stored by a hash of their file, so that a batch reads the
# earlier lines of the files it touched and few others.
FILE_BUCKETS = 64

_TABLES = {
    "staging": "archive string, member string, line_no bigint, raw binary, bucket int, batch bigint",
    "expenses": f"{EXPENSE_SCHEMA}, batch bigint",
    "file_findings": "scope string, check string, n bigint, samples array<string>, batch bigint",
    "names": "archive string, member string, cnpj string, legal_name string, batch bigint",
    "files": "archive string, member string, gapless boolean, batch bigint",
}


def ledger_stream(spark: SparkSession, folder: str, file_glob: str, schema, max_files: int = 1_000) -> DataFrame:
    """A stream of ledger-line Parquet files under ``folder`` matching ``file_glob``.

    A file that is split over several batches is consolidated in each of them, so
    a batch takes many files at once.
    """
    return parquet_stream(spark, folder, file_glob, schema, max_files)


def _write_dynamic(df: DataFrame, path: str, partitions: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, which may have no rows or not exist yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


class StreamingConsolidation:
    """``foreachBatch`` handler that keeps the expense table and findings current.

    ``out_dir`` belongs to one stream checkpoint.  Staged lines are kept, as any
    file may grow later.
    """

    def __init__(self, spark: SparkSession, registry: DataFrame, out_dir: str):
        self.spark = spark
        self.registry = registry
        self.out = out_dir

    def _table(self, name: str) -> DataFrame:
        return _read(self.spark, os.path.join(self.out, name), _TABLES[name])

    def _store(self, df: DataFrame, name: str, batch_id: int, *partitions: str) -> DataFrame:
        """Write the batch's rows of a table and read the table back."""
        tagged = df.withColumn("batch", F.lit(batch_id).cast("long"))
        _write_dynamic(tagged, os.path.join(self.out, name), [*partitions, "batch"])
        return self._table(name)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64(*FILE_KEY), F.lit(FILE_BUCKETS)).cast("int")
        arriving = batch.select(*LINE_COLUMNS).withColumn("bucket", bucket).hint("rebalance", "bucket")
        staged = self._store(arriving, "staging", batch_id, "bucket").filter(F.col("batch") <= batch_id)
        arrived = staged.filter(F.col("batch") == batch_id)
        buckets = [r.bucket for r in arrived.select("bucket").distinct().collect()]  # at most FILE_BUCKETS
        if not buckets:
            return
        touched = arrived.select(*FILE_KEY).distinct()
        lines = staged.filter(F.col("bucket").isin(buckets)).join(touched, FILE_KEY, "left_semi").select(*LINE_COLUMNS).dropDuplicates(LINE_KEY)
        profile = profile_files(lines).persist()
        claims = self._store(consolidate_claims(lines, self.registry, profile), "expenses", batch_id, "year", "quarter")
        claims = claims.filter(F.col("batch") == batch_id)
        profile.unpersist()
        self._store(file_findings(claims), "file_findings", batch_id)
        self._store(claims.select(*FILE_KEY, "cnpj", "legal_name").distinct(), "names", batch_id)
        # Written last: it makes the batch's other rows visible.
        self._store(lines.groupBy(*FILE_KEY).agg(
            ((F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))).alias("gapless")), "files", batch_id)

    def _current(self, gapless_only: bool) -> DataFrame:
        """Each file with the batch that holds its rows."""
        files = self._table("files")
        files = files.filter("gapless") if gapless_only else files
        return files.groupBy(*FILE_KEY).agg(F.max("batch").alias("batch"))

    def expenses(self, gapless_only: bool = False) -> DataFrame:
        """The expense rows of all lines so far.

        While lines still arrive, ``gapless_only`` shows each file as it last
        was without missing line numbers.
        """
        current = self._current(gapless_only)
        return typed_expenses(self._table("expenses").join(current, [*FILE_KEY, "batch"], "left_semi"))

    def findings(self, gapless_only: bool = False) -> DataFrame:
        """The findings of the same rows: per file, and name conflicts across all files."""
        current = self._current(gapless_only)
        scopes = current.select(F.concat("archive", F.lit("::"), "member").alias("scope"), "batch")
        files = self._table("file_findings").join(scopes, ["scope", "batch"], "left_semi").drop("batch")
        names = self._table("names").join(current, [*FILE_KEY, "batch"], "left_semi")
        return files.unionByName(name_findings(name_pairs(names))).select("scope", "check", "n", "samples")


def run_stream(spark: SparkSession, stream: DataFrame, handler: StreamingConsolidation, checkpoint: str):
    """Run the stream until every available file is processed."""
    query = (
        stream.writeStream.foreachBatch(handler.process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def resume_consolidate(
    spark: SparkSession,
    lines: DataFrame,
    registry: DataFrame,
    out_dir: str,
    files_per_commit: int = 1_000,
    stop_after_commits: int | None = None,
) -> DataFrame:
    """Consolidate with per-file commits; rerun with the same ``out_dir`` to resume.

    Each commit takes the next ``files_per_commit`` files by archive and member
    and reads the lines of that range of archives only.  ``stop_after_commits``
    ends the run early (as a stop would).  Returns the expense rows of all
    committed files.
    """
    expenses_path = os.path.join(out_dir, "expenses")
    manifest_path = os.path.join(out_dir, "manifest")
    manifest_schema = "archive string, member string, commit string, ingested_at timestamp"
    profile = profile_files(lines).persist()
    commits = 0
    while stop_after_commits is None or commits < stop_after_commits:
        done = _read(spark, manifest_path, manifest_schema)
        group = profile.join(done, FILE_KEY, "left_anti").orderBy(*FILE_KEY).limit(files_per_commit).persist()
        first, last = group.agg(F.min("archive"), F.max("archive")).first()
        if first is None:
            group.unpersist()
            break
        commit = F.lit(uuid.uuid4().hex)
        rows = consolidate_claims(lines.filter(F.col("archive").between(first, last)), registry, group)
        rows.withColumn("commit", commit).write.mode("append").partitionBy("commit", "year", "quarter").parquet(expenses_path)
        group.select(*FILE_KEY, commit.alias("commit"), F.current_timestamp().alias("ingested_at")).write.mode(
            "append").parquet(manifest_path)
        group.unpersist()
        commits += 1
    profile.unpersist()
    done = _read(spark, manifest_path, manifest_schema).select("commit").distinct()
    stored = _read(spark, expenses_path, f"{EXPENSE_SCHEMA}, commit string")
    return typed_expenses(stored.join(done, "commit", "left_semi"))
