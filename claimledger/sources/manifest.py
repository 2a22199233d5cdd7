"""Incremental ingest against a manifest of files already ingested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "file_name string, ingested_at timestamp, size_bytes bigint, run string"


def ingest_candidates(lines: DataFrame | None, landed: DataFrame | None) -> DataFrame:
    """Ledger archives (source ``ledger``) and landed paths (source ``landed``) with their size in bytes.

    The size of extracted lines counts one byte for the line feed after each.
    """
    parts = []
    if lines is not None:
        parts.append(lines.groupBy(F.col("archive").alias("file_name")).agg(
            F.lit("ledger").alias("source"), F.sum(F.octet_length("raw") + 1).cast("long").alias("size_bytes")))
    if landed is not None:
        parts.append(landed.groupBy(F.col("path").alias("file_name")).agg(
            F.lit("landed").alias("source"), F.max("length").alias("size_bytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_files(candidates: DataFrame, manifest: DataFrame) -> DataFrame:
    """Candidates whose exact name is not in the manifest (repeats there count once)."""
    seen = manifest.select("file_name").distinct()
    return candidates.join(seen, "file_name", "left_anti").select("file_name", "source", "size_bytes")


def record_ingested(files: DataFrame, run: str, manifest_path: str) -> None:
    """Append ``files(file_name, size_bytes)`` to a manifest, once ``run`` has stored what they hold."""
    rows = files.select("file_name", F.current_timestamp().alias("ingested_at"), "size_bytes", F.lit(run).alias("run"))
    rows.write.mode("append").parquet(manifest_path)


# DuckDB statement of ``new_files`` over the raw tables.
NEW_FILES_SQL = """
WITH candidates AS (
    SELECT DISTINCT archive AS file_name, 'ledger' AS source FROM ledger_lines
    UNION ALL
    SELECT DISTINCT path AS file_name, 'landed' AS source FROM landed_archives
)
SELECT file_name, source FROM candidates
WHERE file_name NOT IN (SELECT file_name FROM ingest_manifest)
"""
