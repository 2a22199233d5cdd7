"""Landed ZIP archives picked up as a stream and emitted as CSV lines.

Each arriving archive row is checked against the ingest manifest (a
stream-static anti join), opened on the executor that reads it and written
with the Parquet file sink, whose commit log together with the checkpoint
makes every archive appear exactly once across restarts.  Archives that
cannot be opened are written as error rows to the same sink and reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimledger.session import broadcast_if_small, parquet_stream
from claimledger.sources.archives import ARCHIVE_LINE_SCHEMA, archive_lines_with_errors


def archive_stream(spark: SparkSession, folder: str, file_glob: str, schema, max_files: int = 1) -> DataFrame:
    """A stream of landed-archive rows ``(path, modification_time, length, content)``."""
    return parquet_stream(spark, folder, file_glob, schema, max_files)


def start_archive_lines(stream: DataFrame, manifest: DataFrame, out_path: str, checkpoint: str):
    """Start the query that writes lines (and error rows) of new archives to ``out_path``."""
    seen = broadcast_if_small(manifest.select(F.col("file_name").alias("path")).distinct())
    new = stream.join(seen, "path", "left_anti")
    rows = archive_lines_with_errors(new)
    return (
        rows.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stored_archive_lines(spark: SparkSession, out_path: str):
    """``(lines, failures)`` as committed by the file sink, which holds no file if nothing was new."""
    rows = spark.read.schema(ARCHIVE_LINE_SCHEMA).parquet(out_path)
    lines = rows.filter(F.col("error").isNull()).select("path", "member", "line_no", "raw")
    failures = rows.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    return lines, failures
