"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a side that may be broadcast to every executor.  The
# count is taken on the actual data before the hint is applied; beyond it the
# join falls back to a shuffle join planned by Spark.
BROADCAST_MAX_ROWS = 200_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set to shared storage.  In local mode, when it is
    unset, a fresh folder under the system temporary directory is created and
    recorded in the session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="claimledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    run = run_id or uuid.uuid4().hex[:12]
    return os.path.join(checkpoint_root(spark), "claimledger", job, run)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows.

    The bound is proven by counting (at most ``max_rows + 1`` rows are
    looked at); larger inputs are returned unchanged so Spark plans a
    shuffle join instead of shipping an unbounded table to every executor.
    The side is cached first so that the count and the join share one
    computation (a lost cached block is recomputed from its lineage).
    """
    df = df.persist()
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def stored_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return what is stored there, with the columns and types of ``df``."""
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def parquet_stream(spark: SparkSession, folder: str, file_glob: str, schema, max_files: int) -> DataFrame:
    """A stream of the Parquet tables in ``folder`` that match ``file_glob``, each a file or a folder of files."""
    # In braces any name is a pattern; Spark takes a path without one for a folder.
    tables = os.path.join(folder, f"{{{file_glob}}}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(tables)
