"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimledger.session import work_dir


def without(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Columns of ``df`` other than ``names``; Spark compares names without case."""
    gone = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in gone]


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInArrow``, returning freed memory to the system at the end of each task.

    Spark keeps Python workers for later tasks.  What they hold meanwhile is
    missing to the executor.
    """
    def wrapped(batches: Iterator) -> Iterator:
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
        if trim:
            trim(0)

    return wrapped


def append_columns(df: DataFrame, compute: Callable[[pa.RecordBatch], list[pa.Array]], fields: str,
                   rows: int = 10_000) -> DataFrame:
    """``df`` with the columns that ``compute`` makes of each Arrow batch.

    ``fields`` declares the new columns as DDL.  A new column replaces an input
    column of the same name.  Rows keep their partition and order.  At most
    ``rows`` rows are handled at once.
    """
    new = T.StructType.fromDDL(fields)
    keep = without(df, new.names)
    names = keep + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
            made = compute(batch)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + made, names)

    return df.mapInArrow(releasing(run), T.StructType([df.schema[c] for c in keep] + new.fields))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps read the files instead of computing ``df`` again, also after
    executors are lost.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark, "llm"), f"{name}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, name: str, max_rows: int = 200_000) -> DataFrame:
    """``df`` stored, and sent to every task that joins it if it has at most ``max_rows`` rows.

    The other side then stays where it is, however many of its rows share a key.
    """
    df = stored(df, name)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
