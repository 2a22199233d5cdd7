"""Embedding columns: which rows can be used, and their numbers as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int]:
    """``(id, vector)`` and any other columns of rows whose vector is whole, and the vectors' length.

    Null and empty vectors and those with a null, NaN or infinite component are
    dropped.  All vectors need one length: that of the row with the smallest id
    (the longest one, if rows share it).  Vectors of another length are dropped.
    """
    whole = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = df.filter(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & whole)
    first = kept.agg(F.min(F.struct(F.col(id_col).alias("id"), (-F.size(vector_col)).alias("less")))["less"]).first()[0]
    length = -(first or 0)
    return kept.filter(F.size(vector_col) == length), length


def matrix(column: pa.ListArray) -> np.ndarray:
    """The vectors of an Arrow list column, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
