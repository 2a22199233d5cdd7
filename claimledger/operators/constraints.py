"""Declared table rules checked as a DataFrame job: keys, uniqueness, not-null, lengths.

Parquet tables do not enforce constraints, so a load splits its input into
rows that pass and a violations table with one row per broken rule.  The
first row of a key (by the ordering column) is never a duplicate; later rows
are.  Duplicates are found by joining each row to the first ordering value
of its key, an aggregation with map-side partial aggregation, so a key
shared by a large share of the rows is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _first_of(df: DataFrame, cols: list[str], order: str, name: str) -> DataFrame:
    present = None
    for c in cols:
        cond = F.col(c).isNotNull()
        present = cond if present is None else present & cond
    return df.filter(present).groupBy(*cols).agg(F.min(order).alias(name))


def check_constraints(
    df: DataFrame,
    order: str,
    primary_key: list[str] | None = None,
    unique: list[str] | None = None,
    not_null: list[str] | None = None,
    lengths: dict[str, int] | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Rows of ``df`` with one ``rule`` column per broken rule (exploded).

    Rules: ``pk_null`` (a key column is null), ``pk_duplicate`` (an earlier
    row has the same key), ``<c>_duplicate`` for each unique column,
    ``<c>_null`` for each not-null column and ``length_<c>`` for each length
    limit (characters).  ``names`` renames columns inside rule names (for
    example ``legal_name`` to ``name``).  Values are compared exactly.
    """
    names = names or {}
    checks = []
    out = df
    if primary_key:
        out = out.join(_first_of(df, primary_key, order, "_pk_first"), primary_key, "left")
        any_null = None
        for c in primary_key:
            cond = F.col(c).isNull()
            any_null = cond if any_null is None else any_null | cond
        checks += [("pk_null", any_null), ("pk_duplicate", F.col(order) > F.col("_pk_first"))]
    for c in unique or []:
        first = f"_{c}_first"
        out = out.join(_first_of(df, [c], order, first), [c], "left")
        checks.append((f"{names.get(c, c)}_duplicate", F.col(order) > F.col(first)))
    for c in not_null or []:
        checks.append((f"{names.get(c, c)}_null", F.col(c).isNull()))
    for c, n in (lengths or {}).items():
        checks.append((f"length_{c}", F.length(F.col(c)) > n))
    rules = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    helper = [c for c in out.columns if c.startswith("_") and c.endswith("_first")]
    return out.withColumn("rule", F.explode(F.array_compact(rules))).drop(*helper)


def passing_rows(df: DataFrame, violations: DataFrame, row_key: list[str]) -> DataFrame:
    """Rows of ``df`` with no violation (matched on ``row_key``)."""
    return df.join(violations.select(*row_key).distinct(), row_key, "left_anti")
