"""Column-name operators for delimited files read with Spark's CSV reader.

Published and delivered CSV files name their columns in many spellings.
These operators normalize names, map known aliases to canonical columns,
discover columns by token and conform a DataFrame to a fixed schema.  They
only rewrite the projection, so they cost nothing at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registry header tokens: the first column whose normalized name contains
# the token (and none of the exclusions) feeds the canonical column.
REGISTRY_TOKENS = {
    "registration_id": ("REGISTRO", ("DATA",)),
    "cnpj": ("CNPJ", ()),
    "legal_name": ("RAZAO", ()),
    "state": ("UF", ()),
    "modality": ("MODALIDADE", ()),
}


def positions_by_token(names: list[str], rules: dict[str, tuple[str, tuple[str, ...]]] = REGISTRY_TOKENS) -> dict[str, list[int]]:
    """The first position per canonical name whose normalized header has the token and no exclusion."""
    found = {}
    for canonical, (token, excluded) in rules.items():
        found[canonical] = [i for i, n in enumerate(names) if token in n and not any(x in n for x in excluded)][:1]
    return found


def positions_by_alias(names: list[str], aliases: dict[str, str]) -> dict[str, list[int]]:
    """All positions per canonical name whose normalized header is one of its aliases."""
    found: dict[str, list[int]] = {}
    for i, name in enumerate(names):
        if name in aliases:
            found.setdefault(aliases[name], []).append(i)
    return found


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and upper-case every column name."""
    return df.toDF(*[c.strip().upper() for c in df.columns])


def apply_aliases(df: DataFrame, aliases: dict[str, str]) -> DataFrame:
    """Rename columns by ``aliases`` (normalized name to canonical name).

    When several columns map to one canonical name they are coalesced in
    column order; other columns are kept as they are.
    """
    groups: dict[str, list[str]] = {}
    order: list[str] = []
    for c in df.columns:
        target = aliases.get(c.strip().upper(), c)
        if target not in groups:
            groups[target] = []
            order.append(target)
        groups[target].append(c)
    cols = [
        (F.coalesce(*[F.col(f"`{s}`") for s in groups[t]]) if len(groups[t]) > 1 else F.col(f"`{groups[t][0]}`")).alias(t)
        for t in order
    ]
    return df.select(*cols)


def discover_columns(df: DataFrame, rules: dict[str, tuple[str, tuple[str, ...]]] = REGISTRY_TOKENS,
                     defaults: dict[str, object] | None = None) -> DataFrame:
    """Select one column per canonical name, found by token in the normalized names.

    ``rules`` maps a canonical name to ``(token, exclusions)``; a canonical
    column with no match takes its value from ``defaults`` (null otherwise).
    """
    defaults = defaults or {}
    found = positions_by_token([c.strip().upper() for c in df.columns], rules)
    cols = [
        (F.col(f"`{df.columns[at[0]]}`") if at else F.lit(defaults.get(canonical)).cast("string")).alias(canonical)
        for canonical, at in found.items()
    ]
    return df.select(*cols)


def conform(df: DataFrame, schema: str, defaults: dict[str, object] | None = None) -> DataFrame:
    """Fix the column set and order of ``df`` to a DDL ``schema``.

    Absent columns are added with their default (or null), cast to the
    declared type; extra columns are dropped.
    """
    defaults = defaults or {}
    cols = []
    for part in schema.split(","):
        name, typ = part.strip().split(" ", 1)
        if name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            cols.append(F.lit(defaults.get(name)).cast(typ).alias(name))
    return df.select(*cols)
