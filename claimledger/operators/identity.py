"""Resolving ledger registrations against the registry.

A cleaned ledger registration is looked up with three probes, in order: the
value itself, the value without leading zeros, and the value left-padded with
zeros to six characters.  The first probe that hits supplies the registry
row.  ``012`` and ``12`` can be different insurers, so the exact probe always
comes first.

The registry side has one row per key; it is broadcast after a size check, so
the (possibly skewed) ledger side is never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.functions.cleaning import pad_registration
from claimledger.session import BROADCAST_MAX_ROWS, broadcast_if_small


def probe_keys(registration: str = "registration"):
    reg = F.col(registration)
    return [
        reg,
        F.regexp_replace(reg, r"^0+", ""),
        pad_registration(reg),
    ]


def _probe_joins(df: DataFrame, side: DataFrame, registration: str) -> DataFrame:
    out = df
    for i, probe in enumerate(probe_keys(registration), start=1):
        out = out.withColumn(f"_p{i}", probe)
        renamed = side.select(F.col("_k").alias(f"_k{i}"), F.col("_h").alias(f"_h{i}"))
        out = out.join(renamed, out[f"_p{i}"] == renamed[f"_k{i}"], "left")
    probe = (
        F.when(F.col("_h1").isNotNull(), F.lit(1))
        .when(F.col("_h2").isNotNull(), F.lit(2))
        .when(F.col("_h3").isNotNull(), F.lit(3))
    )
    out = out.withColumn("probe", probe.cast("int")).withColumn(
        "hit", F.coalesce(F.col("_h1"), F.col("_h2"), F.col("_h3"))
    )
    return out.drop(*[f"_{p}{i}" for p in ("p", "k", "h") for i in (1, 2, 3)])


def attach_identity(df: DataFrame, keys: DataFrame, registration: str = "registration",
                    max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add ``probe`` (1, 2, 3 or null) and ``hit`` (struct of the registry row).

    ``keys`` is the output of ``registry_keys``.  The row count of ``df`` is
    unchanged: keys are unique, and each probe is a left join.

    When the keys fit the broadcast bound, the three probes are broadcast
    hash joins and ``df`` is never shuffled.  Beyond it, the distinct
    registrations of ``df`` (a small aggregate) are resolved against the
    keys with shuffle joins, and only that resolution is joined back.
    """
    hit = F.struct(
        F.col("registry_key"), F.col("cnpj"), F.col("legal_name"), F.col("line_no")
    )
    side = keys.select(F.col("registry_key").alias("_k"), hit.alias("_h")).persist()
    if side.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return _probe_joins(df, F.broadcast(side), registration)
    distinct = df.select(F.col(registration).alias("_reg")).filter(F.col("_reg").isNotNull()).distinct()
    resolved = _probe_joins(distinct, side, "_reg").select("_reg", "probe", "hit")
    resolved = broadcast_if_small(resolved, max_broadcast_rows)
    return df.join(resolved, df[registration] == resolved["_reg"], "left").drop("_reg")
