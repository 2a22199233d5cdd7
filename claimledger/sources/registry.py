"""The insurer registry as delivered: snapshot selection and lookup keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.functions.cleaning import clean_registry_registration

# File names of the full registry snapshot and of the later partial update.
FULL_SNAPSHOT = "Relatorio_cadop.csv"
UPDATE_SNAPSHOT = "Relatorio_cadop_atualizacao.csv"


def snapshot(registry: DataFrame, source_file: str = FULL_SNAPSHOT) -> DataFrame:
    """Rows of one registry file."""
    return registry.filter(F.col("source_file") == F.lit(source_file))


def registry_keys(registry: DataFrame, source_file: str = FULL_SNAPSHOT) -> DataFrame:
    """One row per cleaned registration key; the lowest line number wins.

    Columns: ``registry_key``, ``cnpj``, ``legal_name`` (both as stored) and
    ``line_no``.  Null keys are dropped.  Aggregating with ``min_by`` keeps
    the choice deterministic and lets Spark combine partially before the
    shuffle.
    """
    rows = snapshot(registry, source_file).select(
        clean_registry_registration(F.col("registro_operadora")).alias("registry_key"),
        F.struct(
            F.col("line_no"),
            F.col("cnpj"),
            F.col("razao_social").alias("legal_name"),
        ).alias("_r"),
    )
    first = (
        rows.filter(F.col("registry_key").isNotNull())
        .groupBy("registry_key")
        .agg(F.min_by("_r", F.col("_r.line_no")).alias("_r"))
    )
    return first.select("registry_key", "_r.cnpj", "_r.legal_name", "_r.line_no")
