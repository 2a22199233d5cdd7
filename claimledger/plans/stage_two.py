"""Stage two: validate tax IDs, enrich expenses from the registry, summarize."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.functions.cleaning import (
    MONEY,
    NOT_INFORMED,
    UNKNOWN_MODALITY,
    cnpj_digits,
    cnpj_is_valid,
    div_half_up,
)
from claimledger.session import broadcast_if_small

ENRICHED_COLUMNS = [
    "archive",
    "member",
    "line_no",
    "cnpj",
    "legal_name",
    "quarter",
    "year",
    "amount",
    "cnpj_valid",
    "registration_id",
    "state",
    "modality",
]

STATS_KEY = ["legal_name", "registration_id", "modality", "state"]


def enrich_expenses(expenses: DataFrame, clean_reg: DataFrame) -> DataFrame:
    """Flag tax IDs and attach registration, state and modality to every row.

    Left join on the digits of the tax ID to the cleaned registry (unique per
    cnpj, so the row count is unchanged).  A null or empty key matches
    nothing; a missing or empty attribute becomes ``N/I`` (``Desconhecida``
    for the modality).
    """
    side = broadcast_if_small(
        clean_reg.filter(F.col("cnpj").isNotNull() & (F.col("cnpj") != F.lit(""))).select(
            F.col("cnpj").alias("_key"),
            F.col("registration_id").alias("_registration_id"),
            F.col("state").alias("_state"),
            F.col("modality").alias("_modality"),
        )
    )
    keyed = expenses.withColumn("_key", F.nullif(cnpj_digits(F.col("cnpj")), F.lit("")))
    j = keyed.join(side, "_key", "left")

    def filled(c: str, default: str):
        return F.coalesce(F.nullif(F.col(f"_{c}"), F.lit("")), F.lit(default)).alias(c)

    return j.select(
        "archive",
        "member",
        "line_no",
        "cnpj",
        "legal_name",
        "quarter",
        "year",
        "amount",
        cnpj_is_valid(F.col("cnpj")).alias("cnpj_valid"),
        filled("registration_id", NOT_INFORMED),
        filled("state", NOT_INFORMED),
        filled("modality", UNKNOWN_MODALITY),
    )


def summarize_insurers(enriched: DataFrame) -> DataFrame:
    """Statistics per (legal_name, registration_id, modality, state).

    total, mean per row and sample standard deviation (0 for one row), each
    rounded half away from zero to cents, and the row count.  Partial
    aggregation runs before the shuffle, so a very large insurer costs one
    small row per task.
    """
    g = enriched.groupBy(*STATS_KEY).agg(
        F.sum("amount").alias("_sum"),
        F.count(F.lit(1)).alias("row_count"),
        F.stddev_samp(F.col("amount").cast("double")).alias("_sd"),
    )
    return g.select(
        *STATS_KEY,
        F.col("_sum").cast(MONEY).alias("total_amount"),
        div_half_up(F.col("_sum"), F.col("row_count")).cast(MONEY).alias("mean_amount"),
        F.coalesce(F.round(F.col("_sd"), 2), F.lit(0.0)).cast(MONEY).alias("stddev_amount"),
        F.col("row_count").cast("bigint"),
    )


def dashboard_states(stats: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` states by summed total from the statistics, ``N/I`` included."""
    g = stats.groupBy("state").agg(F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"))
    return g.orderBy(F.desc("total_amount"), F.asc("state")).limit(k)


def agg_key_collisions(stats: DataFrame) -> DataFrame:
    """Statistics groups that share a (registration_id, state) pair, one row each, with their number.

    The pairs go to the rows: all unmatched insurers share one pair, whose names
    would not fit into one value.
    """
    pair = ["registration_id", "state"]
    shared = stats.groupBy(*[F.col(c).alias(f"_{c}") for c in pair]).agg(F.count("*").alias("groups")).filter(F.col("groups") > 1)
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pair]
    return stats.join(broadcast_if_small(shared), same).select(*pair, "groups", "legal_name", "modality")

# Header of the published statistics file, in column order.
STATS_HEADER = [
    "RazaoSocial",
    "RegistroANS",
    "Modalidade",
    "UF",
    "Despesa_Total",
    "Media_Trimestral",
    "Desvio_Padrao",
    "Qtd_Registros",
]
