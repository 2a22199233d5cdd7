"""Registry jobs: cleaning, tax-ID validation, dimension loading and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimledger.functions.cleaning import cnpj_digits, cnpj_is_valid
from claimledger.operators.constraints import check_constraints, passing_rows
from claimledger.session import checkpoint_root
from claimledger.sources.registry import FULL_SNAPSHOT, UPDATE_SNAPSHOT, snapshot

DIM_COLUMNS = ["registration_id", "cnpj", "legal_name", "modality", "state"]

# Declared column length limits of the insurer dimension (characters).
DIM_LENGTHS = {
    "registration_id": 10,
    "cnpj": 14,
    "legal_name": 255,
    "modality": 100,
    "state": 2,
}


def clean_registry(registry: DataFrame, source_file: str = FULL_SNAPSHOT) -> DataFrame:
    """One row per digits-only tax ID, the lowest line number winning.

    Null and empty tax IDs are groups like any other.  Attributes are kept as
    stored.  Columns: cnpj, registration_id, legal_name, state, modality,
    line_no.
    """
    rows = snapshot(registry, source_file).select(
        cnpj_digits(F.col("cnpj")).alias("cnpj"),
        F.struct(
            F.col("line_no"),
            F.col("registro_operadora").alias("registration_id"),
            F.col("razao_social").alias("legal_name"),
            F.col("uf").alias("state"),
            F.col("modalidade").alias("modality"),
        ).alias("_r"),
    )
    first = rows.groupBy("cnpj").agg(F.min_by("_r", F.col("_r.line_no")).alias("_r"))
    return first.select(
        "cnpj",
        "_r.registration_id",
        "_r.legal_name",
        "_r.state",
        "_r.modality",
        "_r.line_no",
    )


def validate_tax_ids(registry: DataFrame) -> DataFrame:
    """Every registry row with its digits-only tax ID and check-digit validity."""
    return registry.select(
        "source_file",
        "line_no",
        "cnpj",
        cnpj_digits(F.col("cnpj")).alias("digits"),
        cnpj_is_valid(F.col("cnpj")).alias("valid"),
    )


def _dim_candidates(clean: DataFrame) -> DataFrame:
    return clean.withColumn("state", F.nullif(F.col("state"), F.lit("")))


def check_dim_constraints(clean: DataFrame) -> DataFrame:
    """One row per broken rule per dimension candidate row.

    The dimension's declared rules: registration_id is the primary key,
    cnpj is unique and not null, legal_name is not null, and every column
    has a length limit.  Rules: pk_null, pk_duplicate, cnpj_null,
    cnpj_duplicate, name_null and length_<column>; the first occurrence of
    a key (lowest line number) is never a duplicate.
    """
    violations = check_constraints(
        _dim_candidates(clean),
        order="line_no",
        primary_key=["registration_id"],
        unique=["cnpj"],
        not_null=["cnpj", "legal_name"],
        lengths=DIM_LENGTHS,
        names={"legal_name": "name"},
    )
    return violations.select("line_no", "registration_id", "cnpj", "rule")


def load_dim_insurer(clean: DataFrame) -> DataFrame:
    """Dimension rows that break no declared rule."""
    rows = _dim_candidates(clean)
    return passing_rows(rows, check_dim_constraints(clean), ["line_no"]).select(*DIM_COLUMNS)


def upsert_dim_insurer(registry: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Merge the partial update snapshot into the dimension, keyed on cnpj.

    Update rows replace base rows with the same cnpj (``updated`` when any
    attribute differs, else ``unchanged``); new cnpjs are ``inserted``; other
    base rows stay ``unchanged``.  Nothing is deleted, and merging the same
    update into the result again changes nothing.
    """
    base = base if base is not None else load_dim_insurer(clean_registry(registry, FULL_SNAPSHOT))
    upd = load_dim_insurer(clean_registry(registry, UPDATE_SNAPSHOT))
    b = base.select(*[F.col(c).alias(f"b_{c}") for c in DIM_COLUMNS])
    u = upd.select(*[F.col(c).alias(f"u_{c}") for c in DIM_COLUMNS])
    j = b.join(u, b["b_cnpj"] == u["u_cnpj"], "full_outer")
    differs = None
    for c in DIM_COLUMNS:
        d = ~F.col(f"b_{c}").eqNullSafe(F.col(f"u_{c}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("b_cnpj").isNull(), F.lit("inserted"))
        .when(F.col("u_cnpj").isNull(), F.lit("unchanged"))
        .when(differs, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    take_update = F.col("u_cnpj").isNotNull()
    return j.select(
        *[
            F.when(take_update, F.col(f"u_{c}")).otherwise(F.col(f"b_{c}")).alias(c)
            for c in DIM_COLUMNS
        ],
        change.alias("change"),
    )


def merge_into_stored_dim(spark, registry: DataFrame, base: DataFrame, out_dir: str) -> DataFrame:
    """Store the base dimension, merge the update into it, and store the result.

    The stored dimension is replaced by a new snapshot (Parquet has no
    in-place update); merging the same update again gives the same rows.
    Returns the merge report of the first application.
    """
    import os

    base_path = os.path.join(out_dir, "dim_insurer", "v1")
    base.write.mode("overwrite").parquet(base_path)
    merged = upsert_dim_insurer(registry, spark.read.parquet(base_path))
    report_path = os.path.join(out_dir, "merge_report")
    merged.write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    report.select(*DIM_COLUMNS).write.mode("overwrite").parquet(os.path.join(out_dir, "dim_insurer", "v2"))
    return report


def identity_components(registry: DataFrame, claim_rows: DataFrame) -> DataFrame:
    """Clusters of registrations and 14-digit tax IDs linked by registry or ledger rows.

    Registry rows (both snapshots) link their registration to their tax ID;
    claim rows whose tax ID came from the ledger itself link their
    registration to it.  Returns node_type, node, component (the smallest
    ``cnpj:``/``reg:`` label of the cluster) and component_size.
    """
    from claimledger.functions.cleaning import clean_registry_registration, pad_registration
    from claimledger.operators.graph import connected_components

    def tax_node(c):
        d = cnpj_digits(c)
        return F.when(F.length(d) == 14, F.concat(F.lit("cnpj:"), d))

    def reg_node(c):
        return F.when(c.isNotNull(), F.concat(F.lit("reg:"), pad_registration(c)))

    # Distinct values first: nodes are made of few rows, and the claim rows are read once.
    raw = registry.select(clean_registry_registration(F.col("registro_operadora")).alias("registration"), F.col("cnpj"))
    raw = raw.unionByName(claim_rows.select("registration", F.col("cnpj_raw").alias("cnpj"))).distinct()
    checkpoint_root(registry.sparkSession)
    pairs = raw.select(reg_node(F.col("registration")).alias("a"), tax_node(F.col("cnpj")).alias("b")).distinct().checkpoint()
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
    nodes = nodes.filter(F.col("node").isNotNull()).distinct()
    edges = pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        F.col("a").alias("src"), F.col("b").alias("dst")
    )
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    out = comp.join(sizes, "component", "inner")
    return out.select(
        F.regexp_extract("node", r"^(reg|cnpj):", 1).alias("node_type"),
        F.regexp_replace("node", r"^(reg|cnpj):", "").alias("node"),
        "component",
        F.col("component_size").cast("bigint"),
    )


# DuckDB statements of the registry jobs over the raw ``insurer_registry``
# table, used to check the DataFrame plans independently.
CLEAN_REGISTRY_SQL = """
SELECT cnpj, registration_id, legal_name, state, modality, line_no
FROM (
    SELECT regexp_replace(cnpj, '[^0-9]', '', 'g') AS cnpj,
           registro_operadora AS registration_id,
           razao_social AS legal_name,
           uf AS state,
           modalidade AS modality,
           line_no,
           row_number() OVER (PARTITION BY regexp_replace(cnpj, '[^0-9]', '', 'g') ORDER BY line_no) AS rn
    FROM insurer_registry
    WHERE source_file = 'Relatorio_cadop.csv'
)
WHERE rn = 1
"""

VALIDATE_TAX_IDS_SQL = """
WITH d AS (
    SELECT source_file, line_no, cnpj, regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits
    FROM insurer_registry
), s AS (
    SELECT *,
           CASE WHEN length(digits) = 14 THEN
               list_sum(list_transform(range(1, 13),
                   lambda i: TRY_CAST(substr(digits, i::INTEGER, 1) AS INTEGER) * [5,4,3,2,9,8,7,6,5,4,3,2][i])) % 11
           END AS r1,
           CASE WHEN length(digits) = 14 THEN
               list_sum(list_transform(range(1, 14),
                   lambda i: TRY_CAST(substr(digits, i::INTEGER, 1) AS INTEGER) * [6,5,4,3,2,9,8,7,6,5,4,3,2][i])) % 11
           END AS r2
    FROM d
)
SELECT source_file, line_no, cnpj, digits,
       coalesce(length(digits) = 14
                AND digits <> repeat(substr(digits, 1, 1), 14)
                AND TRY_CAST(substr(digits, 13, 1) AS INTEGER) = CASE WHEN r1 < 2 THEN 0 ELSE 11 - r1 END
                AND TRY_CAST(substr(digits, 14, 1) AS INTEGER) = CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END,
                false) AS valid
FROM s
"""

_DIM_CANDIDATES_SQL = f"""
WITH clean AS ({CLEAN_REGISTRY_SQL}),
cand AS (
    SELECT cnpj, registration_id, legal_name, nullif(state, '') AS state, modality, line_no,
           CASE WHEN registration_id IS NOT NULL THEN
               row_number() OVER (PARTITION BY registration_id ORDER BY line_no) END AS reg_rank,
           CASE WHEN cnpj IS NOT NULL THEN
               row_number() OVER (PARTITION BY cnpj ORDER BY line_no) END AS cnpj_rank
    FROM clean
),
violations AS (
    SELECT line_no, registration_id, cnpj, 'pk_null' AS rule FROM cand WHERE registration_id IS NULL
    UNION ALL SELECT line_no, registration_id, cnpj, 'pk_duplicate' FROM cand WHERE reg_rank > 1
    UNION ALL SELECT line_no, registration_id, cnpj, 'cnpj_null' FROM cand WHERE cnpj IS NULL
    UNION ALL SELECT line_no, registration_id, cnpj, 'cnpj_duplicate' FROM cand WHERE cnpj_rank > 1
    UNION ALL SELECT line_no, registration_id, cnpj, 'name_null' FROM cand WHERE legal_name IS NULL
    UNION ALL SELECT line_no, registration_id, cnpj, 'length_registration_id' FROM cand WHERE length(registration_id) > 10
    UNION ALL SELECT line_no, registration_id, cnpj, 'length_cnpj' FROM cand WHERE length(cnpj) > 14
    UNION ALL SELECT line_no, registration_id, cnpj, 'length_legal_name' FROM cand WHERE length(legal_name) > 255
    UNION ALL SELECT line_no, registration_id, cnpj, 'length_modality' FROM cand WHERE length(modality) > 100
    UNION ALL SELECT line_no, registration_id, cnpj, 'length_state' FROM cand WHERE length(state) > 2
)
"""

CHECK_DIM_CONSTRAINTS_SQL = _DIM_CANDIDATES_SQL + "SELECT line_no, registration_id, cnpj, rule FROM violations"

LOAD_DIM_INSURER_SQL = _DIM_CANDIDATES_SQL + """
SELECT registration_id, cnpj, legal_name, modality, state
FROM cand
WHERE line_no NOT IN (SELECT line_no FROM violations)
"""
