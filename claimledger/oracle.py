"""DuckDB statements of some job results, keyed by job name.

Each statement runs over the raw tables registered as views under their own
names and restates what the job returns, independently of its DataFrame
plan.  The statements live beside the code of their jobs.
"""
from claimledger.plans.registry import (
    CHECK_DIM_CONSTRAINTS_SQL,
    CLEAN_REGISTRY_SQL,
    LOAD_DIM_INSURER_SQL,
    VALIDATE_TAX_IDS_SQL,
)
from claimledger.sources.manifest import NEW_FILES_SQL

ORACLE_SQL: dict[str, str] = {
    "clean_registry": CLEAN_REGISTRY_SQL,
    "validate_tax_ids": VALIDATE_TAX_IDS_SQL,
    "check_dim_constraints": CHECK_DIM_CONSTRAINTS_SQL,
    "load_dim_insurer": LOAD_DIM_INSURER_SQL,
    "new_files": NEW_FILES_SQL,
}
