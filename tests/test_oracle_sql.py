"""Jobs agree with their DuckDB statements over the raw tables."""

import collections
import glob
import os

import duckdb
import pytest

from claimledger import jobs
from claimledger.oracle import ORACLE_SQL


def frozen(v):
    return tuple(frozen(x) for x in v) if isinstance(v, (list, tuple)) else v


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    for path in glob.glob(os.path.join(small_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return c


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, small_dir, con, name):
    want = collections.Counter(frozen(r) for r in con.execute(ORACLE_SQL[name]).fetchall())
    got = collections.Counter(frozen(tuple(r)) for r in getattr(jobs, name)(spark, small_dir).collect())
    assert got == want
