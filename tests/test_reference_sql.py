"""Every job with a DuckDB reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from riskframe.plans import jobs, reference_sql
from tests.conftest import normalized, sf_dir

QUERIES = sorted(reference_sql.all_queries())
# Correlations are computed with different summation orders; compare to 1e-9.
DIGITS = {"corr_matrix": 9}


def _duck(root: str, sql: str):
    con = duckdb.connect()
    for p in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, name, folder):
    root = sf_dir(folder)
    job = getattr(jobs, f"{name}_job")
    got = [tuple(r) for r in job(spark, root).collect()]
    want = _duck(root, reference_sql.query(name))
    digits = DIGITS.get(name, 9)
    assert len(got) == len(want)
    assert normalized(got, digits) == normalized(want, digits)
