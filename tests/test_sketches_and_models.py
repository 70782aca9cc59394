"""Approximate results stay inside their stated error; the risk model beats its bar."""

from __future__ import annotations

import duckdb
import pytest

from peoplelake import jobs
from peoplelake.plans import clean
from peoplelake.plans.silver import STAGING_SNAPSHOT_SQL
from tests.compare import duckdb_rows
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    d = tables(scale)
    _, exact = duckdb_rows(clean.EXACT_DISTINCT_PROFILE_SQL, d)
    want = {r[0]: (r[1], r[2]) for r in exact}
    got = {r["column_name"]: (r["null_count"], r["approx_distinct"])
           for r in jobs.approx_distinct_profile(spark, d).collect()}
    assert set(got) == set(want)
    for c, (nulls, distinct) in want.items():
        assert got[c][0] == nulls
        assert abs(got[c][1] - distinct) <= 0.05 * distinct, (c, got[c], distinct)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_salary_quartiles_within_one_percent_of_rank(spark, scale):
    d = tables(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW hr_data AS SELECT * FROM read_parquet('{d}/hr_data.parquet')")
    groups = {}
    for dept, salary in con.execute(f"SELECT dept_id, CAST(salary AS DOUBLE) FROM ({STAGING_SNAPSHOT_SQL}) "
                                    "WHERE salary > 0").fetchall():
        groups.setdefault(dept, []).append(salary)
    got = {r["dept_id"]: r for r in jobs.salary_quantiles_by_department(spark, d).collect()}
    assert set(got) == set(groups)
    for dept, values in groups.items():
        values.sort()
        n = len(values)
        assert got[dept]["rows"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got[dept][name] <= hi, (dept, name, got[dept][name], lo, hi)
