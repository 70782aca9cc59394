"""Star dimensions and fact: keys are exactly 1..N, and the rows behind them match DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peoplelake import jobs
from peoplelake.plans import checks
from peoplelake.plans import silver as S
from peoplelake.plans.star import DIMENSIONS, FACT_KEYS, star_fact_snapshot
from tests.compare import assert_same, normalised, duckdb_rows
from tests.conftest import tables

SILVER_SQL = {"emp": S.STAGING_EMP_SQL, "position": S.STAGING_POSITION_SQL, "manager": S.SILVER_MANAGER_SQL,
              "department": S.SILVER_DEPARTMENT_SQL, "recruitment": S.SILVER_RECRUITMENT_SQL,
              "performance": S.SILVER_PERFORMANCE_SQL, "emp_status": S.STAGING_EMP_STATUS_SQL}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("dim", sorted(DIMENSIONS))
def test_dimension_rows_and_keys(spark, dim, scale):
    table, _, sk = DIMENSIONS[dim]
    d = tables(scale)
    df = getattr(jobs, f"star_{dim}")(spark, d).cache()
    assert df.columns[0] == sk
    keys = sorted(r[sk] for r in df.select(sk).collect())
    assert keys == list(range(1, len(keys) + 1))
    assert_same(df.drop(sk), f"SELECT DISTINCT * FROM ({SILVER_SQL[table]})", d)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fact_rows_behind_the_keys(spark, scale):
    d = tables(scale)
    layer, dims = jobs._star_dims(spark, d)
    fact = star_fact_snapshot(layer["hr_snapshot"], dims).cache()
    keys = sorted(r["sk_hr_snapshot"] for r in fact.select("sk_hr_snapshot").collect())
    assert keys == list(range(1, len(keys) + 1))
    resolved = fact
    business = {"sk_emp": ("dim_emp", "emp_id"), "sk_position": ("dim_position", "position_id"),
                "sk_manager": ("dim_manager", "manager_id"), "sk_department": ("dim_department", "dept_id"),
                "sk_performance": ("dim_performance", "performance_id"),
                "sk_emp_status": ("dim_emp_status", "empstatus_id"),
                "sk_recruitment": ("dim_recruitment", "RecruitmentSource")}
    for sk, (dim, key) in business.items():
        resolved = resolved.join(dims[dim].select(sk, F.col(key).alias(f"bk_{sk}")), sk, "left")
    got = resolved.select(*[f"bk_{sk}" for sk in business], "salary", "date_hiring", "empsatisfaction")
    snap = S.STAGING_SNAPSHOT_SQL
    sql = (f"WITH s AS ({snap}), " + ", ".join(f"d_{t} AS (SELECT DISTINCT * FROM ({q}))" for t, q in SILVER_SQL.items())
           + " SELECT e.emp_id, p.position_id, m.manager_id, dp.dept_id, pf.performance_id, es.empstatus_id, "
           "r.RecruitmentSource, s.salary, s.date_hiring, s.empsatisfaction FROM s "
           "LEFT JOIN d_emp e ON s.emp_id = e.emp_id LEFT JOIN d_position p ON s.position_id = p.position_id "
           "LEFT JOIN d_manager m ON s.manager_id = m.manager_id LEFT JOIN d_department dp ON s.dept_id = dp.dept_id "
           "LEFT JOIN d_performance pf ON s.performance_id = pf.performance_id "
           "LEFT JOIN d_emp_status es ON s.empstatus_id = es.empstatus_id "
           "LEFT JOIN d_recruitment r ON s.RecruitmentSource = r.RecruitmentSource")
    _, expected = duckdb_rows(sql, d)
    assert normalised(got.collect()) == normalised(expected)
    missing = jobs.audit_missing_keys(spark, d)
    assert missing.count() == fact.filter(" OR ".join(f"{sk} IS NULL" for sk in business)).count()


def test_foreign_keys_are_checked_in_one_pass_over_the_fact(spark):
    dims = {name: spark.createDataFrame([(1,), (2,), (2,), (None,)], f"{sk} bigint") for name, (_, _, sk) in DIMENSIONS.items()}
    # Keys 0, 1 and NULL of every dimension; only the recruitment sources have two rows with key 9.
    keys = [F.when(F.col("id") < 2, F.col("id")).alias(sk) for sk in FACT_KEYS[:-1]]
    fact = spark.range(4).select(*keys, F.when(F.col("id") < 2, F.lit(9)).cast("long").alias(FACT_KEYS[-1]))
    found = checks.check_foreign_keys(fact, dims)
    assert {tuple(r) for r in found.collect()} == {(sk, 0, 1) for sk in FACT_KEYS[:-1]} | {(FACT_KEYS[-1], 9, 2)}
    assert found.columns == ["column_name", "sk_value", "n"]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 4") == 1
    assert checks.check_foreign_keys(fact.limit(0), dims).isEmpty()
