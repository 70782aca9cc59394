"""Stored current records, the streamed wide view and reports over time, on made-up employees."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import pytest

from peoplelake.plans import  reconcile
from peoplelake.schema import DELTA_SCHEMA, RAW_COLUMNS
from tests.fixtures import extract


def person(i: int, r: random.Random) -> dict:
    position = r.choice([1, 2, 3, None])
    return dict(EmpID=str(i), Employee_Name=f"Name{i}, Given", EmpStatusID=str(r.choice([1, 2, 5])), Salary=str(r.randint(1, 9) * 100),
                PositionID=position and str(position), Position=f"Role {position} {r.choice('ab')}", DeptID=str(r.choice([1, 2])),
                Department=r.choice(["Ops", "IT"]), ManagerID=r.choice([None, "1.0", "2", "99"]), ManagerName=r.choice(["Cy Birch", "Di Cole"]),
                RecruitmentSource=r.choice(["Web", "web ", None]), FromDiversityJobFairID=r.choice("01"), DateofHire="1/2/2020")


def changes_of(spark, rows: list[tuple[str, dict]]):
    data = [(dt.date.fromisoformat(day), dt.datetime.fromisoformat(day) + dt.timedelta(hours=9 + k % 3), *[p.get(c) for c in RAW_COLUMNS])
            for k, (day, p) in enumerate(rows)]
    return spark.createDataFrame(data, DELTA_SCHEMA)


def history(seed: int, n: int = 60) -> tuple[list[dict], list[tuple[str, dict]]]:
    r = random.Random(seed)
    base = [person(i, r) for i in range(1, 21)]
    return base, [(f"2026-{r.randint(1, 5):02d}-{r.randint(1, 28):02d}", person(r.randint(1, 26), r)) for _ in range(n)]


def test_reconciling_names_what_differs(spark):
    base = [dict(EmpID="1", Employee_Name="Ash, Bo", Salary="100", DOB="1/2/1980"), dict(EmpID="2", Employee_Name="Elm, Cy"),
            dict(EmpID="3", Employee_Name="Fir, Di", Salary="5", State="MA"), dict(EmpID="x")]
    delivered = [dict(EmpID="1.", Employee_Name="no id"), dict(EmpID=" 1", Employee_Name=" ash,  BO ", Salary="100.00", DOB="1980-01-02"),
                 dict(EmpID="3", Employee_Name="Fir, Di", Salary="6", State=None), dict(EmpID="4")]
    found = reconcile.reconcile_extract(extract(spark, delivered), extract(spark, base), changes_of(spark, []))
    assert {r["emp_id"]: (r["finding"], r["changed_columns"]) for r in found.collect()} == {
        2: ("missing", None), 3: ("changed", ["salary", "state"]), 4: ("unexpected", None)}


def test_reconciling_shuffles_each_record_once(spark):
    base, rows = history(7)
    twice = extract(spark, base + base[:5] + [dict(EmpID=None), dict(EmpID=" 7 ")])
    found = reconcile.reconcile_extract(twice, extract(spark, base), changes_of(spark, rows))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Once for the expected and once for the delivered records.
    assert plan.count("Exchange hashpartitioning") == 2
    unchanged = reconcile.reconcile_extract(extract(spark, base * 2), extract(spark, base), changes_of(spark, []))
    assert unchanged.isEmpty()
