"""Workforce reports and record checks against plain versions of their rules, on made-up employees."""

from __future__ import annotations

import math
import os
import random

import numpy as np

from peoplelake.plans import quarantine, refresh, workforce
from peoplelake.plans.silver import silver_emp_status, staging_emp_status
from peoplelake.sources import csv
from tests.fixtures import extract


def test_pay_equity_equals_a_dense_solution(spark):
    r = random.Random(3)
    staff = [dict(EmpID=str(i), EmpStatusID="1", Salary=str(r.randint(300, 900)), Sex=r.choice("MF"), DateofHire=f"{r.randint(1, 12)}/3/{r.randint(1990, 2020)}",
                  PositionID=r.choice(["1", "2", "3", None]), State=r.choice(["MA", " ma", "", None, "NY"])) for i in range(200)]
    # Two positions that exist in one state each, so that indicators are redundant.
    staff += [dict(EmpID=str(300 + i), EmpStatusID="2", Salary=str(100 + i), DateofHire="1/1/2001", PositionID="8", State="TX") for i in range(3)]
    staff += [dict(EmpID="400", EmpStatusID="3", Salary="77", DateofHire="1/1/2011", PositionID="9", State="TX"),
              dict(EmpID="500", EmpStatusID="5", Salary="50", DateofHire="1/1/2001"), dict(EmpID="501", EmpStatusID="1", Salary="0", DateofHire="1/1/2001")]
    got = {row["emp_id"]: row for row in workforce.pay_equity_review(extract(spark, staff)).collect()}
    kept = [s for s in staff if int(s["EmpID"]) < 500]
    assert set(got) == {int(s["EmpID"]) for s in kept}
    places = [s["State"] if s["State"] is None else s["State"].strip().upper() for s in kept]
    days = [np.datetime64(f"{y}-{int(m):02d}-{int(d):02d}").astype(int) / 1e4 for m, d, y in (s["DateofHire"].split("/") for s in kept)]
    jobs = [s["PositionID"] for s in kept]
    dense = np.array([[1.0, t, *(p == q for q in set(jobs)), *(a == b for b in set(places))] for t, p, a in zip(days, jobs, places)], float)
    y = np.log([float(s["Salary"]) for s in kept])
    fitted = dense @ np.linalg.lstsq(dense, y, rcond=None)[0]
    for s, f in zip(kept, fitted):
        assert math.isclose(got[int(s["EmpID"])]["expected_salary"], math.exp(f), rel_tol=1e-8)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_bad_records_get_their_first_reason(spark):
    long = "x" * 101
    rows = [dict(EmpID="1", Salary="1"), dict(EmpID="1", Salary="2"), dict(EmpID="1", Salary="2"), dict(EmpID="1", Salary="9", Termd="no", EmpStatusID="1"),
            dict(EmpID="x", Termd="no"), dict(EmpID="2", Position=long, PositionID="1"), dict(EmpID="3", Position=long), dict(EmpID="4", Termd="no"),
            dict(EmpID="5", Employee_Name=long), dict(EmpID="6", Termd=" ", EmpStatusID="1"), dict(EmpID="7", Employee_Name="y" * 100 + "  ")]
    accepted, rejected = quarantine.judge_records(extract(spark, rows))
    assert sorted((r["EmpID"], r["Salary"]) for r in accepted.collect()) == [("1", "2"), ("3", None), ("4", None), ("6", None), ("7", None)]
    assert sorted(((r["reason"], r["EmpID"], r["Salary"]) for r in rejected.collect()), key=str) == sorted(
        [("no_employee_id", "x", None), ("invalid_value", "1", "9"), ("invalid_value", "2", None), ("invalid_value", "5", None),
         ("repeated_employee", "1", "1"), ("repeated_employee", "1", "2")], key=str)
    assert rejected.count() == 6


def test_bad_records_do_not_keep_gold_from_being_built(spark, scratch):
    from tests.test_storage import _record, _valid_rows
    good = [[r.get(c, "") or "" for c in csv.RAW_COLUMNS] for r in _valid_rows()]
    lines = [",".join(f'"{v}"' for v in r) for r in good] + [_record('"' + "z" * 120 + '"', "50"), _record("No id"), '"Short",1']
    files = spark.createDataFrame([("a.csv", k, line) for k, line in enumerate(["header", *lines], 1)], "file_name string, line_no long, line string")
    for _ in range(2):  # a rerun gives the same tables
        result = refresh.refresh_from_csv(*csv.parse_csv_lines(files), os.path.join(scratch, "warehouse"))
        assert result.ok
        counts = {(r["layer"], r["table_name"]): r["row_count"] for r in result.report.collect()}
        assert counts["bronze", "hr_data"] == 10 and counts["gold", "fact_hr_snapshot"] == 8
        assert {k[1]: n for k, n in counts.items() if k[0] == "quarantine"} == {
            "field_count": 1, "no_employee_id": 1, "invalid_value": 1, "repeated_employee": 0}
        assert spark.table("bronze.quarantined_records").where("reason = 'field_count'").first()["line"] == '"Short",1'


def test_blank_termination_flags_are_no_value(spark):
    raw = extract(spark, [dict(EmpStatusID="1", Termd=""), dict(EmpStatusID="2", Termd="  "), dict(EmpStatusID="2", Termd="1"), dict(EmpStatusID=None, Termd="no")])
    for table in (silver_emp_status, staging_emp_status):
        assert {r["empstatus_id"]: r["termd"] for r in table(raw).collect()} == {1: None, 2: True}
