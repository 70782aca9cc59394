"""The four-row extract on which the view model and the surrogate-key model disagree."""

from __future__ import annotations

from pyspark.sql import functions as F

from peoplelake.plans import  profile, silver
from tests.fixtures import mini


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_lookups(spark):
    raw = mini(spark)
    assert rows(silver.silver_position(raw), "position_id", "position", "dept_id") == [
        (10, "SR. ANALYST", 2), (11, "CLERK", 1)]
    assert rows(silver.silver_manager(raw), "manager_id", "manager_name") == [(2, "CY BIRCH"), (99, "DI COLE")]
    assert rows(silver.silver_department(raw), "dept_id", "dept_name") == [(1, "OPS"), (2, "IT")]
    assert rows(silver.silver_recruitment(raw), "RecruitmentSource", "FromDiversityJobFairID") == [
        ("UNKNOWN", 0), ("WEB", 1)]
    assert rows(silver.silver_emp_status(raw), "empstatus_id", "emp_status", "termreason", "termd") == [
        (1, "ACTIVE", "n/a", True), (5, "VOLUNTARILY TERMINATED", "Relocation", True)]
    assert rows(silver.staging_emp_status(raw), "empstatus_id", "emp_status") == [
        (1, "TERMINATED FOR CAUSE"), (5, "VOLUNTARILY TERMINATED")]


def test_empty_extract_gives_fifteen_zero_checks(spark):
    raw = mini(spark).filter(F.lit(False))
    report = profile.profile_report(raw).collect()
    assert len(report) == 15
    assert all(r["Affected_Row_Count"] == 0 and r["Details"] is None for r in report)
    assert len({r["Anomaly_Type"] for r in report}) == 15


def test_tenure_by_department_against_brute_force(spark):
    from datetime import date
    from statistics import median

    from peoplelake.plans import analytics
    from tests.fixtures import extract

    rows = [  # made-up employees; odd rows: repeated id, bad date, NULL department, terminated, bad status
        dict(EmpID="1", EmpStatusID="1", DeptID="1", DateofHire="1/1/2010"),
        dict(EmpID="1", EmpStatusID="1", DeptID="1", DateofHire="1/1/2012"),
        dict(EmpID="1", EmpStatusID="1", DeptID="2", DateofHire="6/1/2015"),
        dict(EmpID="2", EmpStatusID="2", DeptID="1", DateofHire="2011-03-15"),
        dict(EmpID="3", EmpStatusID="3", DeptID="1", DateofHire="20140720"),
        dict(EmpID="4", EmpStatusID="1", DeptID="1", DateofHire="2/30/2011"),
        dict(EmpID="5", EmpStatusID="5", DeptID="1", DateofHire="1/1/2000", DateofTermination="12/31/2020"),
        dict(EmpID="6", EmpStatusID="1", DeptID=None, DateofHire="7/4/19"),
        dict(EmpID="7", EmpStatusID="x", DeptID="2", DateofHire="1/1/2001"),
        dict(EmpID=None, EmpStatusID="1", DeptID="2", DateofHire="1/1/2001"),
    ]
    raw = extract(spark, rows)
    as_of = date(2020, 12, 31)
    assert analytics.extract_as_of(raw) == as_of
    got = {r["dept_id"]: (r["active_employees"], r["avg_tenure_years"], r["median_tenure_years"])
           for r in analytics.tenure_by_department(raw).collect()}

    hires = {1: {1: date(2010, 1, 1), 2: date(2011, 3, 15), 3: date(2014, 7, 20)},
             2: {1: date(2015, 6, 1)}, None: {6: date(2019, 7, 4)}}
    assert set(got) == set(hires)
    for dept, by_emp in hires.items():
        days = [(as_of - h).days for h in by_emp.values()]
        count, avg, med = got[dept]
        assert count == len(days)
        assert abs(avg - sum(days) / len(days) / 365.25) < 1e-9
        assert abs(med - median(days) / 365.25) < 1e-9


def test_profile_trend_judges_managers_by_employees_known_by_each_date(spark):
    from datetime import date

    from peoplelake.plans import profile
    from tests.fixtures import extract

    base = extract(spark, [dict(EmpID="1", Employee_Name="Ash, Bo")])  # made-up employees
    day1, day2 = date(2026, 1, 1), date(2026, 1, 2)
    rows = [(day1, dict(EmpID="2", Employee_Name="Birch, Cy", ManagerID="1")),
            (day1, dict(EmpID="3", Employee_Name="Elm", ManagerID="4.0")),
            (day1, dict(EmpID="3", Employee_Name="elm ", ManagerID="x")),
            (day2, dict(EmpID="4", Employee_Name="Fir, Gil", ManagerID="4")),
            (day2, dict(EmpID="5", Employee_Name="Oak", ManagerID=None))]
    changes = extract(spark, [r for d, r in rows if d == day1]).withColumn("extract_date", F.lit(day1)).unionByName(
        extract(spark, [r for d, r in rows if d == day2]).withColumn("extract_date", F.lit(day2)))

    got = {(r["extract_date"], r["Anomaly_Type"]): r["Affected_Row_Count"]
           for r in profile.profile_trend(changes, base).collect()}
    assert len(got) == 2 * 15
    # Day 1: manager 4 is not known until day 2 and "x" is no id; day 2: manager 4 is known.
    assert got[(day1, profile.ORPHAN_MANAGERS)] == 2
    assert got[(day2, profile.ORPHAN_MANAGERS)] == 0
    assert got[(day1, profile.DUPLICATE_IDS)] == 1
    assert got[(day1, profile.DUPLICATE_NAMES)] == 1
    assert got[(day2, profile.DUPLICATE_IDS)] == 0
    assert got[(day2, profile.MISSING_MANAGER)] == 1
    assert got[(day1, profile.MISSING_MANAGER)] == 0
