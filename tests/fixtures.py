"""Small extracts built by the tests. All names and values are made up."""

from __future__ import annotations

from peoplelake.schema import BRONZE_SCHEMA, RAW_COLUMNS

# Four employees whose rows separate the view model from the surrogate-key model.
MINI_ROWS = [
    dict(EmpID="1", Employee_Name="Ash, Bo", EmpStatusID="1", EmploymentStatus="Active", Termd="0",
         TermReason="n/a", DateofTermination=None, PositionID="10", Position="Analyst", DeptID="1",
         Department="Ops  ", ManagerID="2.0", ManagerName="Cy Birch", RecruitmentSource="Web",
         FromDiversityJobFairID="0", Salary="100"),
    dict(EmpID=" 2", Employee_Name="Birch, Cy", EmpStatusID="1", EmploymentStatus="Terminated for Cause",
         Termd="1", TermReason="n/a", DateofTermination=None, PositionID="10", Position="Sr. Analyst",
         DeptID="2", Department="IT", ManagerID="99", ManagerName="Di Cole", RecruitmentSource=" web",
         FromDiversityJobFairID="1", Salary="200.505"),
    dict(EmpID="3", Employee_Name="Elm", EmpStatusID="5", EmploymentStatus="Voluntarily Terminated", Termd="1",
         TermReason="hours", DateofTermination=None, PositionID="11", Position="Clerk", DeptID="1",
         Department="Ops", ManagerID=None, ManagerName="Di Cole", RecruitmentSource=None,
         FromDiversityJobFairID=None, Salary="n/a"),
    dict(EmpID="4", Employee_Name="Fir, Gil", EmpStatusID="5", EmploymentStatus="Voluntarily Terminated",
         Termd="1", TermReason="Relocation", DateofTermination="3/4/2020", PositionID=None, Position=None,
         DeptID="2", Department="IT", ManagerID="99", ManagerName="di cole", RecruitmentSource=" ",
         FromDiversityJobFairID="0", Salary="50"),
]


def extract(spark, rows, defaults=None):
    """A bronze extract from dicts of raw values; unlisted columns are NULL or ``defaults``."""
    defaults = defaults or {}
    data = [tuple(r.get(c, defaults.get(c)) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def mini(spark):
    return extract(spark, MINI_ROWS, {"PerfScoreID": "3", "EmpSatisfaction": "3"})
