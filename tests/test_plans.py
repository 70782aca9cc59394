"""Physical plans: no Python evaluation, and scans read only the columns a job needs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from peoplelake import jobs
from tests.conftest import tables

PLANNED = ["profile_report", "silver_emp", "silver_snapshot", "view_fact_snapshot", "check_primary_key",
           "check_lengths", "audit_terminated_without_date", "headcount_by_department",
           "turnover_by_recruitment_source", "engagement_by_department", "manager_span_of_control",
           "salary_quantiles_by_department", "approx_distinct_profile", "terminations_by_month",
           "duplicate_person_candidates", "clean_person_names", "cast_dates", "tenure_by_department", "profile_trend"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_the_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, tables("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, (name, node)


def _read_columns(text: str) -> list[set[str]]:
    return [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<([^>]*)>", text)]


def test_single_check_reads_one_column(spark):
    text = plan_text(jobs.profile_missing_name(spark, tables("sf0.001")))
    assert _read_columns(text) == [{"Employee_Name"}]


def test_headcount_reads_only_what_it_needs(spark):
    text = plan_text(jobs.headcount_by_department(spark, tables("sf0.001")))
    for columns in _read_columns(text):
        assert columns <= {"DeptID", "EmpID", "EmpStatusID", "Department"}, columns


@pytest.mark.parametrize("name", [
    "profile_orphan_managers",
    "profile_report",
    "similar_person_candidates",
])
def test_rows_of_all_employees_are_not_broadcast(spark, name):
    assert "Broadcast" not in plan_text(getattr(jobs, name)(spark, tables("sf0.001")))
