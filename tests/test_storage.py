"""CSV loading, table replacement and the refresh jobs' publish-or-keep rule."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from peoplelake.plans import refresh
from peoplelake.schema import RAW_COLUMNS
from peoplelake.sources import csv, sinks
from tests.conftest import tables
from tests.fixtures import extract


def _record(name: str, *rest: str) -> str:
    fields = [name] + list(rest) + [""] * (len(RAW_COLUMNS) - 1 - len(rest))
    return ",".join(fields)


def test_csv_lines_edge_cases(spark):
    # Made-up records covering quoting, padding, backslashes, line feeds and a short row.
    header = "﻿" + ",".join(RAW_COLUMNS)
    lines = [
        ("f.csv", 1, header),
        ("f.csv", 2, _record('"Doe, Jane"', "1", "", '""', '  pad  ')),
        ("f.csv", 3, _record('"Say ""hi"""', "2", "a\\b", "é")),
        ("f.csv", 4, _record('"Line\nbreak, X"', "3")),
        ("f.csv", 5, '"Short, Row",4,5'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    records, rejected = csv.parse_csv_lines(df)
    got = {r["EmpID"]: r for r in records.collect()}
    assert set(got) == {"1", "2", "3"}
    assert got["1"]["Employee_Name"] == "Doe, Jane"
    assert got["1"]["MarriedID"] is None and got["1"]["MaritalStatusID"] is None
    assert got["1"]["GenderID"] == "  pad  "
    assert got["2"]["Employee_Name"] == 'Say "hi"' and got["2"]["MarriedID"] == "a\\b"
    assert got["2"]["MaritalStatusID"] == "é"
    assert got["3"]["Employee_Name"] == "Line\nbreak, X"
    assert [(r["line_no"], r["fields"]) for r in rejected.collect()] == [(5, 3)]


def test_csv_files_reader(spark, scratch):
    folder = os.path.join(scratch, "extract")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as out:
        out.write(",".join(RAW_COLUMNS) + "\r\n")
        out.write(_record('"Doe, Jane"', "1", "", '""', " pad ") + "\r\n")
        out.write('"Short, Row",4,5\r\n')
    records, rejected = csv.read_csv_files(spark, folder)
    got = records.collect()
    assert [(r["Employee_Name"], r["EmpID"], r["MarriedID"], r["MaritalStatusID"], r["GenderID"])
            for r in got] == [("Doe, Jane", "1", None, None, " pad ")]
    assert rejected.count() == 1


def test_replace_table_keeps_rows_and_replaces_versions(spark, scratch):
    raw = extract(spark, [dict(EmpID=" 1", Employee_Name="A, B "), dict(EmpID="", Employee_Name=None)])
    first = sinks.replace_table(raw, scratch, "bronze", "hr_data")
    assert sorted(first.collect(), key=str) == sorted(raw.collect(), key=str)
    second = sinks.replace_table(raw.limit(1), scratch, "bronze", "hr_data")
    assert second.count() == 1 and spark.table("bronze.hr_data").count() == 1


def _valid_rows():
    # Made-up employees that satisfy every rule of both models.
    return [dict(EmpID=str(i), Employee_Name=f"Name{i}, Given", EmpStatusID=str(1 + i % 5),
                 EmploymentStatus="Active", Termd="0", PositionID=str(1 + i % 3), Position=f"Role {i % 3}",
                 DeptID=str(1 + i % 2), Department=f"Dept {i % 2}", ManagerID="1" if i > 1 else None,
                 ManagerName="Given Name1", RecruitmentSource="Web", FromDiversityJobFairID="0",
                 Salary="100", EmpSatisfaction="3", EngagementSurvey="4.5", PerfScoreID="2",
                 PerformanceScore="Meets", DateofHire="1/2/2020") for i in range(1, 9)]


def test_refresh_publishes_valid_layers(spark, scratch):
    raw = extract(spark, _valid_rows())
    view = refresh.refresh_view_model(raw, scratch)
    assert view.ok
    assert spark.table("v_fact_hr_snapshot").count() == 8
    star = refresh.refresh_star_model(raw, scratch)
    assert star.ok
    report = {(r["layer"], r["table_name"]): (r["row_count"], r["violations"]) for r in star.report.collect()}
    assert report[("gold", "fact_hr_snapshot")] == (8, 0)
    assert report[("gold", "dim_emp")] == (8, 0)
    fact = spark.table("gold.fact_hr_snapshot")
    assert sorted(r["sk_hr_snapshot"] for r in fact.collect()) == list(range(1, 9))
    assert spark.table("audit.missing_keys").count() == 1


def test_refresh_keeps_previous_silver_when_rules_break(spark, scratch):
    good = extract(spark, _valid_rows())
    assert refresh.refresh_view_model(good, scratch).ok
    before = spark.table("silver.hr_snapshot").count()
    bad_rows = _valid_rows() + [dict(EmpID="1", Employee_Name="Other, Person", EmpStatusID="2", Salary="-5",
                                     EmpSatisfaction="3", Termd="0")]
    result = refresh.refresh_view_model(extract(spark, bad_rows), scratch)
    assert not result.ok and result.failed_layer == "silver"
    assert spark.table("silver.hr_snapshot").count() == before
    report = {r["table_name"]: r["violations"] for r in result.report.filter(F.col("layer") == "silver").collect()}
    assert report["emp"] == 2 and report["hr_snapshot"] == 1


def test_non_integer_termd_fails_the_status_table(spark):
    from peoplelake.plans import silver
    raw = extract(spark, [dict(EmpStatusID="1", Termd="yes")])
    with pytest.raises(Exception):
        silver.silver_emp_status(raw).collect()


def test_load_csv_extract_writes_bronze_and_quarantine(spark, scratch):
    from peoplelake import jobs
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    # Made-up records: one with a quoted line break, one short row.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as out:
        out.write(",".join(RAW_COLUMNS) + "\r\n")
        out.write(_record('"Doe, Jane"', "1", "", "x") + "\r\n")
        out.write(_record('"Line\nbreak"', "2") + "\r\n")
        out.write('"Short, Row",4,5\r\n')
    loaded = jobs.load_csv_extract(spark, folder)
    assert sorted(r["EmpID"] for r in loaded.collect()) == ["1", "2"]
    assert spark.table("bronze.hr_data_quarantine").count() == 1


_LATER_SESSION = """
import sys
from peoplelake.plans import refresh
from peoplelake.session import build_session
from peoplelake.sources import sinks
spark = build_session("local[2]", shuffle_partitions=2)
sinks.open_layers(spark, sys.argv[1])
refresh.open_views(spark, sys.argv[1])
print("ROWS", spark.table("silver.emp").count(), spark.table("v_fact_hr_snapshot").count())
"""


def test_a_later_session_finds_the_last_valid_refresh(spark, scratch):
    assert refresh.refresh_view_model(extract(spark, _valid_rows()), scratch).ok
    broken = _valid_rows() + [dict(EmpID="1", Employee_Name="Other, Person", EmpStatusID="2", Salary="-5", Termd="0")]
    assert not refresh.refresh_view_model(extract(spark, broken), scratch).ok
    env = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))}
    later = subprocess.run([sys.executable, "-c", _LATER_SESSION, scratch], capture_output=True, text=True, env=env, timeout=300)
    assert "ROWS 8 8" in later.stdout, later.stderr[-2000:]


def test_star_refresh_stops_at_gold_when_an_employee_id_repeats(spark, scratch):
    repeated = _valid_rows() + [_valid_rows()[0] | dict(Employee_Name="Other, Person")]
    result = refresh.refresh_star_model(extract(spark, repeated), scratch)
    assert result.failed_layer == "gold"
    broken = {r["table_name"]: r["violations"] for r in result.report.collect() if r["violations"]}
    assert broken == {"dim_emp": 2}
    assert ("gold", "dim_emp") not in sinks.published_versions(spark, scratch)


def test_a_dangling_key_is_a_violation(spark):
    from peoplelake.plans import checks, silver, star
    layer = silver.star_silver_layer(extract(spark, _valid_rows()))
    dims = star.star_dimensions(layer)
    fact = star.star_fact_snapshot(layer["hr_snapshot"], dims).withColumn(
        "sk_position", F.when(F.col("sk_hr_snapshot") == 1, 99).otherwise(F.col("sk_position")))
    found = checks.check_foreign_keys(fact, dims).collect()
    assert len(found) == 1 and "sk_position" in str(found[0])


@pytest.mark.parametrize("job", [
    "replace_table",
    "ingest_csv",
])
def test_sessions_publish_at_the_same_time(spark, scratch, monkeypatch, job):
    from peoplelake import jobs
    # The working folder of another writer that has not finished yet.
    other = os.path.join(scratch, sinks.PUBLISHED, "_temporary", "0")
    os.makedirs(other)
    monkeypatch.setattr(jobs, "warehouse_root", lambda _: scratch)
    getattr(jobs, job)(spark, tables("sf0.001"))
    assert os.path.isdir(other)
    assert ("bronze", "hr_data") in sinks.published_versions(spark, scratch)
