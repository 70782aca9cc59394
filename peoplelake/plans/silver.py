"""Silver tables: typed, cleaned tables built from the bronze extract.

Two models share these builders. The *view model* keeps the status on the
employee and the department on the position; the *surrogate-key model*
("staging" tables) keeps both on each snapshot row instead.

Lookups group by their key and take the MAX of each attribute separately,
so Spark aggregates them partially on the map side; a hot key (one
department holding most rows) is reduced before it is shuffled. The
snapshot tables are plain projections with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelake.functions import (
    date_text,
    decimal_measure,
    decode_status,
    fill_category,
    float_key,
    int_key,
    int_measure,
    max_folded,
    norm,
    person_name,
    strict_int,
)
from peoplelake.functions import reference_sql as R

DESCRIPTIVE = {
    "sex": "Sex",
    "marital_desc": "MaritalDesc",
    "citizen_desc": "CitizenDesc",
    "hispanic_latino": "HispanicLatino",
    "race_desc": "RaceDesc",
    "state": "State",
}

EMP_COLUMNS = ["emp_id", "empstatus_id", "emp_name", "sex", "dob", "marital_desc",
               "citizen_desc", "hispanic_latino", "race_desc", "state"]


def employee_rows(bronze: DataFrame, with_status: bool = True) -> DataFrame:
    """One cleaned employee record per bronze row (duplicates kept)."""
    cols = [int_key("EmpID").alias("emp_id")]
    if with_status:
        cols.append(int_key("EmpStatusID").alias("empstatus_id"))
    cols += [person_name("Employee_Name").alias("emp_name"), norm("Sex").alias("sex"),
             date_text("DOB").alias("dob")]
    cols += [norm(raw).alias(name) for name, raw in DESCRIPTIVE.items() if name != "sex"]
    return bronze.select(*cols)


def distinct_employees(rows: DataFrame) -> DataFrame:
    """Distinct employee records, names compared without trailing spaces.

    Grouping on every column plus ``rtrim(emp_name)`` is a distinct with a
    map-side partial aggregate. Spellings in a group differ only in trailing
    spaces, so the smallest is the trimmed name followed by the fewest
    trailing spaces; keeping that count as an integer MIN lets Spark use
    hash aggregation instead of sorting every row.
    """
    others = [c for c in rows.columns if c != "emp_name"]
    trailing = F.length("emp_name") - F.length(F.rtrim("emp_name"))
    grouped = (rows.groupBy(*others, F.rtrim("emp_name").alias("_name_key"))
               .agg(F.min(trailing).alias("_trailing")))
    name = F.concat(F.col("_name_key"), F.repeat(F.lit(" "), F.col("_trailing")))
    return grouped.select(*[name.alias(c) if c == "emp_name" else F.col(c) for c in rows.columns])


def silver_emp(bronze: DataFrame) -> DataFrame:
    """View model employees: distinct cleaned records with their status id."""
    return distinct_employees(employee_rows(bronze, with_status=True))


def staging_emp(bronze: DataFrame) -> DataFrame:
    """Surrogate-key model employees: as ``silver_emp`` without the status id,
    which is dropped before the distinct."""
    return distinct_employees(employee_rows(bronze, with_status=False))


def _values(rows: DataFrame, key: str, texts: list[str], number: str | None = None) -> DataFrame:
    """The distinct ``texts`` of every key that is not NULL, with the largest ``number`` of each.

    A maximum over text sorts its input. Counting equal rows first is a hash
    aggregate, which leaves only few rows to sort; the count is read by a filter, as
    Spark would otherwise leave this step out.
    """
    largest = [F.max(number).alias(number)] if number else []
    grouped = rows.filter(F.col(key).isNotNull()).groupBy(key, *texts).agg(F.count(F.lit(1)).alias("__n"), *largest)
    return grouped.filter("__n > 0").drop("__n")


def silver_position(bronze: DataFrame) -> DataFrame:
    """Title and department per position id (view model)."""
    rows = bronze.select(int_key("PositionID").alias("position_id"), norm("Position").alias("position"),
                         int_key("DeptID").alias("dept_id"))
    return (_values(rows, "position_id", ["position"], "dept_id").groupBy("position_id")
            .agg(max_folded("position").alias("position"), F.max("dept_id").alias("dept_id")))


def staging_position(bronze: DataFrame) -> DataFrame:
    """Title per position id (surrogate-key model, no department)."""
    rows = bronze.select(int_key("PositionID").alias("position_id"), norm("Position").alias("position"))
    return (_values(rows, "position_id", ["position"]).groupBy("position_id")
            .agg(max_folded("position").alias("position")))


def _name_lookup(bronze: DataFrame, key: F.Column, key_name: str, value: str, value_name: str) -> DataFrame:
    rows = bronze.select(key.alias(key_name), norm(value).alias(value_name))
    return (_values(rows, key_name, [value_name]).groupBy(key_name)
            .agg(max_folded(value_name).alias(value_name)))


def silver_manager(bronze: DataFrame) -> DataFrame:
    """One name per manager id; ``'12'`` and ``'12.0'`` are one manager."""
    return _name_lookup(bronze, float_key("ManagerID"), "manager_id", "ManagerName", "manager_name")


def silver_department(bronze: DataFrame) -> DataFrame:
    """One name per department id."""
    return _name_lookup(bronze, int_key("DeptID"), "dept_id", "Department", "dept_name")


def silver_performance(bronze: DataFrame) -> DataFrame:
    """One label per performance score id."""
    return _name_lookup(bronze, int_key("PerfScoreID"), "performance_id", "PerformanceScore",
                        "performance_score")


def silver_recruitment(bronze: DataFrame) -> DataFrame:
    """Recruitment sources with their diversity job-fair flag; nothing dropped.

    One flagged hire flags the whole source.
    """
    rows = bronze.select(fill_category("RecruitmentSource").alias("RecruitmentSource"),
                         int_measure("FromDiversityJobFairID").alias("FromDiversityJobFairID"))
    return rows.groupBy("RecruitmentSource").agg(F.max("FromDiversityJobFairID").alias("FromDiversityJobFairID"))


def _status_lookup(bronze: DataFrame, fixed_labels: bool) -> DataFrame:
    rows = bronze.select(
        int_key("EmpStatusID").alias("empstatus_id"),
        norm("EmploymentStatus").alias("label"),
        F.trim("TermReason").alias("termreason"),
        F.when(int_key("EmpStatusID").isNotNull(), strict_int("Termd", "Termd")).alias("termd"),
    )
    agg = (_values(rows, "empstatus_id", ["label", "termreason"], "termd").groupBy("empstatus_id")
           .agg(max_folded("label").alias("label"), max_folded("termreason").alias("termreason"),
                F.max("termd").alias("termd")))
    label = decode_status(F.col("empstatus_id"), F.col("label")) if fixed_labels else F.col("label")
    return agg.select("empstatus_id", label.alias("emp_status"), "termreason",
                      (F.col("termd") != 0).alias("termd"))


def silver_emp_status(bronze: DataFrame) -> DataFrame:
    """Status label, termination reason and flag per status id (view model).

    Codes 1-5 take their fixed labels; other codes take the largest label of
    their rows. Blank ``Termd`` text is no value; one that is not an integer fails the job,
    unless its row has no status id.
    """
    return _status_lookup(bronze, fixed_labels=True)


def staging_emp_status(bronze: DataFrame) -> DataFrame:
    """As ``silver_emp_status`` but the label is always taken from the data."""
    return _status_lookup(bronze, fixed_labels=False)


def _measures() -> dict[str, F.Column]:
    return {
        "salary": decimal_measure("Salary", 18, 2),
        "absences": int_measure("Absences"),
        "dayslatelast30": int_measure("DaysLateLast30"),
        "engagementsurvey": decimal_measure("EngagementSurvey", 5, 2),
        "empsatisfaction": int_measure("EmpSatisfaction"),
        "empstatus_id": int_key("EmpStatusID"),
        "specialprojectscount": int_measure("SpecialProjectsCount"),
        "date_hiring": date_text("DateofHire"),
        "date_termination": date_text("DateofTermination"),
        "LastPerformanceReview_Date": date_text("LastPerformanceReview_Date"),
        "RecruitmentSource": fill_category("RecruitmentSource"),
        "position_id": int_key("PositionID"),
        "manager_id": float_key("ManagerID"),
        "dept_id": int_key("DeptID"),
        "performance_id": int_key("PerfScoreID"),
        "emp_id": int_key("EmpID"),
    }


SNAPSHOT_COLUMNS = ["salary", "absences", "dayslatelast30", "engagementsurvey", "empsatisfaction",
                    "specialprojectscount", "date_hiring", "date_termination", "LastPerformanceReview_Date",
                    "RecruitmentSource", "position_id", "manager_id", "performance_id", "emp_id"]

STAGING_SNAPSHOT_COLUMNS = ["salary", "absences", "dayslatelast30", "engagementsurvey", "empsatisfaction",
                            "empstatus_id", "specialprojectscount", "date_hiring", "date_termination",
                            "LastPerformanceReview_Date", "RecruitmentSource", "position_id", "manager_id",
                            "dept_id", "performance_id", "emp_id"]

# The nine measures and dates every snapshot and fact carries.
SNAPSHOT_VALUES = ["salary", "absences", "dayslatelast30", "engagementsurvey", "empsatisfaction",
                   "specialprojectscount", "date_hiring", "date_termination", "LastPerformanceReview_Date"]


def silver_snapshot(bronze: DataFrame, *more: F.Column | str) -> DataFrame:
    """One typed row per bronze row, duplicates kept (view model), with ``more`` columns behind."""
    m = _measures()
    return bronze.select(*[m[c].alias(c) for c in SNAPSHOT_COLUMNS], *more)


def staging_snapshot(bronze: DataFrame, *more: F.Column | str) -> DataFrame:
    """As ``silver_snapshot`` plus the row's own status and department ids."""
    m = _measures()
    return bronze.select(*[m[c].alias(c) for c in STAGING_SNAPSHOT_COLUMNS], *more)


def view_silver_layer(bronze: DataFrame) -> dict[str, DataFrame]:
    """The eight silver tables of the view model, by table name."""
    return {
        "emp": silver_emp(bronze),
        "position": silver_position(bronze),
        "manager": silver_manager(bronze),
        "department": silver_department(bronze),
        "recruitment": silver_recruitment(bronze),
        "performance": silver_performance(bronze),
        "emp_status": silver_emp_status(bronze),
        "hr_snapshot": silver_snapshot(bronze),
    }


def star_silver_layer(bronze: DataFrame) -> dict[str, DataFrame]:
    """The eight silver tables of the surrogate-key model, by table name."""
    return {
        "emp": staging_emp(bronze),
        "position": staging_position(bronze),
        "manager": silver_manager(bronze),
        "department": silver_department(bronze),
        "recruitment": silver_recruitment(bronze),
        "performance": silver_performance(bronze),
        "emp_status": staging_emp_status(bronze),
        "hr_snapshot": staging_snapshot(bronze),
    }


# --- Reference SQL (DuckDB) stating what each silver table holds ---------------


_EMP_FIELDS = ", ".join(
    [f"{R.int_key('EmpID')} AS emp_id", f"{R.int_key('EmpStatusID')} AS empstatus_id",
     f"{R.person_name('Employee_Name')} AS emp_name", f"{R.norm('Sex')} AS sex", f"{R.date_text('DOB')} AS dob"]
    + [f"{R.norm(raw)} AS {name}" for name, raw in DESCRIPTIVE.items() if name != "sex"])

SILVER_EMP_SQL = f"""
WITH r AS (SELECT {_EMP_FIELDS} FROM hr_data)
SELECT emp_id, empstatus_id, min(emp_name) AS emp_name, sex, dob, marital_desc, citizen_desc,
       hispanic_latino, race_desc, state
FROM r
GROUP BY emp_id, empstatus_id, rtrim(emp_name), sex, dob, marital_desc, citizen_desc, hispanic_latino,
         race_desc, state
"""

STAGING_EMP_SQL = f"""
WITH r AS (SELECT {_EMP_FIELDS} FROM hr_data)
SELECT emp_id, min(emp_name) AS emp_name, sex, dob, marital_desc, citizen_desc, hispanic_latino,
       race_desc, state
FROM r
GROUP BY emp_id, rtrim(emp_name), sex, dob, marital_desc, citizen_desc, hispanic_latino, race_desc, state
"""

SILVER_POSITION_SQL = f"""
WITH r AS (SELECT {R.int_key('PositionID')} AS position_id, {R.norm('Position')} AS position,
                  {R.int_key('DeptID')} AS dept_id FROM hr_data)
SELECT position_id, {R.max_folded('position')} AS position, max(dept_id) AS dept_id
FROM r WHERE position_id IS NOT NULL GROUP BY position_id
"""

STAGING_POSITION_SQL = f"""
WITH r AS (SELECT {R.int_key('PositionID')} AS position_id, {R.norm('Position')} AS position FROM hr_data)
SELECT position_id, {R.max_folded('position')} AS position
FROM r WHERE position_id IS NOT NULL GROUP BY position_id
"""


def _name_lookup_sql(key: str, key_name: str, value: str, value_name: str) -> str:
    return f"""
WITH r AS (SELECT {key} AS {key_name}, {R.norm(value)} AS {value_name} FROM hr_data)
SELECT {key_name}, {R.max_folded(value_name)} AS {value_name}
FROM r WHERE {key_name} IS NOT NULL GROUP BY {key_name}
"""


SILVER_MANAGER_SQL = _name_lookup_sql(R.float_key("ManagerID"), "manager_id", "ManagerName", "manager_name")
SILVER_DEPARTMENT_SQL = _name_lookup_sql(R.int_key("DeptID"), "dept_id", "Department", "dept_name")
SILVER_PERFORMANCE_SQL = _name_lookup_sql(R.int_key("PerfScoreID"), "performance_id", "PerformanceScore",
                                          "performance_score")

SILVER_RECRUITMENT_SQL = f"""
SELECT {R.fill_category('RecruitmentSource')} AS RecruitmentSource,
       max({R.int_measure('FromDiversityJobFairID')}) AS FromDiversityJobFairID
FROM hr_data GROUP BY 1
"""


def _status_sql(fixed_labels: bool) -> str:
    label = R.decode_status("empstatus_id", "label") if fixed_labels else "label"
    return f"""
WITH r AS (SELECT {R.int_key('EmpStatusID')} AS empstatus_id, {R.norm('EmploymentStatus')} AS label,
                  trim(TermReason) AS termreason, {R.strict_int('Termd')} AS termd FROM hr_data),
g AS (SELECT empstatus_id, {R.max_folded('label')} AS label, {R.max_folded('termreason')} AS termreason,
             max(termd) AS termd
      FROM r WHERE empstatus_id IS NOT NULL GROUP BY empstatus_id)
SELECT empstatus_id, {label} AS emp_status, termreason, termd <> 0 AS termd FROM g
"""


SILVER_EMP_STATUS_SQL = _status_sql(True)
STAGING_EMP_STATUS_SQL = _status_sql(False)

_MEASURES_SQL = {
    "salary": R.decimal_measure("Salary", 18, 2),
    "absences": R.int_measure("Absences"),
    "dayslatelast30": R.int_measure("DaysLateLast30"),
    "engagementsurvey": R.decimal_measure("EngagementSurvey", 5, 2),
    "empsatisfaction": R.int_measure("EmpSatisfaction"),
    "empstatus_id": R.int_key("EmpStatusID"),
    "specialprojectscount": R.int_measure("SpecialProjectsCount"),
    "date_hiring": R.date_text("DateofHire"),
    "date_termination": R.date_text("DateofTermination"),
    "LastPerformanceReview_Date": R.date_text("LastPerformanceReview_Date"),
    "RecruitmentSource": R.fill_category("RecruitmentSource"),
    "position_id": R.int_key("PositionID"),
    "manager_id": R.float_key("ManagerID"),
    "dept_id": R.int_key("DeptID"),
    "performance_id": R.int_key("PerfScoreID"),
    "emp_id": R.int_key("EmpID"),
}

SILVER_SNAPSHOT_SQL = ("SELECT " + ", ".join(f"{_MEASURES_SQL[c]} AS {c}" for c in SNAPSHOT_COLUMNS)
                       + " FROM hr_data")
STAGING_SNAPSHOT_SQL = ("SELECT " + ", ".join(f"{_MEASURES_SQL[c]} AS {c}" for c in STAGING_SNAPSHOT_COLUMNS)
                        + " FROM hr_data")
