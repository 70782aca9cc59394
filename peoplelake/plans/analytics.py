"""Workforce analytics over the extract and the change extracts.

Distinct counts are written as a distinct on (group, employee, state)
followed by a plain count, so both steps aggregate partially on the map
side and a department holding most of the rows is never gathered in one
task. Quantiles use mergeable sketches for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelake.functions import date_text, fill_category, float_key, int_key, numeric_text
from peoplelake.functions import reference_sql as R
from peoplelake.functions.codes import ACTIVE_CODES, TERMINATED_CODES
from peoplelake.operators.joins import left_lookup

ACTIVE, TERMINATED = "active", "terminated"


def employment_state(code_col) -> F.Column:
    """'active' for codes 1-3, 'terminated' for 4-5, NULL otherwise."""
    return (F.when(code_col.isin(*ACTIVE_CODES), F.lit(ACTIVE))
            .when(code_col.isin(*TERMINATED_CODES), F.lit(TERMINATED)))


def headcount_by_department(raw: DataFrame, department: DataFrame) -> DataFrame:
    """Distinct active and terminated employees per department id (NULL is a group)."""
    rows = (raw.select(int_key("DeptID").alias("dept_id"), int_key("EmpID").alias("emp_id"),
                       employment_state(int_key("EmpStatusID")).alias("state"))
            .filter(F.col("emp_id").isNotNull()).distinct())
    counts = rows.groupBy("dept_id").agg(
        F.count_if(F.col("state") == ACTIVE).alias("active_employees"),
        F.count_if(F.col("state") == TERMINATED).alias("terminated_employees"))
    named = left_lookup(counts.withColumn("_dept", F.col("dept_id")), "_dept", department, "dept_id",
                        {"dept_name": "dept_name"})
    return named.select("dept_id", "dept_name", "active_employees", "terminated_employees")


def turnover_by_recruitment_source(raw: DataFrame) -> DataFrame:
    """Hires, leavers and their ratio per cleaned recruitment source."""
    rows = (raw.select(fill_category("RecruitmentSource").alias("RecruitmentSource"),
                       int_key("EmpID").alias("emp_id"),
                       (employment_state(int_key("EmpStatusID")) == TERMINATED).alias("left"))
            .filter(F.col("emp_id").isNotNull()))
    per_emp = rows.groupBy("RecruitmentSource", "emp_id").agg(
        F.max(F.coalesce(F.col("left"), F.lit(False))).alias("left"))
    return (per_emp.groupBy("RecruitmentSource")
            .agg(F.count(F.lit(1)).alias("hires"), F.count_if("left").alias("leavers"))
            .withColumn("turnover_rate", F.col("leavers").cast("double") / F.col("hires")))


def salary_by_position(snapshot: DataFrame) -> DataFrame:
    """Row count, min, max and mean of positive salaries per position id."""
    return (snapshot.filter(F.col("salary") > 0).groupBy("position_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("salary").alias("min_salary"),
                 F.max("salary").alias("max_salary"), F.avg("salary").cast("double").alias("avg_salary")))


def engagement_by_department(raw: DataFrame) -> DataFrame:
    """Mean engagement (0-5) and satisfaction (1-5) per department, valid answers only."""
    engagement = numeric_text("EngagementSurvey")
    satisfaction = int_key("EmpSatisfaction")
    rows = raw.select(int_key("DeptID").alias("dept_id"),
                      F.when(engagement.between(0, 5), engagement).alias("engagement"),
                      F.when(satisfaction.between(1, 5), satisfaction).alias("satisfaction"))
    return rows.groupBy("dept_id").agg(
        F.count("engagement").alias("respondents"),
        F.avg("engagement").cast("double").alias("avg_engagement"),
        F.avg("satisfaction").cast("double").alias("avg_satisfaction"))


def report_edges(raw: DataFrame) -> DataFrame:
    """Distinct (emp_id, manager_id) reporting edges, both ids present and different."""
    return (raw.select(int_key("EmpID").alias("emp_id"), float_key("ManagerID").alias("manager_id"))
            .filter(F.col("emp_id").isNotNull() & F.col("manager_id").isNotNull()
                    & (F.col("emp_id") != F.col("manager_id")))
            .distinct())


def manager_span_of_control(raw: DataFrame, manager: DataFrame) -> DataFrame:
    """Distinct direct reports per manager id, self-reports excluded."""
    spans = report_edges(raw).groupBy("manager_id").agg(F.count(F.lit(1)).alias("direct_reports"))
    named = left_lookup(spans.withColumn("_mgr", F.col("manager_id")), "_mgr", manager, "manager_id",
                        {"manager_name": "manager_name"})
    return named.select("manager_id", "manager_name", "direct_reports")


def salary_quantiles_by_department(snapshot: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate salary quartiles per department id (positive salaries).

    ``percentile_approx`` keeps a mergeable summary per task, so the rank
    error is at most 1/accuracy of the group's rows whatever its size.
    """
    salary = F.col("salary").cast("double")
    q = F.percentile_approx(salary, [0.25, 0.5, 0.75], accuracy)
    return (snapshot.filter(F.col("salary") > 0).groupBy("dept_id")
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("dept_id", "rows", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def terminations_by_month(changes: DataFrame) -> DataFrame:
    """Employees whose first terminated change extract falls in each month."""
    terminated = (changes.select(int_key("EmpID").alias("emp_id"), "extract_date",
                                 int_key("EmpStatusID").alias("code"))
                  .filter(F.col("emp_id").isNotNull() & F.col("code").isin(*TERMINATED_CODES)))
    first = terminated.groupBy("emp_id").agg(F.min("extract_date").alias("first_date"))
    return (first.groupBy(F.trunc("first_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("terminations")))


DAYS_PER_YEAR = 365.25


def extract_as_of(raw: DataFrame):
    """The latest hire or termination date the extract records, as a date.

    Tenure is measured at this date rather than at today's, so a report over
    an old extract gives the same numbers whenever it runs. One scalar
    aggregate, combined on the map side.
    """
    return raw.agg(F.max(F.greatest(date_text("DateofHire"), date_text("DateofTermination")))).first()[0]


def tenure_by_department(raw: DataFrame, as_of=None) -> DataFrame:
    """Active employees per department with their average and median tenure in years.

    An employee counts once per department (their earliest valid hire date
    there); tenure is the number of days from hire to ``as_of`` (by default
    the extract's own date, see :func:`extract_as_of`) over 365.25. The
    median is exact: Spark's percentile keeps one count per distinct day
    value, which is bounded by the calendar, so even a department holding
    most employees aggregates partially on the map side.
    """
    if as_of is None:
        as_of = extract_as_of(raw)
    hired = (raw.select(int_key("DeptID").alias("dept_id"), int_key("EmpID").alias("emp_id"),
                        int_key("EmpStatusID").alias("code"), date_text("DateofHire").alias("hire"))
             .filter(F.col("emp_id").isNotNull() & F.col("code").isin(*ACTIVE_CODES) & F.col("hire").isNotNull()
                     & (F.col("hire") <= F.lit(as_of))))
    first_hire = hired.groupBy("dept_id", "emp_id").agg(F.min("hire").alias("hire"))
    days = F.datediff(F.lit(as_of), F.col("hire"))
    return (first_hire.groupBy("dept_id")
            .agg(F.count(F.lit(1)).alias("active_employees"),
                 (F.avg(days) / DAYS_PER_YEAR).alias("avg_tenure_years"),
                 (F.median(days) / DAYS_PER_YEAR).alias("median_tenure_years")))


# --- Reference SQL (DuckDB) ----------------------------------------------------

def _reference() -> dict[str, str]:
    from peoplelake.plans import silver as S
    code = R.int_key("EmpStatusID")
    out = {}
    out["headcount_by_department"] = (
        f"WITH d AS ({S.SILVER_DEPARTMENT_SQL}), r AS (SELECT {R.int_key('DeptID')} AS dept_id, "
        f"{R.int_key('EmpID')} AS emp_id, {code} AS code FROM hr_data) "
        "SELECT r.dept_id, d.dept_name, count(DISTINCT r.emp_id) FILTER (WHERE code IN (1, 2, 3)) AS active_employees, "
        "count(DISTINCT r.emp_id) FILTER (WHERE code IN (4, 5)) AS terminated_employees "
        "FROM r LEFT JOIN d ON r.dept_id = d.dept_id WHERE r.emp_id IS NOT NULL GROUP BY r.dept_id, d.dept_name")
    out["turnover_by_recruitment_source"] = (
        f"WITH r AS (SELECT {R.fill_category('RecruitmentSource')} AS src, {R.int_key('EmpID')} AS emp_id, "
        f"{code} AS code FROM hr_data) "
        "SELECT src AS RecruitmentSource, count(DISTINCT emp_id) AS hires, "
        "count(DISTINCT emp_id) FILTER (WHERE code IN (4, 5)) AS leavers, "
        "CAST(count(DISTINCT emp_id) FILTER (WHERE code IN (4, 5)) AS DOUBLE) / count(DISTINCT emp_id) AS turnover_rate "
        "FROM r WHERE emp_id IS NOT NULL GROUP BY src")
    out["salary_by_position"] = (
        f"WITH s AS ({S.SILVER_SNAPSHOT_SQL}) SELECT position_id, count(*) AS rows, min(salary) AS min_salary, "
        "max(salary) AS max_salary, CAST(avg(salary) AS DOUBLE) AS avg_salary FROM s WHERE salary > 0 "
        "GROUP BY position_id")
    eng = R.numeric_text("EngagementSurvey")
    sat = R.int_key("EmpSatisfaction")
    out["engagement_by_department"] = (
        f"WITH r AS (SELECT {R.int_key('DeptID')} AS dept_id, CASE WHEN {eng} BETWEEN 0 AND 5 THEN {eng} END AS e, "
        f"CASE WHEN {sat} BETWEEN 1 AND 5 THEN {sat} END AS s FROM hr_data) "
        "SELECT dept_id, count(e) AS respondents, CAST(avg(e) AS DOUBLE) AS avg_engagement, "
        "CAST(avg(s) AS DOUBLE) AS avg_satisfaction FROM r GROUP BY dept_id")
    out["manager_span_of_control"] = (
        f"WITH m AS ({S.SILVER_MANAGER_SQL}), r AS (SELECT {R.int_key('EmpID')} AS emp_id, "
        f"{R.float_key('ManagerID')} AS manager_id FROM hr_data) "
        "SELECT r.manager_id, m.manager_name, count(DISTINCT r.emp_id) AS direct_reports FROM r "
        "LEFT JOIN m ON r.manager_id = m.manager_id "
        "WHERE r.emp_id IS NOT NULL AND r.manager_id IS NOT NULL AND r.emp_id <> r.manager_id "
        "GROUP BY r.manager_id, m.manager_name")
    out["terminations_by_month"] = (
        f"WITH f AS (SELECT {R.int_key('EmpID')} AS emp_id, min(extract_date) AS d FROM hr_delta "
        f"WHERE {R.int_key('EmpID')} IS NOT NULL AND {code} IN (4, 5) GROUP BY 1) "
        "SELECT CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS terminations FROM f GROUP BY 1")
    hire, term = R.date_text("DateofHire"), R.date_text("DateofTermination")
    out["tenure_by_department"] = (
        f"WITH r AS (SELECT {R.int_key('DeptID')} AS dept_id, {R.int_key('EmpID')} AS emp_id, {code} AS code, "
        f"{hire} AS hire FROM hr_data), "
        f"a AS (SELECT max(d) AS as_of FROM (SELECT {hire} AS d FROM hr_data UNION ALL SELECT {term} FROM hr_data)), "
        "e AS (SELECT dept_id, emp_id, min(hire) AS hire FROM r, a WHERE emp_id IS NOT NULL AND code IN (1, 2, 3) "
        "AND hire IS NOT NULL AND hire <= as_of GROUP BY dept_id, emp_id) "
        "SELECT dept_id, count(*) AS active_employees, "
        f"avg(date_diff('day', hire, as_of)) / {DAYS_PER_YEAR} AS avg_tenure_years, "
        f"quantile_cont(date_diff('day', hire, as_of), 0.5) / {DAYS_PER_YEAR} AS median_tenure_years "
        "FROM e, a GROUP BY dept_id")
    return out


_REFERENCE = _reference()
HEADCOUNT_BY_DEPARTMENT_SQL = _REFERENCE["headcount_by_department"]
TURNOVER_BY_RECRUITMENT_SOURCE_SQL = _REFERENCE["turnover_by_recruitment_source"]
SALARY_BY_POSITION_SQL = _REFERENCE["salary_by_position"]
ENGAGEMENT_BY_DEPARTMENT_SQL = _REFERENCE["engagement_by_department"]
MANAGER_SPAN_OF_CONTROL_SQL = _REFERENCE["manager_span_of_control"]
TERMINATIONS_BY_MONTH_SQL = _REFERENCE["terminations_by_month"]
TENURE_BY_DEPARTMENT_SQL = _REFERENCE["tenure_by_department"]
