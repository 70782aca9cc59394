"""Column-cleaning jobs over the raw extract: one output row per bronze row.

Each is a single projection; Spark fuses it into the scan with no shuffle.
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
    norm,
    person_name,
)
from peoplelake.functions import reference_sql as R
from peoplelake.plans.silver import DESCRIPTIVE
from peoplelake.schema import RAW_COLUMNS

INT_KEYS = {"emp_id": "EmpID", "empstatus_id": "EmpStatusID", "dept_id": "DeptID",
            "performance_id": "PerfScoreID", "position_id": "PositionID"}
INT_MEASURES = {"absences": "Absences", "dayslatelast30": "DaysLateLast30",
                "empsatisfaction": "EmpSatisfaction", "specialprojectscount": "SpecialProjectsCount"}
DATES = {"dob": "DOB", "date_hiring": "DateofHire", "date_termination": "DateofTermination",
         "LastPerformanceReview_Date": "LastPerformanceReview_Date"}


def clean_text(raw: DataFrame) -> DataFrame:
    """The six descriptive columns, trimmed of spaces and upper-cased."""
    return raw.select(*[norm(src).alias(name) for name, src in DESCRIPTIVE.items()])


def clean_person_names(raw: DataFrame) -> DataFrame:
    return raw.select("Employee_Name", person_name("Employee_Name").alias("emp_name"))


def fill_recruitment_source(raw: DataFrame) -> DataFrame:
    return raw.select("RecruitmentSource", fill_category("RecruitmentSource").alias("recruitment_source"))


def cast_int_keys(raw: DataFrame) -> DataFrame:
    return raw.select(*[int_key(src).alias(name) for name, src in INT_KEYS.items()])


def cast_float_keys(raw: DataFrame) -> DataFrame:
    return raw.select("ManagerID", float_key("ManagerID").alias("manager_id"))


def cast_decimal_measures(raw: DataFrame) -> DataFrame:
    return raw.select(decimal_measure("Salary", 18, 2).alias("salary"),
                      decimal_measure("EngagementSurvey", 5, 2).alias("engagementsurvey"))


def cast_int_measures(raw: DataFrame) -> DataFrame:
    return raw.select(*[int_measure(src).alias(name) for name, src in INT_MEASURES.items()])


def cast_dates(raw: DataFrame) -> DataFrame:
    return raw.select(*[date_text(src).alias(name) for name, src in DATES.items()])


def decode_codes(raw: DataFrame) -> DataFrame:
    return raw.select("EmpStatusID", "EmploymentStatus",
                      decode_status(int_key("EmpStatusID"), norm("EmploymentStatus")).alias("emp_status"))


def load_audit(raw: DataFrame) -> DataFrame:
    """One row: rows loaded (repeats included) and the number of columns."""
    return raw.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(raw.columns)).cast("int").alias("column_count"))


def approx_distinct_profile(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact NULL counts and HyperLogLog distinct estimates for every column.

    One aggregate over one scan. Each task keeps one compact sketch per
    column (2^lg_config_k registers at most, fewer while a column has few
    values) and only the sketches are shuffled, so neither data volume nor
    skew in any column changes the cost of the merge. At lg_config_k = 14
    the relative standard error is about 0.8%, so a 5% miss would take more
    than six standard errors.
    """
    aggs = []
    for c in raw.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        # The sketch skips empty strings, so it is fed a 64-bit hash of each non-NULL value.
        hashed = F.when(F.col(c).isNotNull(), F.xxhash64(c))
        aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_config_k)).alias(f"d_{c}"))
    one_row = raw.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").cast("long").alias("null_count"),
                     F.col(f"d_{c}").cast("double").alias("approx_distinct")) for c in raw.columns]
    return one_row.select(F.inline(F.array(*rows)))


# --- Reference SQL (DuckDB) ----------------------------------------------------

CLEAN_TEXT_SQL = ("SELECT " + ", ".join(f"{R.norm(src)} AS {name}" for name, src in DESCRIPTIVE.items())
                  + " FROM hr_data")
CLEAN_PERSON_NAMES_SQL = f"SELECT Employee_Name, {R.person_name('Employee_Name')} AS emp_name FROM hr_data"
FILL_CATEGORY_SQL = (f"SELECT RecruitmentSource, {R.fill_category('RecruitmentSource')} AS recruitment_source "
                     "FROM hr_data")
CAST_INT_KEYS_SQL = ("SELECT " + ", ".join(f"{R.int_key(src)} AS {name}" for name, src in INT_KEYS.items())
                     + " FROM hr_data")
CAST_FLOAT_KEYS_SQL = f"SELECT ManagerID, {R.float_key('ManagerID')} AS manager_id FROM hr_data"
CAST_DECIMAL_MEASURES_SQL = (f"SELECT {R.decimal_measure('Salary', 18, 2)} AS salary, "
                             f"{R.decimal_measure('EngagementSurvey', 5, 2)} AS engagementsurvey FROM hr_data")
CAST_INT_MEASURES_SQL = ("SELECT " + ", ".join(f"{R.int_measure(src)} AS {name}" for name, src in INT_MEASURES.items())
                         + " FROM hr_data")
CAST_DATES_SQL = ("SELECT " + ", ".join(f"{R.date_text(src)} AS {name}" for name, src in DATES.items())
                  + " FROM hr_data")
DECODE_CODES_SQL = (f"SELECT EmpStatusID, EmploymentStatus, "
                    f"{R.decode_status(R.int_key('EmpStatusID'), R.norm('EmploymentStatus'))} AS emp_status FROM hr_data")
LOAD_AUDIT_SQL = f"SELECT count(*) AS row_count, CAST({len(RAW_COLUMNS)} AS INTEGER) AS column_count FROM hr_data"
# Exact counts; the job's estimates must fall within 5% of them.
EXACT_DISTINCT_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"CAST(count(DISTINCT \"{c}\") AS DOUBLE) AS approx_distinct FROM hr_data" for c in RAW_COLUMNS)
