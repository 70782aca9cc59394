"""Fixed schemas of the raw extract and the change extracts.

The extract is always read with this schema, never inferred: every one of
its 36 columns is nullable text, bound by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 36 columns of the employee extract, in file order.
RAW_COLUMNS: list[str] = [
    "Employee_Name", "EmpID", "MarriedID", "MaritalStatusID", "GenderID",
    "EmpStatusID", "DeptID", "PerfScoreID", "FromDiversityJobFairID", "Salary",
    "Termd", "PositionID", "Position", "State", "Zip", "DOB", "Sex",
    "MaritalDesc", "CitizenDesc", "HispanicLatino", "RaceDesc", "DateofHire",
    "DateofTermination", "TermReason", "EmploymentStatus", "Department",
    "ManagerName", "ManagerID", "RecruitmentSource", "PerformanceScore",
    "EngagementSurvey", "EmpSatisfaction", "SpecialProjectsCount",
    "LastPerformanceReview_Date", "DaysLateLast30", "Absences",
]

BRONZE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# A change extract row: its extract date, its arrival time, then the raw record.
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("extract_date", T.DateType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
    + list(BRONZE_SCHEMA.fields)
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

DIM_EMP_SCHEMA = T.StructType(
    [
        T.StructField("sk_emp", T.LongType(), True),
        T.StructField("emp_id", T.LongType(), True),
        T.StructField("emp_name", T.StringType(), True),
        T.StructField("sex", T.StringType(), True),
        T.StructField("dob", T.DateType(), True),
        T.StructField("marital_desc", T.StringType(), True),
        T.StructField("citizen_desc", T.StringType(), True),
        T.StructField("hispanic_latino", T.StringType(), True),
        T.StructField("race_desc", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
    ]
)
