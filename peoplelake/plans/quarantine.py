"""Records of an extract that must not reach silver and gold, each with the first reason that applies.

A record is judged by the values it would give the silver tables alone, so what is accepted
can always be built into all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelake.functions import blank, fill_category, float_key, int_key, norm, person_name
from peoplelake.operators.merge import largest_per_key
from peoplelake.plans.checks import WIDTHS
from peoplelake.plans.silver import DESCRIPTIVE
from peoplelake.schema import RAW_COLUMNS

FIELD_COUNT, NO_ID, INVALID, REPEATED = REASONS = ["field_count", "no_employee_id", "invalid_value", "repeated_employee"]
REASON = "reason"


def _breaks_a_rule() -> Column:
    """Whether a text is wider than its silver column, or the termination flag is neither blank nor an integer.

    Lookup tables take no row without a key, so its texts can't do any harm there.
    """
    status = int_key("EmpStatusID")
    texts: dict[str, tuple[Column | None, dict[str, Column]]] = {
        "emp": (None, {"emp_name": person_name("Employee_Name"), **{name: norm(raw) for name, raw in DESCRIPTIVE.items()}}),
        "position": (int_key("PositionID"), {"position": norm("Position")}),
        "manager": (float_key("ManagerID"), {"manager_name": norm("ManagerName")}),
        "department": (int_key("DeptID"), {"dept_name": norm("Department")}),
        "recruitment": (None, {"RecruitmentSource": fill_category("RecruitmentSource")}),
        "performance": (int_key("PerfScoreID"), {"performance_score": norm("PerformanceScore")}),
        "emp_status": (status, {"emp_status": norm("EmploymentStatus"), "termreason": F.trim("TermReason")}),
    }
    faults = [status.isNotNull() & ~blank("Termd") & int_key("Termd").isNull()]
    for table, (key, values) in texts.items():
        for name, value in values.items():
            wide = F.length(F.rtrim(value)) > WIDTHS[table][name]
            faults.append(wide if key is None else key.isNotNull() & wide)
    return reduce(Column.__or__, [F.coalesce(f, F.lit(False)) for f in faults])


def judge_records(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted records, one for each employee, and all others with their ``reason``.

    Of several valid records of an employee, the one with the largest raw values is accepted; of equal ones, one.
    Only employees with several records are compared.
    """
    reason = F.when(int_key("EmpID").isNull(), NO_ID).when(_breaks_a_rule(), INVALID)
    judged = bronze.select(*RAW_COLUMNS, int_key("EmpID").alias("_id"), reason.alias(REASON))
    valid = judged.where(F.col(REASON).isNull()).drop(REASON)
    accepted = largest_per_key(valid, ["_id"], RAW_COLUMNS)
    several = valid.groupBy("_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_id")
    compared, kept = (rows.join(several, "_id", "left_semi").select(valid.columns) for rows in (valid, accepted))
    surplus = compared.exceptAll(kept)
    rejected = judged.where(F.col(REASON).isNotNull()).select(REASON, *RAW_COLUMNS)
    return accepted.select(*RAW_COLUMNS), rejected.unionByName(surplus.select(F.lit(REPEATED).alias(REASON), *RAW_COLUMNS))
