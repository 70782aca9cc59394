"""Jobs over the daily change extracts and the prior employee dimension.

* current records: the last full extract with every change applied;
* version history: one row per period of unchanged key attributes;
* stable-key dimension: today's employees merged into the prior dimension,
  keeping each employee's surrogate key across runs.

A change's place in time is its extract date, never its arrival, so late
and repeated deliveries give the same results as timely single ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplelake.functions import decimal_measure, float_key, int_key, person_name
from peoplelake.functions import reference_sql as R
from peoplelake.operators.keys import consecutive_ids
from peoplelake.operators.merge import largest_per_key
from peoplelake.plans.silver import staging_emp
from peoplelake.schema import RAW_COLUMNS

CURRENT_COLUMNS = ["emp_id", "extract_date"] + RAW_COLUMNS
#: An employee's record is the one whose values here, compared in turn, are largest.
PRECEDENCE = ["source", "extract_date", "received_at", *RAW_COLUMNS]


def current_records(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Each employee's current raw record.

    The latest change by extract date, then arrival time, wins; an employee
    with no change keeps the base record. Remaining ties (identical
    deliveries, repeated base rows) go to the largest raw values in column
    order, so the result does not depend on delivery order or duplicates.
    """
    return largest_per_key(candidates(base, changes), ["emp_id"], PRECEDENCE).select(*CURRENT_COLUMNS)


def candidates(base: DataFrame | None, changes: DataFrame | None) -> DataFrame:
    """Every record with an employee id, with the columns by which one record takes precedence over another.

    ``source`` is 0 for records of the full extract, which have no date, and 1 for changes.
    """
    rows = []
    if base is not None:
        rows.append(base.select(int_key("EmpID").alias("emp_id"), F.lit(0).alias("source"),
                                F.lit(None).cast("date").alias("extract_date"),
                                F.lit(None).cast("timestamp").alias("received_at"), *RAW_COLUMNS))
    if changes is not None:
        rows.append(changes.select(int_key("EmpID").alias("emp_id"), F.lit(1).alias("source"),
                                   "extract_date", "received_at", *RAW_COLUMNS))
    return reduce(DataFrame.unionByName, rows).filter(F.col("emp_id").isNotNull())


def latest_records(extract: DataFrame) -> DataFrame:
    """One raw record per employee of a full extract, with its ``emp_id``."""
    return largest_per_key(candidates(extract, None), ["emp_id"], PRECEDENCE).select("emp_id", *RAW_COLUMNS)


TRACKED = ["emp_name", "empstatus_id", "dept_id", "position_id", "manager_id", "salary"]


def employee_history(changes: DataFrame) -> DataFrame:
    """Versions of each employee's key attributes over the extract calendar.

    Per employee and extract date the latest delivery (then largest raw
    values) counts; consecutive dates with equal tracked values (NULL equal
    to NULL) form one version, valid until the next version starts.
    """
    keyed = changes.withColumn("emp_id", int_key("EmpID")).filter(F.col("emp_id").isNotNull())
    per_day = largest_per_key(keyed.select("emp_id", "extract_date", "received_at", *RAW_COLUMNS),
                              ["emp_id", "extract_date"], ["received_at", *RAW_COLUMNS])
    tracked = per_day.select(
        "emp_id", "extract_date",
        person_name("Employee_Name").alias("emp_name"), int_key("EmpStatusID").alias("empstatus_id"),
        int_key("DeptID").alias("dept_id"), int_key("PositionID").alias("position_id"),
        float_key("ManagerID").alias("manager_id"), decimal_measure("Salary", 18, 2).alias("salary"))
    # One employee's dates are few (one per extract day), so a window per employee stays small.
    by_date = Window.partitionBy("emp_id").orderBy("extract_date")
    same = None
    for c in TRACKED:
        eq = F.col(c).eqNullSafe(F.lag(c).over(by_date))
        same = eq if same is None else same & eq
    starts = tracked.withColumn("__first", F.row_number().over(by_date) == 1).withColumn("__same", same)
    versions = starts.filter(F.col("__first") | ~F.col("__same"))
    return versions.select(
        "emp_id", F.col("extract_date").alias("valid_from"),
        F.lead("extract_date").over(by_date).alias("valid_to"), *TRACKED)


DIM_COLUMNS = ["sk_emp", "emp_id", "emp_name", "sex", "dob", "marital_desc", "citizen_desc", "hispanic_latino",
               "race_desc", "state", "is_current"]
_ATTRS = ["emp_name", "sex", "dob", "marital_desc", "citizen_desc", "hispanic_latino", "race_desc", "state"]


def merge_dim_emp(prior: DataFrame, raw: DataFrame) -> DataFrame:
    """Merge today's employees into the prior employee dimension.

    A prior row that is an employee's (smallest-key) row keeps its key, takes
    today's attributes and becomes current; other prior rows stay as they
    were and are not current; new employees get keys after the prior
    maximum, consecutive in ascending employee id.
    """
    members = staging_emp(raw).filter(F.col("emp_id").isNotNull())
    today = largest_per_key(members, ["emp_id"], _ATTRS).withColumn("emp_id", F.col("emp_id").cast("long"))
    owner = prior.filter(F.col("emp_id").isNotNull()).groupBy("emp_id").agg(F.min("sk_emp").alias("sk_emp"))
    t = today.alias("t")
    matched = (owner.join(t, "emp_id")
               .select("sk_emp", "emp_id", *[F.col(f"t.{a}") for a in _ATTRS], F.lit(True).alias("is_current")))
    untouched = (prior.join(matched.select("sk_emp"), "sk_emp", "left_anti")
                 .select("sk_emp", "emp_id", *_ATTRS, F.lit(False).alias("is_current")))
    new = today.join(owner.select("emp_id"), "emp_id", "left_anti")
    start = prior.agg(F.coalesce(F.max("sk_emp"), F.lit(0)).alias("m")).first()["m"] + 1
    added = consecutive_ids(new, "sk_emp", order_by=[F.col("emp_id")], start=int(start))
    added = added.select("sk_emp", "emp_id", *_ATTRS, F.lit(True).alias("is_current"))
    return matched.unionByName(untouched).unionByName(added).select(*DIM_COLUMNS)


# --- Reference SQL (DuckDB) ----------------------------------------------------

def _raw_order(prefix: str = "") -> str:
    return ", ".join(f'{prefix}"{c}" DESC NULLS LAST' for c in RAW_COLUMNS)


MERGE_DELTA_UPSERT_SQL = (
    f"WITH r AS (SELECT {R.int_key('EmpID')} AS emp_id, 0 AS source, CAST(NULL AS DATE) AS extract_date, "
    f"CAST(NULL AS TIMESTAMPTZ) AS received_at, * FROM hr_data UNION ALL BY NAME "
    f"SELECT {R.int_key('EmpID')} AS emp_id, 1 AS source, * FROM hr_delta), "
    f"ranked AS (SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY source DESC, "
    f"extract_date DESC NULLS LAST, received_at DESC NULLS LAST, {_raw_order()}) AS rn FROM r "
    f"WHERE emp_id IS NOT NULL) "
    "SELECT " + ", ".join(['emp_id', 'extract_date'] + [f'"{c}"' for c in RAW_COLUMNS]) + " FROM ranked WHERE rn = 1")

EMPLOYEE_HISTORY_SQL = (
    f"WITH k AS (SELECT {R.int_key('EmpID')} AS emp_id, * FROM hr_delta), "
    f"d AS (SELECT *, row_number() OVER (PARTITION BY emp_id, extract_date ORDER BY received_at DESC NULLS LAST, "
    f"{_raw_order()}) AS rn FROM k WHERE emp_id IS NOT NULL), "
    f"t AS (SELECT emp_id, extract_date, {R.person_name('Employee_Name')} AS emp_name, "
    f"{R.int_key('EmpStatusID')} AS empstatus_id, {R.int_key('DeptID')} AS dept_id, "
    f"{R.int_key('PositionID')} AS position_id, {R.float_key('ManagerID')} AS manager_id, "
    f"{R.decimal_measure('Salary', 18, 2)} AS salary FROM d WHERE rn = 1), "
    "c AS (SELECT *, (lag(extract_date) OVER w IS NULL) OR NOT ("
    + " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in TRACKED)
    + ") AS starts FROM t WINDOW w AS (PARTITION BY emp_id ORDER BY extract_date)), "
    "v AS (SELECT * FROM c WHERE starts) "
    "SELECT emp_id, extract_date AS valid_from, lead(extract_date) OVER (PARTITION BY emp_id ORDER BY extract_date) "
    "AS valid_to, " + ", ".join(TRACKED) + " FROM v")


def _merge_dim_sql() -> str:
    from peoplelake.plans.silver import STAGING_EMP_SQL
    attrs = ", ".join(_ATTRS)
    order = ", ".join(f"{a} DESC NULLS LAST" for a in _ATTRS)
    return (
        f"WITH m AS ({STAGING_EMP_SQL}), "
        f"today AS (SELECT CAST(emp_id AS BIGINT) AS emp_id, {attrs} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY emp_id ORDER BY {order}) AS rn FROM m WHERE emp_id IS NOT NULL) WHERE rn = 1), "
        "owner AS (SELECT emp_id, min(sk_emp) AS sk_emp FROM dim_emp_prior WHERE emp_id IS NOT NULL GROUP BY emp_id), "
        f"matched AS (SELECT o.sk_emp, o.emp_id, {', '.join('t.' + a for a in _ATTRS)}, true AS is_current "
        "FROM owner o JOIN today t ON o.emp_id = t.emp_id), "
        f"untouched AS (SELECT sk_emp, emp_id, {attrs}, false AS is_current FROM dim_emp_prior "
        "WHERE sk_emp NOT IN (SELECT sk_emp FROM matched)), "
        f"added AS (SELECT (SELECT coalesce(max(sk_emp), 0) FROM dim_emp_prior) + row_number() OVER (ORDER BY emp_id) "
        f"AS sk_emp, emp_id, {attrs}, true AS is_current FROM today WHERE emp_id NOT IN (SELECT emp_id FROM owner)) "
        "SELECT * FROM matched UNION ALL SELECT * FROM untouched UNION ALL SELECT * FROM added")


MERGE_DIM_EMP_STABLE_KEYS_SQL = _merge_dim_sql()


def attribute_changes(history: DataFrame, column: str, missing: int | None = None) -> DataFrame:
    """Changes of one tracked attribute of an employee: (emp_id, changed_on, old value, new value).

    Each version is compared with the last one whose value is known. NULL, and ``missing`` where it
    stands for unreadable text, is no value and so no change.
    """
    value = F.col(column) if missing is None else F.when(F.col(column) != missing, F.col(column))
    before = Window.partitionBy("emp_id").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    known = history.select("emp_id", "valid_from", value.alias(column))
    previous = known.withColumn("__old", F.last(column, ignorenulls=True).over(before))
    return previous.filter(F.col(column) != F.col("__old")).select(
        "emp_id", F.col("valid_from").alias("changed_on"), F.col("__old").alias(f"old_{column}"), F.col(column).alias(f"new_{column}"))


def department_transfers(changes: DataFrame) -> DataFrame:
    """Employees moved between departments, with the date of each move."""
    return attribute_changes(employee_history(changes), "dept_id")


def salary_changes(changes: DataFrame) -> DataFrame:
    """Salary changes between consecutive versions, with the date of each change."""
    return attribute_changes(employee_history(changes), "salary", missing=0)


def manager_changes(changes: DataFrame) -> DataFrame:
    """Changes of reporting line: the old and new manager id and the date of each change."""
    return attribute_changes(employee_history(changes), "manager_id")


def _changes_sql(column: str, value: str) -> str:
    return (f"WITH h AS ({EMPLOYEE_HISTORY_SQL}), k AS (SELECT emp_id, valid_from, {value} AS v FROM h), p AS (SELECT *, "
            "last_value(v IGNORE NULLS) OVER (PARTITION BY emp_id ORDER BY valid_from "
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old FROM k) "
            f"SELECT emp_id, valid_from AS changed_on, old AS old_{column}, v AS new_{column} FROM p WHERE v <> old")


DEPARTMENT_TRANSFERS_SQL = _changes_sql("dept_id", "dept_id")
SALARY_CHANGES_SQL = _changes_sql("salary", "nullif(salary, 0)")
MANAGER_CHANGES_SQL = _changes_sql("manager_id", "manager_id")


def with_full_extract(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """``changes`` preceded by the rows of the full extract, dated one day before the first change."""
    first = changes.agg(F.min("extract_date")).first()[0]
    day = F.date_sub(F.lit(first), 1)
    return extract.withColumns({"extract_date": day, "received_at": day.cast("timestamp")}).unionByName(changes)


def active_headcount_changes(changes: DataFrame) -> DataFrame:
    """Active headcount per department as a change series over the extract calendar.

    One row per department and extract date on which the number of active
    employees (status codes 1-3) in it changes, with the new number; it holds
    until the department's next row. An employee counts on date d when their
    version valid on d (valid_from <= d < valid_to) says so. Each version adds
    +1 on its first day and -1 when the next version starts; the deltas are
    summed per (department, date) in a map-side combined aggregate and a
    running sum per department gives the headcount. Work grows with the
    number of versions, never with employees times dates.
    """
    history = employee_history(changes).filter(F.col("empstatus_id").isin(1, 2, 3))
    plus = history.select("dept_id", F.col("valid_from").alias("d"), F.lit(1).alias("delta"))
    minus = history.filter(F.col("valid_to").isNotNull()).select(
        "dept_id", F.col("valid_to").alias("d"), F.lit(-1).alias("delta"))
    deltas = (plus.unionByName(minus).groupBy("dept_id", "d").agg(F.sum("delta").alias("delta"))
              .filter(F.col("delta") != 0))
    # One department's rows are at most the extract calendar, so the window per department stays small.
    running = Window.partitionBy("dept_id").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    return deltas.select(F.col("d").alias("extract_date"), "dept_id",
                         F.sum("delta").over(running).cast("long").alias("active_employees"))


_FULL_SQL = ("(SELECT (SELECT min(extract_date) FROM hr_delta) - 1 AS extract_date, "
             "CAST((SELECT min(extract_date) FROM hr_delta) - 1 AS TIMESTAMP) AS received_at, * FROM hr_data "
             "UNION ALL SELECT * FROM hr_delta)")
ACTIVE_HEADCOUNT_CHANGES_SQL = (
    f"WITH h AS ({EMPLOYEE_HISTORY_SQL.replace('FROM hr_delta', 'FROM ' + _FULL_SQL)}), a AS (SELECT * FROM h WHERE empstatus_id IN (1, 2, 3)), "
    "ev AS (SELECT dept_id, valid_from AS d, 1 AS delta FROM a UNION ALL "
    "SELECT dept_id, valid_to AS d, -1 AS delta FROM a WHERE valid_to IS NOT NULL), "
    "g AS (SELECT dept_id, d FROM ev GROUP BY dept_id, d HAVING sum(delta) <> 0) "
    "SELECT g.d AS extract_date, g.dept_id, "
    "(SELECT count(*) FROM a WHERE a.dept_id IS NOT DISTINCT FROM g.dept_id AND a.valid_from <= g.d "
    "AND (a.valid_to IS NULL OR g.d < a.valid_to)) AS active_employees FROM g")
