"""Profiling of the raw extract: fifteen data-quality checks.

Twelve checks are row conditions and are counted in a single aggregate over
one scan. The other three need keys compared across rows (repeated ids,
repeated names, manager ids with no employee); each is reduced to one row
per distinct key with map-side partial aggregation before it is shuffled,
so a hot key such as the chief executive's manager id costs one row per
task. The same partial results can be merged across micro-batches, which is
how the streaming profile keeps the report current.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelake.functions import blank, date_text, float_key, fold, int_key, numeric_text
from peoplelake.functions import reference_sql as R
from peoplelake.operators.report import rows_from_columns, sorted_list

DUPLICATE_IDS = "Duplicate Employee IDs"
MISSING_NAME = "Missing Employee Name"
MISSING_DEPARTMENT = "Missing Department"
MISSING_POSITION = "Missing Position"
MISSING_MANAGER = "Missing ManagerID"
INVALID_SALARY = "Invalid Salary (<=0)"
INVALID_ENGAGEMENT = "Invalid Engagement Survey"
INVALID_SATISFACTION = "Invalid Employee Satisfaction"
NEGATIVE_ABSENCES = "Negative Absences"
NEGATIVE_DAYS_LATE = "Negative Days Late"
DUPLICATE_NAMES = "Duplicate Employee Names"
ORPHAN_MANAGERS = "Orphan Manager IDs"
INVALID_HIRE_DATE = "Invalid Hire Date"
INVALID_TERMINATION_DATE = "Invalid Termination Date"
MISSING_PERFORMANCE = "Missing Performance Score"

# The fifteen checks in report order.
CHECK_ORDER = [DUPLICATE_IDS, MISSING_NAME, MISSING_DEPARTMENT, MISSING_POSITION, MISSING_MANAGER,
               INVALID_SALARY, INVALID_ENGAGEMENT, INVALID_SATISFACTION, NEGATIVE_ABSENCES,
               NEGATIVE_DAYS_LATE, DUPLICATE_NAMES, ORPHAN_MANAGERS, INVALID_HIRE_DATE,
               INVALID_TERMINATION_DATE, MISSING_PERFORMANCE]


def row_conditions() -> dict[str, Column]:
    """The twelve checks that look at one row at a time."""
    engagement = numeric_text("EngagementSurvey")
    satisfaction = int_key("EmpSatisfaction")
    return {
        MISSING_NAME: blank("Employee_Name"),
        MISSING_DEPARTMENT: blank("Department"),
        MISSING_POSITION: blank("Position"),
        MISSING_MANAGER: blank("ManagerID"),
        INVALID_SALARY: numeric_text("Salary") <= 0,
        INVALID_ENGAGEMENT: ~engagement.between(0, 5),
        INVALID_SATISFACTION: ~satisfaction.between(1, 5),
        NEGATIVE_ABSENCES: int_key("Absences") < 0,
        NEGATIVE_DAYS_LATE: int_key("DaysLateLast30") < 0,
        INVALID_HIRE_DATE: date_text("DateofHire").isNull(),
        INVALID_TERMINATION_DATE: ~blank("DateofTermination") & date_text("DateofTermination").isNull(),
        MISSING_PERFORMANCE: blank("PerformanceScore"),
    }


def _counted(raw: DataFrame, names: list[str]) -> DataFrame:
    """One row with the counts of the named row-condition checks."""
    cond = row_conditions()
    return raw.agg(*[F.count_if(F.coalesce(cond[n], F.lit(False))).alias(n) for n in names])


# --- partial results ----------------------------------------------------------

def _id_groups(raw: DataFrame) -> DataFrame:
    """One row per employee-id group (trimmed, case ignored): its spelling and rows."""
    trimmed = F.trim("EmpID")
    return (raw.groupBy(F.lower(trimmed).alias("k"))
            .agg(F.min(trimmed).alias("spelling"), F.count(F.lit(1)).alias("n")))


def _name_groups(raw: DataFrame) -> DataFrame:
    """One row per name group (case and trailing spaces ignored): smallest spelling and rows."""
    return (raw.groupBy(fold("Employee_Name").alias("k"))
            .agg(F.min("Employee_Name").alias("spelling"), F.count(F.lit(1)).alias("n")))


def _manager_groups(raw: DataFrame) -> DataFrame:
    """One row per trimmed, non-blank manager id text: its manager key and rows."""
    return (raw.filter(~blank("ManagerID"))
            .groupBy(F.trim("ManagerID").alias("text"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select("text", float_key("text").alias("key"), "n"))


def _emp_keys(raw: DataFrame) -> DataFrame:
    return raw.select(int_key("EmpID").alias("key")).filter(F.col("key").isNotNull()).distinct()


ROW_CHECKS = [MISSING_NAME, MISSING_DEPARTMENT, MISSING_POSITION, MISSING_MANAGER, INVALID_SALARY,
              INVALID_ENGAGEMENT, INVALID_SATISFACTION, NEGATIVE_ABSENCES, NEGATIVE_DAYS_LATE,
              INVALID_HIRE_DATE, INVALID_TERMINATION_DATE, MISSING_PERFORMANCE]
_CHECK_COLUMNS = {label: f"c{i}" for i, label in enumerate(ROW_CHECKS)}


def profile_partials(raw: DataFrame) -> DataFrame:
    """Everything the report needs, as one small table of (kind, group) rows.

    Kinds: ``ids`` and ``names`` (one row per id or name group with its
    spelling and row count), ``managers`` (one row per manager id text) and
    ``counts`` (one row with the twelve row-condition counts). Each kind is
    its own aggregate over the columns it needs - column pruning makes each
    scan narrow - combined on the map side before any shuffle. Partials of
    several slices of a table merge with ``merge_partials``.
    """
    no_flags = [F.lit(None).cast("long").alias(col) for col in _CHECK_COLUMNS.values()]

    def tagged(kind: str, groups: DataFrame, key: str = "k") -> DataFrame:
        return groups.select(F.lit(kind).alias("kind"), F.col(key).alias("k"), "spelling",
                             F.col("n").cast("long").alias("n"), *no_flags)

    managers = (raw.filter(~blank("ManagerID")).groupBy(F.trim("ManagerID").alias("k"))
                .agg(F.count(F.lit(1)).alias("n")).withColumn("spelling", F.col("k")))
    counts = _counted(raw, ROW_CHECKS).select(
        F.lit("counts").alias("kind"), F.lit(None).cast("string").alias("k"),
        F.lit(None).cast("string").alias("spelling"), F.lit(None).cast("long").alias("n"),
        *[F.col(f"`{label}`").cast("long").alias(col) for label, col in _CHECK_COLUMNS.items()])
    return reduce(DataFrame.unionByName, [tagged("ids", _id_groups(raw)), tagged("names", _name_groups(raw)),
                                          tagged("managers", managers), counts])


def merge_partials(parts: list[DataFrame]) -> DataFrame:
    """Combine partial results of several slices of the same table."""
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("kind", "k").agg(
        F.min("spelling").alias("spelling"), F.sum("n").alias("n"),
        *[F.sum(col).alias(col) for col in _CHECK_COLUMNS.values()])


# --- the three cross-row checks -------------------------------------------------

def _repeated(groups: DataFrame) -> DataFrame:
    """Count the groups with more than one row and list their non-NULL spellings."""
    repeated = groups.filter(F.col("n") > 1)
    listed = repeated.withColumn("listed", F.when(F.col("k").isNotNull(), F.col("spelling")))
    return listed.agg(F.count(F.lit(1)).alias("count"), sorted_list("listed").alias("details"))


def _orphans(managers: DataFrame, emp_keys: DataFrame) -> DataFrame:
    # A file's compressed size makes all employee ids look small enough to be sent to every executor through the driver.
    orphans = managers.join(emp_keys.hint("merge"), "key", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("count"),
                       sorted_list("text").alias("details"))


def _check_row(table: str, label: str, summary: DataFrame, list_name: str | None) -> DataFrame:
    cols = [F.lit(table).alias("Table"), F.lit(label).alias("Anomaly_Type"),
            F.col("count").cast("long").alias("Affected_Row_Count")]
    if list_name:
        cols.append(F.col("details").alias(list_name))
    return summary.select(*cols)


def report_from_partials(parts: DataFrame, table: str = "hr_data") -> DataFrame:
    """The fifteen-row report (Table, Anomaly_Type, Affected_Row_Count, Details)."""
    counts = parts.filter(F.col("kind") == "counts").agg(
        *[F.coalesce(F.sum(col), F.lit(0)).alias(col) for col in _CHECK_COLUMNS.values()])
    simple = rows_from_columns(counts, {col: label for label, col in _CHECK_COLUMNS.items()},
                               "Anomaly_Type", "Affected_Row_Count")
    simple = simple.select(F.lit(table).alias("Table"), "Anomaly_Type",
                           F.col("Affected_Row_Count").cast("long").alias("Affected_Row_Count"),
                           F.lit(None).cast("string").alias("Details"))
    ids = parts.filter(F.col("kind") == "ids").select("k", "spelling", "n")
    names = parts.filter(F.col("kind") == "names").select("k", "spelling", "n")
    managers = (parts.filter(F.col("kind") == "managers")
                .select(F.col("k").alias("text"), float_key("k").alias("key"), "n"))
    emp_keys = ids.select(int_key("spelling").alias("key")).filter(F.col("key").isNotNull()).distinct()
    listed = [
        _check_row(table, DUPLICATE_IDS, _repeated(ids), "Details"),
        _check_row(table, DUPLICATE_NAMES, _repeated(names), "Details"),
        _check_row(table, ORPHAN_MANAGERS, _orphans(managers, emp_keys), "Details"),
    ]
    return reduce(DataFrame.unionByName, [simple] + listed)


def profile_report(raw: DataFrame, table: str = "hr_data") -> DataFrame:
    """All fifteen checks over the whole table as one report."""
    return report_from_partials(profile_partials(raw), table)


# --- checks over time ----------------------------------------------------------

def profile_trend(changes: DataFrame, base: DataFrame) -> DataFrame:
    """The fifteen check counts for each extract date of the change extracts.

    One row per (extract_date, Anomaly_Type) with Affected_Row_Count, zeros
    included, so data quality can be followed day by day. Repeated ids and
    names are repeated within that date's rows. A change extract holds only
    the employees that changed, so a manager id on date d is an orphan when
    it names no employee known by then: none in the full extract ``base``
    and none in change rows dated d or earlier. The twelve row checks are one
    aggregate per date; the cross-row checks group by (date, key) first and
    look managers up in one row per employee (the first date each id is
    known), so everything combines on the map side and a date holding most
    of the rows is never gathered in one task.
    """
    cond = row_conditions()
    counts = changes.groupBy("extract_date").agg(
        *[F.count_if(F.coalesce(cond[n], F.lit(False))).cast("long").alias(_CHECK_COLUMNS[n]) for n in ROW_CHECKS])

    def repeated(key: Column, col: str) -> DataFrame:
        groups = changes.groupBy("extract_date", key.alias("k")).agg(F.count(F.lit(1)).alias("n"))
        return groups.filter(F.col("n") > 1).groupBy("extract_date").agg(F.count(F.lit(1)).alias(col))

    sightings = (base.select(int_key("EmpID").alias("__k"), F.lit(True).alias("always"),
                             F.lit(None).cast("date").alias("since"))
                 .unionByName(changes.select(int_key("EmpID").alias("__k"), F.lit(False).alias("always"),
                                             F.col("extract_date").alias("since"))))
    known = (sightings.filter(F.col("__k").isNotNull()).groupBy(F.col("__k").cast("double").alias("__k"))
             .agg(F.max("always").alias("always"), F.min("since").alias("since")))
    managers = (changes.filter(~blank("ManagerID"))
                .groupBy("extract_date", F.trim("ManagerID").alias("text")).agg(F.count(F.lit(1)).alias("n"))
                .withColumn("key", float_key("text")))
    looked_up = managers.join(known, managers["key"] == known["__k"], "left")
    is_known = F.col("always") | F.coalesce(F.col("since") <= F.col("extract_date"), F.lit(False))
    orphans = (looked_up.filter(~F.coalesce(is_known, F.lit(False)))
               .groupBy("extract_date").agg(F.sum("n").alias("orphans")))

    per_date = counts
    for extra, col in [(repeated(F.lower(F.trim("EmpID")), "ids"), "ids"),
                       (repeated(fold("Employee_Name"), "names"), "names"), (orphans, "orphans")]:
        e = extra.withColumnRenamed("extract_date", "__d")
        per_date = (per_date.join(e, per_date["extract_date"].eqNullSafe(e["__d"]), "left")
                    .drop("__d").withColumn(col, F.coalesce(F.col(col), F.lit(0)).cast("long")))
    columns = {DUPLICATE_IDS: "ids", DUPLICATE_NAMES: "names", ORPHAN_MANAGERS: "orphans", **_CHECK_COLUMNS}
    pairs = [F.struct(F.lit(label).alias("Anomaly_Type"), F.col(columns[label]).alias("Affected_Row_Count"))
             for label in CHECK_ORDER]
    return per_date.select("extract_date", F.inline(F.array(*pairs)))


# --- single checks ---------------------------------------------------------------

def profile_duplicate_ids(raw: DataFrame) -> DataFrame:
    return _check_row("hr_data", DUPLICATE_IDS, _repeated(_id_groups(raw)), "Duplicate_Keys")


def profile_duplicate_names(raw: DataFrame) -> DataFrame:
    return _check_row("hr_data", DUPLICATE_NAMES, _repeated(_name_groups(raw)), "Duplicate_Names")


def profile_orphan_managers(raw: DataFrame) -> DataFrame:
    return _check_row("hr_data", ORPHAN_MANAGERS, _orphans(_manager_groups(raw), _emp_keys(raw)),
                      "Missing_ManagerIDs")


def profile_row_check(raw: DataFrame, label: str) -> DataFrame:
    """One of the twelve row-condition checks as its own one-row report."""
    return _counted(raw, [label]).select(F.lit("hr_data").alias("Table"), F.lit(label).alias("Anomaly_Type"),
                                         F.col(f"`{label}`").cast("long").alias("Affected_Row_Count"))


# --- Reference SQL (DuckDB) ----------------------------------------------------

def _sql_conditions() -> dict[str, str]:
    eng = R.numeric_text("EngagementSurvey")
    sat = R.int_key("EmpSatisfaction")
    return {
        MISSING_NAME: R.blank("Employee_Name"),
        MISSING_DEPARTMENT: R.blank("Department"),
        MISSING_POSITION: R.blank("Position"),
        MISSING_MANAGER: R.blank("ManagerID"),
        INVALID_SALARY: f"{R.numeric_text('Salary')} <= 0",
        INVALID_ENGAGEMENT: f"{eng} NOT BETWEEN 0 AND 5",
        INVALID_SATISFACTION: f"{sat} NOT BETWEEN 1 AND 5",
        NEGATIVE_ABSENCES: f"{R.int_key('Absences')} < 0",
        NEGATIVE_DAYS_LATE: f"{R.int_key('DaysLateLast30')} < 0",
        INVALID_HIRE_DATE: f"{R.date_text('DateofHire')} IS NULL",
        INVALID_TERMINATION_DATE: f"NOT {R.blank('DateofTermination')} AND {R.date_text('DateofTermination')} IS NULL",
        MISSING_PERFORMANCE: R.blank("PerformanceScore"),
    }


def _row_check_sql(label: str, table: str = "hr_data") -> str:
    return (f"SELECT '{table}' AS \"Table\", '{label}' AS Anomaly_Type, "
            f"count(*) FILTER (WHERE {_sql_conditions()[label]}) AS Affected_Row_Count FROM {table}")


def _dup_ids_sql(table: str = "hr_data", list_name: str = "Duplicate_Keys") -> str:
    return (f"WITH g AS (SELECT lower(trim(EmpID)) AS k, min(trim(EmpID)) AS s FROM {table} "
            f"GROUP BY 1 HAVING count(*) > 1) "
            f"SELECT '{table}' AS \"Table\", '{DUPLICATE_IDS}' AS Anomaly_Type, count(*) AS Affected_Row_Count, "
            f"string_agg(CASE WHEN k IS NOT NULL THEN s END, ', ' ORDER BY CASE WHEN k IS NOT NULL THEN s END) "
            f"AS {list_name} FROM g")


def _dup_names_sql(table: str = "hr_data", list_name: str = "Duplicate_Names") -> str:
    return (f"WITH g AS (SELECT {R.fold('Employee_Name')} AS k, min(Employee_Name) AS s FROM {table} "
            f"GROUP BY 1 HAVING count(*) > 1) "
            f"SELECT '{table}' AS \"Table\", '{DUPLICATE_NAMES}' AS Anomaly_Type, count(*) AS Affected_Row_Count, "
            f"string_agg(CASE WHEN k IS NOT NULL THEN s END, ', ' ORDER BY CASE WHEN k IS NOT NULL THEN s END) "
            f"AS {list_name} FROM g")


def _orphans_sql(table: str = "hr_data", list_name: str = "Missing_ManagerIDs") -> str:
    return (f"WITH e AS (SELECT DISTINCT {R.int_key('EmpID')} AS key FROM {table}), "
            f"m AS (SELECT trim(ManagerID) AS text, {R.float_key('ManagerID')} AS key FROM {table} "
            f"WHERE NOT {R.blank('ManagerID')}), "
            f"o AS (SELECT m.text FROM m WHERE m.key IS NULL OR m.key NOT IN (SELECT key FROM e WHERE key IS NOT NULL)) "
            f"SELECT '{table}' AS \"Table\", '{ORPHAN_MANAGERS}' AS Anomaly_Type, count(*) AS Affected_Row_Count, "
            f"(SELECT string_agg(DISTINCT text, ', ' ORDER BY text) FROM o) AS {list_name} FROM o")


def report_sql(table: str = "hr_data") -> str:
    parts = [f"SELECT \"Table\", Anomaly_Type, Affected_Row_Count, Duplicate_Keys AS Details FROM ({_dup_ids_sql(table)})",
             f"SELECT \"Table\", Anomaly_Type, Affected_Row_Count, Duplicate_Names AS Details FROM ({_dup_names_sql(table)})",
             f"SELECT \"Table\", Anomaly_Type, Affected_Row_Count, Missing_ManagerIDs AS Details FROM ({_orphans_sql(table)})"]
    parts += [f"SELECT *, CAST(NULL AS VARCHAR) AS Details FROM ({_row_check_sql(label, table)})"
              for label in _sql_conditions()]
    return " UNION ALL ".join(parts)


PROFILE_DUPLICATE_IDS_SQL = _dup_ids_sql()
PROFILE_DUPLICATE_NAMES_SQL = _dup_names_sql()
PROFILE_ORPHAN_MANAGERS_SQL = _orphans_sql()
PROFILE_MISSING_NAME_SQL = _row_check_sql(MISSING_NAME)
PROFILE_MISSING_DEPARTMENT_SQL = _row_check_sql(MISSING_DEPARTMENT)
PROFILE_MISSING_POSITION_SQL = _row_check_sql(MISSING_POSITION)
PROFILE_MISSING_MANAGER_SQL = _row_check_sql(MISSING_MANAGER)
PROFILE_INVALID_SALARY_SQL = _row_check_sql(INVALID_SALARY)
PROFILE_INVALID_ENGAGEMENT_SQL = _row_check_sql(INVALID_ENGAGEMENT)
PROFILE_INVALID_SATISFACTION_SQL = _row_check_sql(INVALID_SATISFACTION)
PROFILE_NEGATIVE_ABSENCES_SQL = _row_check_sql(NEGATIVE_ABSENCES)
PROFILE_NEGATIVE_DAYS_LATE_SQL = _row_check_sql(NEGATIVE_DAYS_LATE)
PROFILE_INVALID_HIRE_DATE_SQL = _row_check_sql(INVALID_HIRE_DATE)
PROFILE_INVALID_TERMINATION_DATE_SQL = _row_check_sql(INVALID_TERMINATION_DATE)
PROFILE_MISSING_PERFORMANCE_SQL = _row_check_sql(MISSING_PERFORMANCE)
PROFILE_REPORT_SQL = report_sql()


def _trend_sql() -> str:
    cond = _sql_conditions()
    cols = ", ".join(f"count(*) FILTER (WHERE {cond[n]}) AS c{i}" for i, n in enumerate(ROW_CHECKS))
    cross = {DUPLICATE_IDS: "di", DUPLICATE_NAMES: "dn", ORPHAN_MANAGERS: "o"}
    parts = []
    for label in CHECK_ORDER:
        if label in cross:
            t = cross[label]
            parts.append(f"SELECT c.extract_date, '{label}' AS Anomaly_Type, CAST(coalesce({t}.n, 0) AS BIGINT) "
                         f"AS Affected_Row_Count FROM c LEFT JOIN {t} ON c.extract_date IS NOT DISTINCT FROM "
                         f"{t}.extract_date")
        else:
            parts.append(f"SELECT extract_date, '{label}', CAST(c{ROW_CHECKS.index(label)} AS BIGINT) FROM c")
    return (
        f"WITH c AS (SELECT extract_date, {cols} FROM hr_delta GROUP BY extract_date), "
        "di AS (SELECT extract_date, count(*) AS n FROM (SELECT extract_date FROM hr_delta "
        "GROUP BY extract_date, lower(trim(EmpID)) HAVING count(*) > 1) GROUP BY extract_date), "
        f"dn AS (SELECT extract_date, count(*) AS n FROM (SELECT extract_date FROM hr_delta "
        f"GROUP BY extract_date, {R.fold('Employee_Name')} HAVING count(*) > 1) GROUP BY extract_date), "
        f"m AS (SELECT extract_date, {R.float_key('ManagerID')} AS key FROM hr_delta WHERE NOT {R.blank('ManagerID')}), "
        f"o AS (SELECT extract_date, count(*) AS n FROM m WHERE m.key IS NULL OR (NOT EXISTS (SELECT 1 FROM hr_data "
        f"WHERE {R.int_key('EmpID')} = m.key) AND NOT EXISTS (SELECT 1 FROM hr_delta d WHERE "
        f"{R.int_key('d.EmpID')} = m.key AND d.extract_date <= m.extract_date)) GROUP BY extract_date) "
        + " UNION ALL ".join(parts))


PROFILE_TREND_SQL = _trend_sql()
