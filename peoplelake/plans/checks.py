"""The declared rules of both models, run as validation jobs.

View model silver: primary keys, NOT NULL columns, value ranges and text
widths. Surrogate-key model: unique business keys in the dimensions and
foreign keys from the fact. Each rule returns its violations; the refresh
jobs also count the rows that break any rule, each row once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplelake.operators import rules
from peoplelake.operators.joins import left_lookup
from peoplelake.plans.star import DIMENSIONS, FACT_KEYS

# Primary key of each view-model silver lookup.
PRIMARY_KEYS: dict[str, str] = {
    "emp": "emp_id",
    "position": "position_id",
    "manager": "manager_id",
    "department": "dept_id",
    "recruitment": "RecruitmentSource",
    "performance": "performance_id",
    "emp_status": "empstatus_id",
}

# Columns declared NOT NULL (besides primary keys) in the view model.
NOT_NULL: dict[str, list[str]] = {
    "emp": ["empstatus_id", "emp_name"],
    "position": ["dept_id"],
    "department": ["dept_name"],
}

# Declared widths of the silver text columns, in characters.
WIDTHS: dict[str, dict[str, int]] = {
    "emp": {"emp_name": 100, "sex": 20, "marital_desc": 50, "citizen_desc": 50, "hispanic_latino": 20,
            "race_desc": 50, "state": 50},
    "position": {"position": 100},
    "manager": {"manager_name": 100},
    "department": {"dept_name": 100},
    "recruitment": {"RecruitmentSource": 100},
    "performance": {"performance_score": 50},
    "emp_status": {"emp_status": 100, "termreason": 255},
    "hr_snapshot": {"RecruitmentSource": 100},
}


def snapshot_ranges() -> dict[str, Column]:
    """Valid ranges of the snapshot measures; NULL passes."""
    return {
        "salary": F.col("salary") >= 0,
        "absences": F.col("absences") >= 0,
        "dayslatelast30": F.col("dayslatelast30") >= 0,
        "engagementsurvey": F.col("engagementsurvey").between(0, 5),
        "empsatisfaction": F.col("empsatisfaction").between(1, 5),
    }


def _tagged(parts: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [df.select(F.lit(name).alias("table_name"), *df.columns) for name, df in parts.items()])


def check_primary_key(silver: dict[str, DataFrame]) -> DataFrame:
    return _tagged({t: rules.primary_key_violations(silver[t], k) for t, k in PRIMARY_KEYS.items()})


def check_not_null(silver: dict[str, DataFrame]) -> DataFrame:
    return _tagged({t: rules.null_counts(silver[t], cols) for t, cols in NOT_NULL.items()})


def check_ranges(snapshot: DataFrame) -> DataFrame:
    return rules.range_violations(snapshot, snapshot_ranges())


def check_lengths(silver: dict[str, DataFrame]) -> DataFrame:
    return _tagged({t: rules.overlong_values(silver[t], w) for t, w in WIDTHS.items()})


def check_unique(dims: dict[str, DataFrame]) -> DataFrame:
    return _tagged({name: rules.repeated_keys(dims[name], key) for name, (_, key, _) in DIMENSIONS.items()})


_FACT_DIMS = {"sk_emp": "dim_emp", "sk_position": "dim_position", "sk_manager": "dim_manager",
              "sk_department": "dim_department", "sk_performance": "dim_performance",
              "sk_emp_status": "dim_emp_status", "sk_recruitment": "dim_recruitment"}


def check_foreign_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Surrogate keys of the fact that no dimension row holds: (column_name, sk_value, n).

    The keys to all dimensions are checked together, so that the fact is built only once.
    """
    used = fact.unpivot([], FACT_KEYS, "column_name", "sk")
    known = reduce(DataFrame.unionByName, [dims[_FACT_DIMS[sk]].select(F.lit(sk).alias("column_name"), F.col(sk).alias("sk"))
                                           for sk in FACT_KEYS])
    return rules.missing_references(used, "sk", known, "sk", "column_name")


# --- rows breaking any rule ------------------------------------------------------

def _length_broken(widths: dict[str, int]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(F.length(F.rtrim(F.col(c))) > w, F.lit(False))
                                       for c, w in widths.items()])


def view_silver_violations(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per view-model silver table, one row with the number of rows breaking any rule."""
    out = {}
    for table, df in silver.items():
        broken = _length_broken(WIDTHS[table])
        for c in NOT_NULL.get(table, []):
            broken = broken | F.col(c).isNull()
        if table == "hr_snapshot":
            for cond in snapshot_ranges().values():
                broken = broken | ~F.coalesce(cond, F.lit(True))
        key = PRIMARY_KEYS.get(table)
        if key:
            repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
                        .filter(F.col(key).isNotNull() & (F.col("__n") > 1)))
            looked = left_lookup(df.withColumn("__key", F.col(key)), "__key", repeated, key, {"__n": "__n"})
            broken = broken | F.col(key).isNull() | F.col("__n").isNotNull()
            df = looked
        out[table] = df.agg(F.count_if(broken).alias("violations"))
    return out


def star_silver_violations(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per surrogate-key-model silver table, rows with text wider than declared."""
    return {t: df.agg(F.count_if(_length_broken(WIDTHS[t])).alias("violations")) for t, df in silver.items()}


def star_dim_violations(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per dimension, rows whose business key repeats (one NULL passes, two fail)."""
    out = {}
    for name, (_, key, _) in DIMENSIONS.items():
        counts = dims[name].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        out[name] = counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                               .cast("long").alias("violations"))
    return out


def star_fact_violations(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row: fact rows with any surrogate key that no dimension row holds."""
    flagged = fact
    broken = F.lit(False)
    for sk in FACT_KEYS:
        missing = rules.missing_references(fact, sk, dims[_FACT_DIMS[sk]], sk).select(
            F.col("sk_value").alias(sk), F.lit(True).alias(f"__bad_{sk}"))
        flagged = left_lookup(flagged.withColumn(f"__k_{sk}", F.col(sk)), f"__k_{sk}", missing, sk,
                              {f"__bad_{sk}": f"__bad_{sk}"})
        broken = broken | F.col(f"__bad_{sk}").isNotNull()
    return flagged.agg(F.count_if(broken).alias("violations"))


# --- Reference SQL (DuckDB) ----------------------------------------------------

def _reference() -> dict[str, str]:
    from peoplelake.plans import silver as S
    view_cte = (f"WITH emp AS ({S.SILVER_EMP_SQL}), position AS ({S.SILVER_POSITION_SQL}), "
                f"manager AS ({S.SILVER_MANAGER_SQL}), department AS ({S.SILVER_DEPARTMENT_SQL}), "
                f"recruitment AS ({S.SILVER_RECRUITMENT_SQL}), performance AS ({S.SILVER_PERFORMANCE_SQL}), "
                f"emp_status AS ({S.SILVER_EMP_STATUS_SQL}), hr_snapshot AS ({S.SILVER_SNAPSHOT_SQL}) ")
    pk = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n FROM {t} "
        f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1" for t, k in PRIMARY_KEYS.items())
    nn = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS n FROM {t} WHERE {c} IS NULL "
        f"HAVING count(*) > 0" for t, cols in NOT_NULL.items() for c in cols)
    ranges = {"salary": "salary >= 0", "absences": "absences >= 0", "dayslatelast30": "dayslatelast30 >= 0",
              "engagementsurvey": "engagementsurvey BETWEEN 0 AND 5",
              "empsatisfaction": "empsatisfaction BETWEEN 1 AND 5"}
    rg = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) AS n FROM hr_snapshot WHERE NOT ({cond}) HAVING count(*) > 0"
        for c, cond in ranges.items())
    ln = " UNION ALL ".join(
        f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, "
        f"CAST(length(rtrim({c})) AS INTEGER) AS len FROM {t} WHERE length(rtrim({c})) > {w}"
        for t, ws in WIDTHS.items() for c, w in ws.items())
    star_cte = (f"WITH emp AS ({S.STAGING_EMP_SQL}), position AS ({S.STAGING_POSITION_SQL}), "
                f"manager AS ({S.SILVER_MANAGER_SQL}), department AS ({S.SILVER_DEPARTMENT_SQL}), "
                f"recruitment AS ({S.SILVER_RECRUITMENT_SQL}), performance AS ({S.SILVER_PERFORMANCE_SQL}), "
                f"emp_status AS ({S.STAGING_EMP_STATUS_SQL}), hr_snapshot AS ({S.STAGING_SNAPSHOT_SQL}), "
                + ", ".join(f"{name} AS (SELECT row_number() OVER () AS {sk}, * FROM (SELECT DISTINCT * FROM {t}))"
                            for name, (t, _, sk) in DIMENSIONS.items()) + " ")
    uq = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n FROM {name} "
        f"GROUP BY {k} HAVING count(*) > 1" for name, (_, k, _) in DIMENSIONS.items())
    fact = ("fact AS (SELECT d1.sk_emp, d2.sk_position, d3.sk_manager, d4.sk_department, d5.sk_performance, "
            "d6.sk_emp_status, d7.sk_recruitment FROM hr_snapshot s "
            "LEFT JOIN dim_emp d1 ON s.emp_id = d1.emp_id LEFT JOIN dim_position d2 ON s.position_id = d2.position_id "
            "LEFT JOIN dim_manager d3 ON s.manager_id = d3.manager_id "
            "LEFT JOIN dim_department d4 ON s.dept_id = d4.dept_id "
            "LEFT JOIN dim_performance d5 ON s.performance_id = d5.performance_id "
            "LEFT JOIN dim_emp_status d6 ON s.empstatus_id = d6.empstatus_id "
            "LEFT JOIN dim_recruitment d7 ON s.RecruitmentSource = d7.RecruitmentSource) ")
    fk = " UNION ALL ".join(
        f"SELECT '{sk}' AS column_name, CAST(f.{sk} AS BIGINT) AS sk_value, count(*) AS n FROM fact f "
        f"WHERE f.{sk} IS NOT NULL AND f.{sk} NOT IN (SELECT {sk} FROM {dim}) GROUP BY f.{sk}"
        for sk, dim in _FACT_DIMS.items())
    return {
        "check_primary_key": view_cte + pk,
        "check_not_null": view_cte + nn,
        "check_ranges": view_cte + rg,
        "check_lengths": view_cte + ln,
        "check_unique": star_cte + uq,
        "check_foreign_keys": star_cte.rstrip() + ", " + fact + fk,
    }


_REFERENCE = _reference()
CHECK_PRIMARY_KEY_SQL = _REFERENCE["check_primary_key"]
CHECK_NOT_NULL_SQL = _REFERENCE["check_not_null"]
CHECK_RANGES_SQL = _REFERENCE["check_ranges"]
CHECK_LENGTHS_SQL = _REFERENCE["check_lengths"]
CHECK_UNIQUE_SQL = _REFERENCE["check_unique"]
CHECK_FOREIGN_KEYS_SQL = _REFERENCE["check_foreign_keys"]
