"""Gold layer of the surrogate-key model: seven dimensions and a keyed fact.

Each dimension is its distinct silver rows numbered 1..N. The fact swaps the
snapshot's seven business keys for surrogate keys (a NULL or unknown key
gives NULL and keeps the row) and numbers its own rows. Dimension keys
are a pure function of the dimension's rows, so the fact always joins to the
same numbering that is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from peoplelake.operators.joins import left_lookup
from peoplelake.operators.keys import consecutive_ids, distinct_ids
from peoplelake.plans.silver import SNAPSHOT_VALUES

# Dimension name -> (silver table, business key, surrogate key).
DIMENSIONS: dict[str, tuple[str, str, str]] = {
    "dim_emp": ("emp", "emp_id", "sk_emp"),
    "dim_position": ("position", "position_id", "sk_position"),
    "dim_manager": ("manager", "manager_id", "sk_manager"),
    "dim_department": ("department", "dept_id", "sk_department"),
    "dim_recruitment": ("recruitment", "RecruitmentSource", "sk_recruitment"),
    "dim_performance": ("performance", "performance_id", "sk_performance"),
    "dim_emp_status": ("emp_status", "empstatus_id", "sk_emp_status"),
}

#: Dimensions whose size does not follow the number of employees.
SMALL_DIMENSIONS = ["dim_position", "dim_department", "dim_recruitment", "dim_performance", "dim_emp_status"]

FACT_KEYS = ["sk_emp", "sk_position", "sk_manager", "sk_department", "sk_performance", "sk_emp_status",
             "sk_recruitment"]
FACT_COLUMNS = ["sk_hr_snapshot"] + FACT_KEYS + SNAPSHOT_VALUES

# Surrogate key -> (snapshot business key, dimension).
_FACT_LOOKUPS: dict[str, tuple[str, str]] = {
    "sk_emp": ("emp_id", "dim_emp"),
    "sk_position": ("position_id", "dim_position"),
    "sk_manager": ("manager_id", "dim_manager"),
    "sk_department": ("dept_id", "dim_department"),
    "sk_performance": ("performance_id", "dim_performance"),
    "sk_emp_status": ("empstatus_id", "dim_emp_status"),
    "sk_recruitment": ("RecruitmentSource", "dim_recruitment"),
}


def star_dimension(silver_table: DataFrame, surrogate_key: str) -> DataFrame:
    """Distinct rows of a silver table, numbered 1..N in ``surrogate_key``.

    The numbering depends only on the rows, so the dimension can be
    recomputed (after a lost executor, or by the fact job) and every row
    keeps its key.
    """
    return distinct_ids(silver_table, surrogate_key)


def star_dimensions(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: star_dimension(silver[table], sk) for name, (table, _, sk) in DIMENSIONS.items()}


def keyed_snapshot(snapshot: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Snapshot rows with surrogate keys in place of their seven business keys.

    A key matching several dimension rows repeats the snapshot row once per match.
    """
    fact = snapshot.select(*[c for c in snapshot.columns])
    for sk, (business_key, dim_name) in _FACT_LOOKUPS.items():
        renamed = f"_bk_{business_key}"
        fact = fact.withColumnRenamed(business_key, renamed)
        fact = left_lookup(fact, renamed, dims[dim_name], business_key, {sk: sk})
    return fact.select(*FACT_KEYS, *SNAPSHOT_VALUES)


def star_fact_snapshot(snapshot: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact: ``keyed_snapshot`` with its rows numbered 1..N."""
    return consecutive_ids(keyed_snapshot(snapshot, dims), "sk_hr_snapshot")
