"""The reporting hierarchy: levels to the top and headcount below each manager."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplelake.functions import reference_sql as R
from peoplelake.operators.graph import descendants, levels_to_top
from peoplelake.plans.analytics import report_edges


def reporting_levels(raw: DataFrame) -> DataFrame:
    """Per employee with a manager: levels up to the top and the top reached."""
    return levels_to_top(report_edges(raw)).select("emp_id", "levels", "top_id")


def org_subtree_headcount(raw: DataFrame) -> DataFrame:
    """Per manager: distinct employees below at any depth, and the deepest
    shortest distance among them."""
    pairs = descendants(report_edges(raw))
    return (pairs.groupBy("anc").agg(F.count(F.lit(1)).alias("subtree_employees"),
                                     F.max("dist").cast("int").alias("max_depth"))
            .select(F.col("anc").cast("int").alias("manager_id"), "subtree_employees", "max_depth"))


# --- Reference SQL (DuckDB) ----------------------------------------------------

_EDGES_SQL = (f"SELECT DISTINCT emp_id, manager_id FROM (SELECT {R.int_key('EmpID')} AS emp_id, "
              f"{R.float_key('ManagerID')} AS manager_id FROM hr_data) "
              "WHERE emp_id IS NOT NULL AND manager_id IS NOT NULL AND emp_id <> manager_id")

REPORTING_LEVELS_SQL = (
    f"WITH RECURSIVE e AS ({_EDGES_SQL}), "
    "tops AS (SELECT DISTINCT manager_id AS id FROM e WHERE manager_id NOT IN (SELECT emp_id FROM e)), "
    "walk(node, top_id, lvl) AS (SELECT id, id, 0 FROM tops UNION ALL "
    "SELECT e.emp_id, w.top_id, w.lvl + 1 FROM walk w JOIN e ON e.manager_id = w.node "
    "WHERE w.lvl < 64), "
    "best AS (SELECT node, min(lvl) AS lvl FROM walk WHERE lvl > 0 GROUP BY node), "
    "pick AS (SELECT w.node, b.lvl, min(w.top_id) AS top_id FROM walk w JOIN best b "
    "ON w.node = b.node AND w.lvl = b.lvl GROUP BY w.node, b.lvl) "
    "SELECT c.emp_id, CAST(p.lvl AS INTEGER) AS levels, p.top_id FROM (SELECT DISTINCT emp_id FROM e) c "
    "LEFT JOIN pick p ON c.emp_id = p.node")

ORG_SUBTREE_HEADCOUNT_SQL = (
    f"WITH RECURSIVE e AS ({_EDGES_SQL}), "
    "walk(anc, node, d) AS (SELECT manager_id, emp_id, 1 FROM e UNION ALL "
    "SELECT w.anc, e.emp_id, w.d + 1 FROM walk w JOIN e ON e.manager_id = w.node "
    "WHERE e.emp_id <> w.anc AND w.d < 64), "
    "best AS (SELECT anc, node, min(d) AS d FROM walk GROUP BY anc, node) "
    "SELECT anc AS manager_id, count(*) AS subtree_employees, CAST(max(d) AS INTEGER) AS max_depth "
    "FROM best GROUP BY anc")
