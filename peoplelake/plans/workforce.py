"""Reports on the workforce over one current record per employee: totals, retention, pay equity and an anonymous release."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplelake.functions import date_text, norm
from peoplelake.functions import reference_sql as R
from peoplelake.plans.changes import latest_records
from peoplelake.plans.silver import staging_snapshot
from peoplelake.schema import RAW_COLUMNS

LEVELS = ["dept_id", "position_id", "state"]
#: A released combination of traits fits at least this many people.
GROUP_SIZE = 10
TRAITS = ["sex", "birth_decade", "state", "race_desc"]
#: The traits by which each round of the release groups the people still left.
ROUNDS = [TRAITS, ["sex", "birth_decade", "state"], ["sex", "birth_decade"]]


def _is_active() -> Column:
    return F.coalesce(F.col("empstatus_id").between(1, 3), F.lit(False))


def headcount_totals(extract: DataFrame) -> DataFrame:
    """Active employees, their different managers and their pay, for every combination of department, position and state.

    ``level`` names the columns a row is grouped by; the empty one is the grand total, which always has its row.
    Employees are first counted per group and manager, so the totals of all levels are built from few rows.
    """
    active = staging_snapshot(latest_records(extract), norm("State").alias("state")).where(_is_active())
    teams = active.groupBy(*LEVELS, "manager_id").agg(F.count(F.lit(1)).alias("n"), F.sum("salary").alias("pay"))
    sums = [F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("employees"), F.count_distinct("manager_id").alias("managers"),
            F.coalesce(F.sum("pay"), F.lit(0)).cast("decimal(28,2)").alias("total_salary")]
    named = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in LEVELS]).alias("level")
    groups = teams.cube(*LEVELS).agg(named, *sums).where("level != ''")
    total = teams.agg(*sums).select(F.lit("").alias("level"), *[F.lit(None).cast(teams.schema[c].dataType).alias(c) for c in LEVELS],
                                    "employees", "managers", "total_salary")
    return groups.select(total.columns).unionByName(total)


def retention_curves(extract: DataFrame) -> DataFrame:
    """For each position, the share of hires still employed after each length of service at which someone left.

    People who have not left count as employed up to the latest hire or termination date of the extract, and no further
    (the Kaplan-Meier estimate). Counting by position and day comes first: a position then has at most one
    row for each day of a working life, however many people hold it.
    """
    staff = staging_snapshot(latest_records(extract)).select("position_id", "empstatus_id", "date_hiring", "date_termination")
    cutoff = staff.agg(F.max(F.greatest("date_hiring", "date_termination"))).first()[0]
    left = F.col("empstatus_id").isin(4, 5)
    end = F.when(left, F.col("date_termination")).when(_is_active(), F.lit(cutoff).cast("date"))
    served = staff.select("position_id", F.datediff(end, "date_hiring").alias("days"), left.cast("int").alias("left")).where("days >= 0")
    by_day = served.groupBy("position_id", "days").agg(F.count(F.lit(1)).alias("n"), F.sum("left").alias("leavers"))
    longest_first = Window.partitionBy("position_id").orderBy(F.desc("days"))
    steps = by_day.withColumn("at_risk", F.sum("n").over(longest_first)).where("leavers > 0")
    shortest_first = Window.partitionBy("position_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    stay = (F.col("at_risk") - F.col("leavers")) / F.col("at_risk")
    return steps.select("position_id", "days", "at_risk", "leavers", F.product(stay).over(shortest_first).alias("retention"))


def anonymised_extract(extract: DataFrame) -> DataFrame:
    """Survey and pay data of groups of at least ten people alike, without names, ids or exact dates.

    Each round releases the groups that are large enough and leaves the rest to a round with fewer traits; who is left after
    the last is withheld. The rounds are played on the counts of trait combinations, and people are looked up in their result.
    """
    decade = (F.floor(F.year(date_text("DOB")) / 10) * 10).cast("int")
    people = staging_snapshot(latest_records(extract), norm("Sex").alias("sex"), decade.alias("birth_decade"), norm("State").alias("state"),
                              norm("RaceDesc").alias("race_desc"))
    counts = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.lit(None).cast("int"))
    for level, traits in enumerate(ROUNDS, 1):  # few rows: one for each combination of traits
        left = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*traits))
        counts = counts.withColumn("level", F.coalesce("level", F.when(left >= GROUP_SIZE, F.lit(level))))
    found = counts.where("level is not null").select("level", *[F.col(t).alias(f"_{t}") for t in TRAITS])
    alike = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    shown = [F.when(F.col("level").isin([k for k, used in enumerate(ROUNDS, 1) if t in used]), F.col(t)).alias(t) for t in TRAITS]
    return people.join(found, alike).select("level", *shown, "salary", "engagementsurvey", "empsatisfaction", "absences")


# --- pay equity --------------------------------------------------------------------

def fit_two_way(p: np.ndarray, s: np.ndarray, n: np.ndarray, x: np.ndarray, xx: np.ndarray, y: np.ndarray,
                xy: np.ndarray) -> tuple[np.ndarray, float]:
    """Least squares of y on one indicator per value of ``p``, one per value of ``s``, and x, from sums over cells.

    Each cell holds all rows of one pair (p, s): their number and the sums of x, x * x, y and x * y. Returns the fitted level of
    each cell at x = 0 and the slope. The indicators may be redundant, in any pattern; the fit is unique all the same.
    Conjugate gradients need no matrix, only memory in proportion to the cells.
    """
    size_p, size_s = p.max() + 1, s.max() + 1
    split = np.split(np.arange(size_p + size_s + 1), [size_p, size_p + size_s])

    def sums(level: np.ndarray, along: float) -> np.ndarray:
        return np.concatenate([np.bincount(p, level, size_p), np.bincount(s, level, size_s), [along]])

    def times(v: np.ndarray) -> np.ndarray:
        base, slope = v[split[0]][p] + v[split[1]][s], v[-1]
        return sums(n * base + x * slope, float((x * base + xx * slope).sum()))

    scale = 1 / np.sqrt(np.maximum(sums(n, float(xx.sum())), 1e-300))
    b = np.zeros(size_p + size_s + 1)
    rest = scale * sums(y, float(xy.sum()))
    first = float(rest @ rest)
    step, size = rest.copy(), first
    for _ in range(20 * len(b)):
        if size <= first * 1e-30 or not size:
            break
        along = scale * times(scale * step)
        bend = float(step @ along)
        if bend <= 0:
            break
        b += size / bend * step
        rest -= size / bend * along
        new = float(rest @ rest)
        step, size = rest + new / size * step, new
    b *= scale
    return b[split[0]][p] + b[split[1]][s], float(b[-1])


def pay_equity_review(extract: DataFrame) -> DataFrame:
    """Each active employee's salary against what position, state and length of service predict for it.

    The prediction is the least-squares fit of the logarithm of salaries. Spark reduces all employees to sums for each pair of
    position and state, of which there are few; only those sums are fitted together. Sex is shown, but never used.
    """
    staff = staging_snapshot(latest_records(extract), norm("Sex").alias("sex"), norm("State").alias("state"))
    kept = staff.where(_is_active() & (F.col("salary") > 0) & F.col("date_hiring").isNotNull())
    kept = kept.select("emp_id", "sex", "salary", "position_id", "state", F.ln(F.col("salary").cast("double")).alias("y"),
                       F.datediff("date_hiring", F.lit("2000-01-01").cast("date")).cast("double").alias("x"))
    middle, spread, level = kept.agg(F.avg("x"), F.stddev_pop("x"), F.avg("y")).first()
    if middle is None:
        return kept.select("emp_id", "sex", "salary", F.lit(0.0).alias("expected_salary"), F.lit(0.0).alias("pay_ratio"))
    kept = kept.withColumn("x", (F.col("x") - middle) / (spread or 1.0))
    y, x = F.col("y") - level, F.col("x")
    cells = kept.groupBy("position_id", "state").agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(x * x).alias("xx"),
                                                     F.sum(y).alias("y"), F.sum(x * y).alias("xy")).collect()
    codes = [np.unique([repr(c[k]) for c in cells], return_inverse=True)[1] for k in ("position_id", "state")]
    at_zero, slope = fit_two_way(*codes, *(np.array([c[k] for c in cells], float) for k in ("n", "x", "xx", "y", "xy")))
    fitted = extract.sparkSession.createDataFrame(
        [(c["position_id"], c["state"], float(v) + level) for c, v in zip(cells, at_zero)], "_position int, _state string, _level double")
    same = F.col("position_id").eqNullSafe(F.col("_position")) & F.col("state").eqNullSafe(F.col("_state"))
    expected = F.exp(F.col("_level") + slope * F.col("x"))
    return kept.join(fitted, same).select("emp_id", "sex", "salary", expected.alias("expected_salary"),
                                          (F.col("salary").cast("double") / expected).alias("pay_ratio"))


# --- Reference SQL (DuckDB) ----------------------------------------------------------

_RECORDS = (f"SELECT * FROM (SELECT *, {R.int_key('EmpID')} AS emp_id, {R.int_key('EmpStatusID')} AS status, {R.int_key('PositionID')} AS position_id, "
            f"{R.int_key('DeptID')} AS dept_id, {R.float_key('ManagerID')} AS manager_id, {R.decimal_measure('Salary', 18, 2)} AS pay, "
            f"{R.date_text('DateofHire')} AS hired, {R.date_text('DateofTermination')} AS ended, "
            f"row_number() OVER (PARTITION BY {R.int_key('EmpID')} ORDER BY " + ", ".join(f'"{c}" DESC NULLS LAST' for c in RAW_COLUMNS)
            + ") AS rn FROM hr_data) WHERE rn = 1 AND emp_id IS NOT NULL")

HEADCOUNT_TOTALS_SQL = f"WITH a AS (SELECT *, {R.norm('State')} AS st FROM ({_RECORDS}) WHERE status IN (1, 2, 3)) " + " UNION ALL ".join(
    "SELECT '" + ",".join(c for c in LEVELS if c in used) + "' AS level, "
    + ", ".join((source if c in used else f"CAST(NULL AS {kind})") + f" AS {c}" for c, source, kind in
                zip(LEVELS, ["dept_id", "position_id", "st"], ["INTEGER", "INTEGER", "VARCHAR"]))
    + ", count(*) AS employees, count(DISTINCT manager_id) AS managers, CAST(coalesce(sum(pay), 0) AS DECIMAL(28,2)) AS total_salary FROM a"
    + (" GROUP BY " + ", ".join({"state": "st"}.get(c, c) for c in used) if used else "")
    for used in [[c for k, c in enumerate(LEVELS) if bits >> k & 1] for bits in range(8)])

RETENTION_CURVES_SQL = (
    f"WITH r AS ({_RECORDS}), c AS (SELECT max(greatest(hired, ended)) AS d FROM r), "
    "s AS (SELECT position_id, status IN (4, 5) AS gone, CASE WHEN status IN (4, 5) THEN ended ELSE (SELECT d FROM c) END - hired AS days "
    "FROM r WHERE status BETWEEN 1 AND 5), v AS (SELECT * FROM s WHERE days >= 0), "
    "g AS (SELECT position_id, days, count(*) AS leavers FROM v WHERE gone GROUP BY ALL), "
    "k AS (SELECT g.*, (SELECT count(*) FROM v WHERE v.position_id IS NOT DISTINCT FROM g.position_id AND v.days >= g.days) AS at_risk FROM g) "
    "SELECT position_id, CAST(days AS INTEGER) AS days, at_risk, leavers, (SELECT product(1 - h.leavers / h.at_risk) FROM k h "
    "WHERE h.position_id IS NOT DISTINCT FROM k.position_id AND h.days <= k.days) AS retention FROM k")

ANONYMISED_EXTRACT_SQL = (
    f"WITH r AS (SELECT {R.norm('Sex')} AS sex, CAST(year({R.date_text('DOB')}) // 10 * 10 AS INTEGER) AS birth_decade, {R.norm('State')} AS state, "
    f"{R.norm('RaceDesc')} AS race_desc, pay AS salary, {R.decimal_measure('EngagementSurvey', 5, 2)} AS engagementsurvey, "
    f"{R.int_measure('EmpSatisfaction')} AS empsatisfaction, {R.int_measure('Absences')} AS absences FROM ({_RECORDS})), "
    "a AS (SELECT *, count(*) OVER (PARTITION BY sex, birth_decade, state, race_desc) AS n FROM r), "
    "b AS (SELECT *, count(*) OVER (PARTITION BY sex, birth_decade, state) AS m FROM a WHERE n < 10), "
    "c AS (SELECT *, count(*) OVER (PARTITION BY sex, birth_decade) AS k FROM b WHERE m < 10) "
    "SELECT 1 AS level, sex, birth_decade, state, race_desc, salary, engagementsurvey, empsatisfaction, absences FROM a WHERE n >= 10 UNION ALL "
    "SELECT 2, sex, birth_decade, state, NULL, salary, engagementsurvey, empsatisfaction, absences FROM b WHERE m >= 10 UNION ALL "
    "SELECT 3, sex, birth_decade, NULL, NULL, salary, engagementsurvey, empsatisfaction, absences FROM c WHERE k >= 10")
