"""Daily full rebuilds of both models, as batch Spark jobs.

Each layer is written to new version folders first, validated on the
stored rows, and only then published by pointing the catalog tables at the
new versions. Validation therefore reads what was written instead of
recomputing it, and a layer that fails its rules never replaces the tables
readers are using. A rerun recomputes everything from the extract and
publishes the same tables.

The result of a run is a small report - one row per table built with its
row count and rule violations - stored as ``audit.refresh_report`` next to
the profile report and the audits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from peoplelake.plans import audits, checks, clean, gold_views, profile, quarantine, silver, star
from peoplelake.schema import BRONZE_SCHEMA
from peoplelake.sources import sinks

#: Layer under which the silver versions behind the gold views are published; both models have a silver layer.
VIEW_TABLES = "view_model"
REPORT_SCHEMA = "layer string, table_name string, row_count bigint, violations bigint"


@dataclass
class RefreshResult:
    report: DataFrame
    ok: bool
    failed_layer: str | None = None


def _count_rows(layer: str, name: str, df: DataFrame, violations: DataFrame | None) -> DataFrame:
    """One report row: the table's row count and its violations (0 when not checked).

    Both numbers come from one-row aggregates placed side by side through a
    union and a grouped sum, so no keyless join is needed.
    """
    counted = df.agg(F.count(F.lit(1)).alias("v")).select(F.lit("rows").alias("m"), "v")
    if violations is None:
        checked = counted.sparkSession.range(1).select(F.lit("violations").alias("m"), F.lit(0).cast("long").alias("v"))
    else:
        checked = violations.select(F.lit("violations").alias("m"), F.col("violations").cast("long").alias("v"))
    both = counted.unionByName(checked)
    return both.agg(F.sum(F.when(F.col("m") == "rows", F.col("v"))).cast("long").alias("row_count"),
                    F.sum(F.when(F.col("m") == "violations", F.col("v"))).cast("long").alias("violations")) \
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count", "violations")


def _collected(parts: list[DataFrame]) -> list[Row]:
    """The report rows of some tables, one small row each."""
    return reduce(DataFrame.unionByName, parts).collect()


def _finish(spark: SparkSession, root: str, rows: list[Row], run_id: str, failed_layer: str | None) -> RefreshResult:
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    stored = sinks.replace_table(report, root, "audit", "refresh_report", run_id)
    return RefreshResult(stored, failed_layer is None, failed_layer)


def _load_bronze(raw: DataFrame, root: str, run_id: str) -> DataFrame:
    typed = raw.select(*[F.col(f.name).cast("string").alias(f.name) for f in BRONZE_SCHEMA.fields])
    bronze = sinks.replace_table(typed, root, "bronze", "hr_data", run_id)
    sinks.replace_table(clean.load_audit(bronze), root, "audit", "load_audit", run_id)
    sinks.replace_table(profile.profile_report(bronze), root, "audit", "profile_report", run_id)
    return bronze


def _stage(spark: SparkSession, tables: dict[str, DataFrame], root: str, layer: str,
           run_id: str) -> tuple[dict[str, str], dict[str, DataFrame]]:
    paths = {name: sinks.write_version(df, root, layer, name, run_id) for name, df in tables.items()}
    return paths, {name: spark.read.parquet(p) for name, p in paths.items()}


def open_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Register the six gold views of the last valid view-model refresh by name in this session."""
    versions = sinks.published_versions(spark, root)
    views = gold_views.view_gold_layer({name: spark.read.parquet(path) for (layer, name), path in versions.items()
                                        if layer == VIEW_TABLES})
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def refresh_view_model(raw: DataFrame, root: str) -> RefreshResult:
    """Rebuild the view model: bronze, profiling, validated silver, gold views, audits.

    If any silver table breaks a rule (primary key, NOT NULL, range, width)
    no silver table is replaced and no view is republished; the report is
    still written and the result is marked failed.
    """
    spark = raw.sparkSession
    run_id = sinks.new_run_id()
    bronze = _load_bronze(raw, root, run_id)
    paths, staged = _stage(spark, silver.view_silver_layer(bronze), root, "silver", run_id)
    violations = checks.view_silver_violations(staged)
    gold = gold_views.view_gold_layer(staged)
    parts = [_count_rows("bronze", "hr_data", bronze, None)]
    parts += [_count_rows("silver", n, staged[n], violations[n]) for n in staged]
    parts += [_count_rows("gold", n, v, None) for n, v in gold.items()]
    rows = _collected(parts)
    failed = any(r["violations"] for r in rows if r["layer"] == "silver")
    if not failed:
        published = sinks.publish_layers(spark, root, {"silver": paths, VIEW_TABLES: paths})["silver"]
        views = open_views(spark, root)
        fact = views["v_fact_hr_snapshot"]
        sinks.replace_table(audits.audit_view_counts(published["hr_snapshot"], fact), root, "audit",
                            "view_counts", run_id)
        sinks.replace_table(audits.audit_orphan_employees(fact), root, "audit", "orphan_employees", run_id)
        sinks.replace_table(audits.audit_orphan_positions(fact), root, "audit", "orphan_positions", run_id)
        sinks.replace_table(audits.audit_status_conflicts(bronze), root, "audit", "status_conflicts", run_id)
        sinks.replace_table(audits.audit_terminated_without_date(
            published["hr_snapshot"], published["emp"], published["emp_status"]),
            root, "audit", "terminated_without_date", run_id)
    return _finish(spark, root, rows, run_id, "silver" if failed else None)


def refresh_star_model(raw: DataFrame, root: str) -> RefreshResult:
    """Rebuild the surrogate-key model: bronze, profiling, staging silver, seven
    dimensions and a keyed fact, audits.

    Layers are checked whole and in order; the first layer with a violation
    (text wider than declared in silver; repeated business keys or dangling
    surrogate keys in gold) is not published and ends the run, while earlier
    layers stay replaced. The report lists the tables built up to that point.
    """
    run_id = sinks.new_run_id()
    bronze = _load_bronze(raw, root, run_id)
    return _build_star(bronze, bronze, root, run_id)


def refresh_from_csv(records: DataFrame, malformed: DataFrame, root: str) -> RefreshResult:
    """Rebuild the surrogate-key model from loaded CSV records, setting bad ones aside instead of stopping at them.

    All ``records`` become the bronze table. Those that are unfit for the layers above are stored with their reason in
    bronze.quarantined_records, with the ``malformed`` lines of the files, and the model is built from the others. The report has one
    more row for each reason, in layer ``quarantine``.
    """
    spark, run_id = records.sparkSession, sinks.new_run_id()
    bronze = _load_bronze(records, root, run_id)
    accepted, rejected = quarantine.judge_records(bronze)
    lines = malformed.select(F.lit(quarantine.FIELD_COUNT).alias(quarantine.REASON), *[c for c in malformed.columns if c != "fields"])
    stored = sinks.replace_table(rejected.unionByName(lines, allowMissingColumns=True), root, "bronze", "quarantined_records", run_id)
    accepted = spark.read.parquet(sinks.write_version(accepted, root, "bronze", "accepted_records", run_id))
    found = {r[0]: r[1] for r in stored.groupBy(quarantine.REASON).count().collect()}
    return _build_star(bronze, accepted, root, run_id, [Row("quarantine", reason, found.get(reason, 0), 0) for reason in quarantine.REASONS])


def _build_star(bronze: DataFrame, accepted: DataFrame, root: str, run_id: str, more: list[Row] | None = None) -> RefreshResult:
    """Build silver and gold from the ``accepted`` records of ``bronze``; ``more`` rows go to the report."""
    spark = bronze.sparkSession
    paths, staged = _stage(spark, silver.star_silver_layer(accepted), root, "silver", run_id)
    silver_violations = checks.star_silver_violations(staged)
    rows = _collected([_count_rows("bronze", "hr_data", bronze, None),
                       *[_count_rows("silver", n, staged[n], silver_violations[n]) for n in staged]])
    failed = any(r["violations"] for r in rows)
    rows += more or []
    if failed:
        return _finish(spark, root, rows, run_id, "silver")
    published = sinks.publish_layer(spark, root, "silver", paths)

    dim_paths, dims = _stage(spark, star.star_dimensions(published), root, "gold", run_id)
    fact = star.star_fact_snapshot(published["hr_snapshot"], dims)
    fact_path, fact_stored = _stage(spark, {"fact_hr_snapshot": fact}, root, "gold", run_id)
    fact_stored = fact_stored["fact_hr_snapshot"]
    dim_violations = checks.star_dim_violations(dims)
    gold_rows = [_count_rows("gold", n, dims[n], dim_violations[n]) for n in dims]
    gold_rows.append(_count_rows("gold", "fact_hr_snapshot", fact_stored,
                                 checks.star_fact_violations(fact_stored, dims)))
    checked = _collected(gold_rows)
    rows += checked
    if any(r["violations"] for r in checked):
        return _finish(spark, root, rows, run_id, "gold")
    gold_tables = sinks.publish_layer(spark, root, "gold", {**dim_paths, **fact_path})
    fact_pub = gold_tables["fact_hr_snapshot"]
    sinks.replace_table(audits.audit_layer_counts(published["hr_snapshot"], fact_pub), root, "audit",
                        "layer_counts", run_id)
    sinks.replace_table(audits.audit_missing_keys(fact_pub), root, "audit", "missing_keys", run_id)
    sinks.replace_table(audits.audit_manager_gaps(bronze, fact_pub, gold_tables["dim_emp"]), root, "audit",
                        "manager_gaps", run_id)
    return _finish(spark, root, rows, run_id, None)


# --- Reference SQL (DuckDB) ----------------------------------------------------

def _broken_sql(table: str, key: str | None, not_null: list[str], widths: dict[str, int],
                ranges: list[str]) -> str:
    conds = [f"coalesce(length(rtrim({c})) > {w}, false)" for c, w in widths.items()]
    conds += [f"{c} IS NULL" for c in not_null]
    conds += [f"NOT coalesce({r}, true)" for r in ranges]
    if key:
        conds += [f"{key} IS NULL", f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)"]
    return f"(SELECT count(*) FILTER (WHERE {' OR '.join(conds)}) FROM {table})"


_SILVER_TABLES = ["emp", "position", "manager", "department", "recruitment", "performance", "emp_status",
                  "hr_snapshot"]


def _star_report_sql() -> str:
    fk_sql = checks.CHECK_FOREIGN_KEYS_SQL
    cte = fk_sql[:fk_sql.index(" SELECT 'sk_emp'")]
    silver_rows = [f"SELECT 'silver' AS layer, '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
                   f"{_broken_sql(t, None, [], checks.WIDTHS[t], [])} AS violations" for t in _SILVER_TABLES]
    gold_rows = []
    for name, (_, key, _) in star.DIMENSIONS.items():
        gold_rows.append(f"SELECT 'gold' AS layer, '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
                         f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {name} GROUP BY {key} "
                         f"HAVING count(*) > 1)) AS violations")
    gold_rows.append("SELECT 'gold', 'fact_hr_snapshot', (SELECT count(*) FROM fact), CAST(0 AS BIGINT)")
    silver_union = " UNION ALL ".join(silver_rows)
    gold_union = " UNION ALL ".join(gold_rows)
    return (cte + f", silver_report AS ({silver_union}), gold_report AS ({gold_union}) "
            "SELECT 'bronze' AS layer, 'hr_data' AS table_name, (SELECT count(*) FROM hr_data) AS row_count, "
            "CAST(0 AS BIGINT) AS violations UNION ALL SELECT * FROM silver_report UNION ALL "
            "SELECT * FROM gold_report WHERE (SELECT sum(violations) FROM silver_report) = 0")


REFRESH_STAR_MODEL_SQL = _star_report_sql()
