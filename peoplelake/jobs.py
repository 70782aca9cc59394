"""Runnable jobs: each reads the input tables from a folder and returns a DataFrame.

Every function here takes ``(spark, tables_dir)``, where ``tables_dir`` holds
the inputs as ``<name>.parquet``, and composes the DataFrame functions of
``peoplelake.plans``. Nothing is collected to the driver; the caller decides
whether to show, write or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peoplelake.plans import analytics, audits, changes, checks, clean, current, gold_views, hierarchy, people, periods, profile, reconcile, silver, star, workforce
from peoplelake.session import warehouse_root
from peoplelake.sources import csv, sinks
from peoplelake.sources.parts import PartStore
from peoplelake.sources.tables import read_all_changes, read_changes, read_csv_lines, read_extract, read_prior_dim_emp, table_path

# Spot-check parameters of the lookup audits.
LOOKUP_EMPLOYEE_IDS = [10001, 10002, 10003, 10004, 10005, 10006, 10007, 10008]
LOOKUP_MANAGER_NAME = "Sarjor Orstripel"


# --- silver, view model -----------------------------------------------------

def silver_emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_emp(read_extract(spark, tables_dir))


def silver_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_position(read_extract(spark, tables_dir))


def silver_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_manager(read_extract(spark, tables_dir))


def silver_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_department(read_extract(spark, tables_dir))


def silver_recruitment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_recruitment(read_extract(spark, tables_dir))


def silver_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_performance(read_extract(spark, tables_dir))


def silver_emp_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_emp_status(read_extract(spark, tables_dir))


def silver_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.silver_snapshot(read_extract(spark, tables_dir))


# --- silver, surrogate-key model --------------------------------------------

def staging_emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.staging_emp(read_extract(spark, tables_dir))


def staging_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.staging_position(read_extract(spark, tables_dir))


def staging_emp_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.staging_emp_status(read_extract(spark, tables_dir))


def staging_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.staging_snapshot(read_extract(spark, tables_dir))


# --- gold, view model ---------------------------------------------------------

def _view_gold(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return gold_views.view_gold_layer(silver.view_silver_layer(read_extract(spark, tables_dir)))


def view_dim_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view_gold(spark, tables_dir)["v_dim_employee"]


def view_dim_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view_gold(spark, tables_dir)["v_dim_position"]


def view_dim_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view_gold(spark, tables_dir)["v_dim_manager"]


def view_dim_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view_gold(spark, tables_dir)["v_dim_performance"]


def view_dim_recruitment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _view_gold(spark, tables_dir)["v_dim_recruitment"]


def view_fact_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    layer = silver.view_silver_layer(read_extract(spark, tables_dir))
    return gold_views.view_gold_layer(layer, sinks.stored)["v_fact_hr_snapshot"]


# --- gold, surrogate-key model ----------------------------------------------

def _star_dims(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Silver tables and dimensions; the small ones are stored, so that Spark broadcasts them to the fact."""
    layer = silver.star_silver_layer(read_extract(spark, tables_dir))
    dims = star.star_dimensions(layer)
    return layer, dims | {name: sinks.stored(dims[name]) for name in star.SMALL_DIMENSIONS}


def _star_dim(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    table, _, sk = star.DIMENSIONS[name]
    layer = silver.star_silver_layer(read_extract(spark, tables_dir))
    return star.star_dimension(layer[table], sk)


def star_dim_emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star_dim(spark, tables_dir, "dim_emp")


def star_dim_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star_dim(spark, tables_dir, "dim_position")


def star_dim_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star_dim(spark, tables_dir, "dim_manager")


def star_dim_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star_dim(spark, tables_dir, "dim_department")


def star_dim_recruitment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star_dim(spark, tables_dir, "dim_recruitment")


def star_dim_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star_dim(spark, tables_dir, "dim_performance")


def star_dim_emp_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star_dim(spark, tables_dir, "dim_emp_status")


def _star(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """Silver tables, dimensions and the fact without row numbers, which few readers need."""
    layer, dims = _star_dims(spark, tables_dir)
    return layer, dims, star.keyed_snapshot(layer["hr_snapshot"], dims)


def star_fact_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    layer, dims = _star_dims(spark, tables_dir)
    return star.star_fact_snapshot(layer["hr_snapshot"], dims)


# --- audits -------------------------------------------------------------------

def audit_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    layer = silver.view_silver_layer(read_extract(spark, tables_dir))
    gold = gold_views.view_gold_layer(layer, sinks.stored)
    return audits.audit_view_counts(layer["hr_snapshot"], gold["v_fact_hr_snapshot"])


def audit_orphan_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_orphan_employees(view_fact_snapshot(spark, tables_dir))


def audit_orphan_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_orphan_positions(view_fact_snapshot(spark, tables_dir))


def audit_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_status_conflicts(read_extract(spark, tables_dir))


def audit_terminated_without_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    layer = silver.view_silver_layer(read_extract(spark, tables_dir))
    return audits.audit_terminated_without_date(layer["hr_snapshot"], layer["emp"], layer["emp_status"])


def audit_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    layer, _, fact = _star(spark, tables_dir)
    return audits.audit_layer_counts(layer["hr_snapshot"], fact)


def audit_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.audit_missing_keys(star_fact_snapshot(spark, tables_dir))


def audit_manager_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, dims, fact = _star(spark, tables_dir)
    return audits.audit_manager_gaps(read_extract(spark, tables_dir), fact, dims["dim_emp"])


def lookup_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshot = silver.staging_snapshot(read_extract(spark, tables_dir))
    return audits.lookup_employees(snapshot, LOOKUP_EMPLOYEE_IDS)


def lookup_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.lookup_manager(silver.silver_manager(read_extract(spark, tables_dir)), LOOKUP_MANAGER_NAME)


def lookup_direct_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.lookup_direct_reports(read_extract(spark, tables_dir), LOOKUP_MANAGER_NAME)


# --- column cleaning ------------------------------------------------------------

def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_text(read_extract(spark, tables_dir))


def clean_person_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_person_names(read_extract(spark, tables_dir))


def fill_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.fill_recruitment_source(read_extract(spark, tables_dir))


def cast_int_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cast_int_keys(read_extract(spark, tables_dir))


def cast_float_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cast_float_keys(read_extract(spark, tables_dir))


def cast_decimal_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cast_decimal_measures(read_extract(spark, tables_dir))


def cast_int_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cast_int_measures(read_extract(spark, tables_dir))


def cast_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cast_dates(read_extract(spark, tables_dir))


def decode_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.decode_codes(read_extract(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.load_audit(read_extract(spark, tables_dir))


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.approx_distinct_profile(read_extract(spark, tables_dir))


# --- profiling ----------------------------------------------------------------------

def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_report(read_extract(spark, tables_dir))


def profile_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_duplicate_ids(read_extract(spark, tables_dir))


def profile_duplicate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_duplicate_names(read_extract(spark, tables_dir))


def profile_orphan_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_orphan_managers(read_extract(spark, tables_dir))


def profile_missing_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.MISSING_NAME)


def profile_missing_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.MISSING_DEPARTMENT)


def profile_missing_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.MISSING_POSITION)


def profile_missing_manager(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.MISSING_MANAGER)


def profile_invalid_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.INVALID_SALARY)


def profile_invalid_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.INVALID_ENGAGEMENT)


def profile_invalid_satisfaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.INVALID_SATISFACTION)


def profile_negative_absences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.NEGATIVE_ABSENCES)


def profile_negative_days_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.NEGATIVE_DAYS_LATE)


def profile_invalid_hire_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.INVALID_HIRE_DATE)


def profile_invalid_termination_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.INVALID_TERMINATION_DATE)


def profile_missing_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profile_row_check(read_extract(spark, tables_dir), profile.MISSING_PERFORMANCE)


# --- table rules ----------------------------------------------------------------------

def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_primary_key(silver.view_silver_layer(read_extract(spark, tables_dir)))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_not_null(silver.view_silver_layer(read_extract(spark, tables_dir)))


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_ranges(silver.silver_snapshot(read_extract(spark, tables_dir)))


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_lengths(silver.view_silver_layer(read_extract(spark, tables_dir)))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    layer = silver.star_silver_layer(read_extract(spark, tables_dir))
    # Business-key uniqueness does not depend on the surrogate numbering.
    dims = {name: layer[table].distinct() for name, (table, _, _) in star.DIMENSIONS.items()}
    return checks.check_unique(dims)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, dims, fact = _star(spark, tables_dir)
    return checks.check_foreign_keys(fact, dims)


# --- analytics ------------------------------------------------------------------------

def headcount_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_extract(spark, tables_dir)
    return analytics.headcount_by_department(raw, silver.silver_department(raw))


def tenure_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active employees' average and median tenure per department, at the extract's own date."""
    return analytics.tenure_by_department(read_extract(spark, tables_dir))


def turnover_by_recruitment_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.turnover_by_recruitment_source(read_extract(spark, tables_dir))


def salary_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.salary_by_position(silver.silver_snapshot(read_extract(spark, tables_dir)))


def engagement_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.engagement_by_department(read_extract(spark, tables_dir))


def manager_span_of_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_extract(spark, tables_dir)
    return analytics.manager_span_of_control(raw, silver.silver_manager(raw))


def salary_quantiles_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.salary_quantiles_by_department(silver.staging_snapshot(read_extract(spark, tables_dir)))


def headcount_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active employees, managers and pay by department, position and state, with all subtotals."""
    return workforce.headcount_totals(read_extract(spark, tables_dir))


def retention_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of hires of each position who are still employed after any length of service."""
    return workforce.retention_curves(read_extract(spark, tables_dir))


def pay_equity_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active employee's salary against what position, state and service predict."""
    return workforce.pay_equity_review(read_extract(spark, tables_dir))


def anonymised_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey and pay data that no one can be picked out of, stored as gold.anonymised_extract."""
    released = workforce.anonymised_extract(read_extract(spark, tables_dir))
    return sinks.replace_table(released, warehouse_root(spark), "gold", "anonymised_extract")


def month_end_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring gold.month_end_snapshot up to date, replacing only months that changed, and return it."""
    root = warehouse_root(spark)
    store = PartStore(spark, f"{sinks.layer_location(root, 'gold')}/month_end")
    snapshots = periods.month_end_snapshots(read_extract(spark, tables_dir), read_changes(spark, tables_dir))
    schema = periods.store_months(store, snapshots)
    return store.register(periods.SNAPSHOT, schema, root, "gold", periods.SNAPSHOT).select(*snapshots.columns)


def reporting_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who reported to whom and when, with the manager's position and status at the time."""
    return periods.reporting_periods(read_extract(spark, tables_dir), read_all_changes(spark, tables_dir))


def payroll_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed each department's payroll in each month."""
    return periods.payroll_bridge(read_extract(spark, tables_dir), read_all_changes(spark, tables_dir))


def terminations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.terminations_by_month(read_changes(spark, tables_dir))


def reporting_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.reporting_levels(read_extract(spark, tables_dir))


def org_subtree_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.org_subtree_headcount(read_extract(spark, tables_dir))


# --- storage, change extracts -----------------------------------------------------------

def replace_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the extract as bronze.hr_data (a new version) and read it back."""
    return sinks.replace_table(read_extract(spark, tables_dir), warehouse_root(spark), "bronze", "hr_data")


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sinks.publish_views(_view_gold(spark, tables_dir))


def merge_delta_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored table of current records, silver.current_employee, up to date and return it."""
    root = warehouse_root(spark)
    store = PartStore(spark, f"{sinks.layer_location(root, 'silver')}/current_employee")
    records = current.refresh_records(store, read_extract(spark, tables_dir), read_changes(spark, tables_dir))
    store.register(current.RECORDS, current.RECORD_SCHEMA, root, "silver", "current_employee")
    return records


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = changes.employee_history(read_changes(spark, tables_dir))
    return sinks.replace_table(history, warehouse_root(spark), "silver", "employee_history")


def merge_dim_emp_stable_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = changes.merge_dim_emp(read_prior_dim_emp(spark, tables_dir), read_extract(spark, tables_dir))
    return sinks.replace_table(merged, warehouse_root(spark), "gold", "dim_emp_stable")


def ingest_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV extract into bronze.hr_data, quarantining malformed records.

    Stores the loaded rows, their row and column counts and the rejected lines (with
    file name and line number) as new table versions and returns the loaded table.
    """
    return _store_csv(*csv.parse_csv_lines(read_csv_lines(spark, tables_dir)))


def _store_csv(records: DataFrame, rejected: DataFrame) -> DataFrame:
    root, run_id = warehouse_root(records.sparkSession), sinks.new_run_id()
    sinks.replace_table(rejected, root, "bronze", "hr_data_quarantine", run_id)
    loaded = sinks.replace_table(records, root, "bronze", "hr_data", run_id)
    sinks.replace_table(clean.load_audit(loaded), root, "audit", "load_audit", run_id)
    return loaded


def reconcile_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose record in the delivered CSV extract is not what the last extract and the changes lead to."""
    delivered, _ = csv.parse_csv_lines(read_csv_lines(spark, tables_dir))
    return reconcile.reconcile_extract(delivered, read_extract(spark, tables_dir), read_changes(spark, tables_dir))


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.assign_surrogate_keys(read_extract(spark, tables_dir))


def duplicate_person_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.duplicate_person_candidates(read_extract(spark, tables_dir))


def refresh_view_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the view-model refresh over the extract and return its report."""
    from peoplelake.plans import refresh
    return refresh.refresh_view_model(read_extract(spark, tables_dir), warehouse_root(spark)).report


def daily_csv_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the CSV files, set bad records aside, rebuild the surrogate-key model and return the row counts of all tables.

    A layer that fails its rules ends the run with an error; layers before it are replaced.
    """
    from peoplelake.plans import refresh
    result = refresh.refresh_from_csv(*csv.parse_csv_lines(read_csv_lines(spark, tables_dir)), warehouse_root(spark))
    if not result.ok:
        raise RuntimeError(f"the {result.failed_layer} layer breaks its rules; see audit.refresh_report")
    return result.report.drop("violations")


def refresh_star_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the surrogate-key-model refresh over the extract and return its report."""
    from peoplelake.plans import refresh
    return refresh.refresh_star_model(read_extract(spark, tables_dir), warehouse_root(spark)).report


# --- streaming ----------------------------------------------------------------------------

def stream_delta_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the change extracts as a stream into a deduplicated change log."""
    from peoplelake.streaming import delta_ingest
    return delta_ingest.ingest_changes(spark, table_path(tables_dir, "hr_delta"))


def stream_wide_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide snapshot view over the full extract, kept current by the change extracts as a stream."""
    from peoplelake.streaming import wide_view
    return wide_view.follow_changes(read_extract(spark, tables_dir), table_path(tables_dir, "hr_delta"))


def stream_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the fifteen-check profile current over the change extracts."""
    from peoplelake.streaming import profile_stream
    return profile_stream.profile_changes(spark, table_path(tables_dir, "hr_delta"))


def similar_person_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids that may be one person whose name was typed differently."""
    every = read_extract(spark, tables_dir).unionByName(read_all_changes(spark, tables_dir).drop("extract_date", "received_at"))
    return people.similar_person_candidates(every)


def attrition_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on non-held-out employees and score every employee's risk of leaving."""
    from peoplelake.plans import attrition
    return attrition.attrition_risk(read_extract(spark, tables_dir))


def department_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between departments found in the change extracts."""
    return changes.department_transfers(read_changes(spark, tables_dir))


def salary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary changes found in the change extracts."""
    return changes.salary_changes(read_changes(spark, tables_dir))


def profile_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen data-quality check counts per extract date of the change extracts."""
    return profile.profile_trend(read_changes(spark, tables_dir), read_extract(spark, tables_dir))


def manager_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of manager found in the change extracts."""
    return changes.manager_changes(read_changes(spark, tables_dir))


def active_headcount_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active headcount per department from the full extract on, whenever the change extracts alter it."""
    return changes.active_headcount_changes(
        changes.with_full_extract(read_extract(spark, tables_dir), read_changes(spark, tables_dir)))


def load_csv_extract(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load CSV extract files (with a header line) into bronze.hr_data.

    Malformed records go to bronze.hr_data_quarantine with their file name;
    returns the loaded table. Quoted line breaks are accepted, which makes
    Spark read each file in one task.
    """
    return _store_csv(*csv.read_csv_files(spark, csv_dir, multi_line=True))
