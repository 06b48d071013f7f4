"""Every job as a function of ``(spark, root)``.

``root`` is the folder holding the warehouse tables (``<table>.parquet``). Each
function reads the tables its job needs with their declared schemas and
returns the job's DataFrame; parameters such as ``as_of`` keep their defaults
unless given as keywords.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import schemas
from workforce.functions import DEFAULT_AS_OF
from workforce.operators.keys import load_id_of, load_id_range
from workforce.plans import extracts, loads, maintenance, model, quality, runs, warehouse
from workforce.plans.reports import attrition, compensation, drivers, engagement, headcount, history, movement, performance
from workforce.plans.warehouse import write_table
from workforce.schemas import DEPARTMENT_HISTORY, DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT, STAGING
from workforce.session import scratch_path
from workforce.sources.tables import read_table, read_tables, table_path

Job = Callable[..., DataFrame]


def _job(fn: Callable[..., DataFrame], *tables: str) -> Job:
    """Bind a DataFrame function to the tables it reads, in argument order."""

    def run(spark: SparkSession, root: str, **params) -> DataFrame:
        return fn(*[read_table(spark, root, t) for t in tables], **params)

    run.__name__ = fn.__name__
    run.__qualname__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


# Trends, cohorts, ranking and scoring
rolling_attrition = _job(attrition.rolling_attrition, RETENTION_FACT)
role_performance_rank = _job(performance.role_performance_rank, PERFORMANCE_FACT, DIM_EMPLOYEE)
cohort_retention = _job(attrition.cohort_retention, DIM_EMPLOYEE, RETENTION_FACT)
attrition_risk_score = _job(attrition.attrition_risk_score, DIM_EMPLOYEE, PERFORMANCE_FACT, STAGING)
performance_trend = _job(performance.performance_trend, PERFORMANCE_FACT)
longest_tenure = _job(headcount.longest_tenure, STAGING)
monthly_new_hires = _job(headcount.monthly_new_hires, STAGING)
distance_attrition_corr = _job(attrition.distance_attrition_corr, STAGING)
rolling_avg_exits = _job(attrition.rolling_avg_exits, RETENTION_FACT)

# Attrition rates
attrition_by_dept_gender = _job(attrition.attrition_by_dept_gender, DIM_EMPLOYEE, RETENTION_FACT)
attrition_by_overtime = _job(attrition.attrition_by_overtime, STAGING)
attrition_by_marital = _job(attrition.attrition_by_marital, STAGING)
attrition_by_field = _job(attrition.attrition_by_field, STAGING)
attrition_by_role_tenure = _job(attrition.attrition_by_role_tenure, STAGING)

# Grouped means and totals
performance_by_dept_role = _job(performance.performance_by_dept_role, PERFORMANCE_FACT, DIM_EMPLOYEE)
top_departments = _job(performance.top_departments, PERFORMANCE_FACT, DIM_EMPLOYEE)
performance_by_tenure = _job(performance.performance_by_tenure, PERFORMANCE_FACT, STAGING)
income_by_dept_role = _job(compensation.income_by_dept_role, STAGING)
worklife_by_dept = _job(engagement.worklife_by_dept, STAGING)
distance_by_dept = _job(engagement.distance_by_dept, STAGING)
income_by_marital = _job(compensation.income_by_marital, STAGING)
involvement_by_dept = _job(engagement.involvement_by_dept, STAGING)
hourly_rate_by_role = _job(compensation.hourly_rate_by_role, STAGING)
stock_options_by_dept = _job(compensation.stock_options_by_dept, STAGING)
training_by_dept = _job(engagement.training_by_dept, STAGING)
salary_hike_by_dept = _job(compensation.salary_hike_by_dept, STAGING)
relationship_by_dept = _job(engagement.relationship_by_dept, STAGING)
distance_by_overtime = _job(engagement.distance_by_overtime, STAGING)
promotion_gap_by_dept = _job(headcount.promotion_gap_by_dept, STAGING)
experience_by_dept = _job(headcount.experience_by_dept, STAGING)
role_years_by_dept = _job(headcount.role_years_by_dept, STAGING)
manager_years_by_dept = _job(headcount.manager_years_by_dept, STAGING)
training_by_attrition = _job(engagement.training_by_attrition, STAGING)
daily_rate_by_dept = _job(compensation.daily_rate_by_dept, STAGING)
hourly_rate_by_marital = _job(compensation.hourly_rate_by_marital, STAGING)
job_satisfaction_by_dept = _job(engagement.job_satisfaction_by_dept, STAGING)
salary_hike_by_field = _job(compensation.salary_hike_by_field, STAGING)
rating_by_dept = _job(performance.rating_by_dept, STAGING)

# Headcounts and distributions
score_distribution = _job(performance.score_distribution, PERFORMANCE_FACT)
count_by_field = _job(headcount.count_by_field, STAGING)
count_by_job_satisfaction = _job(engagement.count_by_job_satisfaction, STAGING)
count_by_dept_level = _job(headcount.count_by_dept_level, STAGING)
count_by_travel = _job(headcount.count_by_travel, STAGING)
count_by_environment = _job(engagement.count_by_environment, STAGING)
count_by_marital_attrition = _job(attrition.count_by_marital_attrition, STAGING)
count_by_stock_level = _job(headcount.count_by_stock_level, STAGING)
count_by_gender_role = _job(headcount.count_by_gender_role, STAGING)
count_by_education_attrition = _job(attrition.count_by_education_attrition, STAGING)
count_by_stock_attrition = _job(attrition.count_by_stock_attrition, STAGING)
count_by_travel_attrition = _job(attrition.count_by_travel_attrition, STAGING)

# Sketches
approx_headcount_by_dept_role = _job(performance.approx_headcount_by_dept_role, PERFORMANCE_FACT, DIM_EMPLOYEE)

# Workforce movement
active_headcount_by_month = _job(movement.active_headcount_by_month, RETENTION_FACT)
department_transfers = _job(movement.department_transfers, STAGING, DIM_EMPLOYEE)
exit_tenure_distribution = _job(movement.exit_tenure_distribution, STAGING)
rehire_rate_by_department = _job(movement.rehire_rate_by_department, RETENTION_FACT, DEPARTMENT_HISTORY)

# Staff history
turnover_by_department = _job(history.turnover_by_department, RETENTION_FACT, DEPARTMENT_HISTORY)
reconcile_attrition_records = _job(history.reconcile_attrition_records, STAGING, RETENTION_FACT)


def build_employee_months(spark: SparkSession, root: str, target: str | None = None, **params) -> DataFrame:
    """One row per employee and month on staff, stored by month (see ``history.employee_months``)."""
    months = history.employee_months(*read_tables(spark, root, RETENTION_FACT, DEPARTMENT_HISTORY, PERFORMANCE_FACT), **params)
    path = table_path(_target(spark, target, "employee-months"), "employee_months")
    months.write.partitionBy("month").parquet(path)
    return spark.read.schema(months.schema).parquet(path).select(*months.columns)


# Drivers of attrition, pay gaps and promotions
attrition_hotspots = _job(drivers.attrition_hotspots, STAGING)
attrition_hazard_ratios = _job(drivers.attrition_hazard_ratios, STAGING)
attrition_drivers = _job(attrition.attrition_drivers, STAGING)
gender_pay_gap = _job(compensation.gender_pay_gap, STAGING)
score_trend_around_promotion = _job(performance.score_trend_around_promotion, PERFORMANCE_FACT, STAGING)


# --------------------------------------------------------------------------
# Loads. Each writes what it produces under ``target`` (a fresh folder under
# the session's checkpoint directory when not given) and returns it read back.


def _target(spark: SparkSession, target: str | None, label: str) -> str:
    return target if target is not None else scratch_path(spark, label)


def _persist(spark: SparkSession, df: DataFrame, table: str, target: str, mode: str = "errorifexists") -> DataFrame:
    path = table_path(target, table)
    write_table(df, table, path, mode)
    return spark.read.schema(schemas.schema_of(table)).parquet(path).select(*schemas.columns_of(table))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """The staging extract as delivered, coerced to the declared staging columns."""
    return loads.conform_schema(spark.read.parquet(table_path(root, STAGING)), STAGING)


def load_dim_employee(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The employee dimension with unseen staging employees appended, written as a new version."""
    stg, emp = read_table(spark, root, STAGING), read_table(spark, root, DIM_EMPLOYEE)
    out = loads.load_dim_employee(stg, emp)
    return _persist(spark, out, DIM_EMPLOYEE, _target(spark, target, "dim-employee"))


def load_dim_time(
    spark: SparkSession, root: str, start=loads.DEFAULT_CALENDAR_START, end=loads.DEFAULT_CALENDAR_END,
    target: str | None = None,
) -> DataFrame:
    """The calendar with every missing day of [start, end] added, written as a new version."""
    out = loads.load_dim_time(read_table(spark, root, DIM_TIME), start, end)
    return _persist(spark, out, DIM_TIME, _target(spark, target, "dim-time"))


def _appended(spark: SparkSession, df: DataFrame, table: str, key: str, load_id: int, target: str) -> DataFrame:
    """Append a load's fact rows (partitioned by date) and return that load's rows."""
    stored = _persist(spark, df, table, target, mode="append")
    return stored.where(F.col(key).between(*load_id_range(load_id)))


def _next_load_id(spark: SparkSession, table: str, key: str, *folders: str) -> int:
    """The load id after the highest one whose ids a table uses in any of the folders."""
    highest = 0
    for folder in folders:
        try:
            stored = spark.read.schema(schemas.schema_of(table)).parquet(table_path(folder, table))
        except AnalysisException:  # nothing stored there yet
            continue
        highest = max(highest, stored.agg(F.max(key)).first()[0] or 0)
    return load_id_of(highest) + 1


def load_performance_fact(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, load_id: int | None = None, target: str | None = None
) -> DataFrame:
    """The score rows one load appends, stored by date_key under ``target``.

    Without a ``load_id``, the load takes the next one that is free.
    """
    target = _target(spark, target, "perf")
    load_id = load_id or _next_load_id(spark, PERFORMANCE_FACT, "perf_id", root, target)
    rows = loads.load_performance_fact(read_table(spark, root, STAGING), as_of, load_id)
    return _appended(spark, rows, PERFORMANCE_FACT, "perf_id", load_id, target)


def load_retention_fact(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, load_id: int | None = None, target: str | None = None
) -> DataFrame:
    """The hire/exit rows one load appends, stored by event_date under ``target``.

    Without a ``load_id``, the load takes the next one that is free.
    """
    target = _target(spark, target, "ret")
    load_id = load_id or _next_load_id(spark, RETENTION_FACT, "event_id", root, target)
    rows = loads.load_retention_fact(read_table(spark, root, STAGING), as_of, load_id)
    return _appended(spark, rows, RETENTION_FACT, "event_id", load_id, target)


def backfill_hire_date(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """The employee dimension with missing hire dates estimated, written as a new version."""
    out = loads.backfill_hire_date(read_table(spark, root, DIM_EMPLOYEE), read_table(spark, root, STAGING), as_of)
    return _persist(spark, out, DIM_EMPLOYEE, _target(spark, target, "dim-employee"))


def assign_fact_keys(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, load_id: int = 1) -> DataFrame:
    """The score rows of a load, keyed with retry-stable 64-bit ids."""
    return loads.fact_rows_for_keys(read_table(spark, root, STAGING), as_of, load_id)


# --------------------------------------------------------------------------
# Upkeep


def purge_former_employees(spark: SparkSession, root: str, left_before=maintenance.LEFT_BEFORE, target: str | None = None) -> DataFrame:
    """Every table without the employees who left before a day; returns the rows removed and left."""
    names = (STAGING, DIM_EMPLOYEE, PERFORMANCE_FACT, RETENTION_FACT, DEPARTMENT_HISTORY)
    tables = dict(zip(names, read_tables(spark, root, *names)))
    return maintenance.purge_former_employees(spark, tables, _target(spark, target, "purge"), left_before)


def remove_repeated_loads(spark: SparkSession, root: str, reload_dates=maintenance.RELOAD_DATES, target: str | None = None) -> DataFrame:
    """Both facts without the rows that repeated loads added; returns the removed rows."""
    facts = read_tables(spark, root, PERFORMANCE_FACT, RETENTION_FACT)
    return maintenance.remove_repeated_loads(*facts, _target(spark, target, "repaired"), reload_dates)


def update_department_history(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """The department history with the moves that the staging extract shows."""
    tables = read_tables(spark, root, DEPARTMENT_HISTORY, STAGING)
    return maintenance.update_department_history(*tables, _target(spark, target, "departments"), as_of)


def clean_staging_extract(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The extract with one spelling for each value and without repeated rows, stored for the reports."""
    return extracts.clean_staging_extract(read_table(spark, root, STAGING), _target(spark, target, "cleaned"))


def publish_anonymous_extract(spark: SparkSession, root: str, k: int = 10, target: str | None = None) -> DataFrame:
    """The extract for sharing: no employee ids, and everyone like at least ``k - 1`` others."""
    return extracts.publish_anonymous_extract(read_table(spark, root, STAGING), _target(spark, target, "shared"), k)


# --------------------------------------------------------------------------
# Quality

check_missing_hire_dates = _job(quality.check_missing_hire_dates, DIM_EMPLOYEE)
check_missing_gender = _job(quality.check_missing_gender, DIM_EMPLOYEE)
check_invalid_departments = _job(quality.check_invalid_departments, DIM_EMPLOYEE)
check_primary_key = _job(quality.check_primary_key, *schemas.TABLE_NAMES)
check_not_null = _job(quality.check_not_null, *schemas.TABLE_NAMES)
check_foreign_key = _job(quality.check_foreign_key, PERFORMANCE_FACT, RETENTION_FACT, DIM_EMPLOYEE, DIM_TIME)
check_score_range = _job(quality.check_score_range, PERFORMANCE_FACT)
check_string_length = _job(quality.check_string_length, STAGING, DIM_EMPLOYEE, RETENTION_FACT)


def quarantine_staging_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split the extract into loadable and rejected rows; returns all rows with their reasons."""
    return runs.quarantine_and_split(read_table(spark, root, STAGING), _target(spark, target, "quarantine"))


def run_quality_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every data-quality check over the five tables, written as one report."""
    tables = dict(zip(schemas.TABLE_NAMES, read_tables(spark, root, *schemas.TABLE_NAMES)))
    return runs.run_quality_report(tables, _target(spark, target, "quality"))


def run_all_reports(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, target: str | None = None, names: Sequence[str] | None = None
) -> DataFrame:
    """All fifty analyses, each written as its own table; returns report_name, row_count."""
    tables = dict(zip(schemas.TABLE_NAMES, read_tables(spark, root, *schemas.TABLE_NAMES)))
    return runs.run_all_reports(spark, tables, _target(spark, target, "reports"), as_of, names=names)


def build_warehouse(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, load_id: int = 1, target: str | None = None,
    staging: DataFrame | None = None,
) -> DataFrame:
    """One full load over the tables in ``root``, written as a load folder under ``target``."""
    return warehouse.build_warehouse(spark, root, _target(spark, target, "warehouse"), as_of, load_id, staging)


# --------------------------------------------------------------------------
# Model

attrition_risk_model = _job(model.attrition_risk_model, STAGING)
