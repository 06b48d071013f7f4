"""Physical plans: native expressions only, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from workforce import jobs
from workforce.functions import DEFAULT_AS_OF
from workforce.plans import loads, quality, warehouse
from workforce.plans.reports import history
from workforce.schemas import DEPARTMENT_HISTORY, DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT, STAGING
from workforce.sources.tables import read_tables, table_path

REPORTS = [
    jobs.rolling_attrition, jobs.role_performance_rank, jobs.cohort_retention, jobs.attrition_risk_score,
    jobs.performance_trend, jobs.performance_by_dept_role, jobs.attrition_by_dept_gender, jobs.top_departments,
    jobs.longest_tenure, jobs.monthly_new_hires, jobs.performance_by_tenure, jobs.attrition_by_overtime,
    jobs.worklife_by_dept, jobs.distance_attrition_corr, jobs.rolling_avg_exits, jobs.check_foreign_key,
    jobs.check_primary_key, jobs.check_string_length, jobs.approx_headcount_by_dept_role,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_no_python_and_no_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_two_column_report_reads_two_columns(spark, sf001):
    text = plan_text(jobs.worklife_by_dept(spark, sf001))
    assert "ReadSchema: struct<Department:string,WorkLifeBalance:int>" in text or (
        "struct<Department:string,WorkLifeBalance:int>" in text
    )


@pytest.mark.parametrize("job", [jobs.role_performance_rank, jobs.attrition_risk_score, jobs.performance_trend])
def test_date_filter_reaches_the_scan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_key)" in text


def test_exit_filter_reaches_the_scan(spark, sf001):
    assert "EqualTo(event_type,exit)" in plan_text(jobs.rolling_attrition(spark, sf001))


PER_EMPLOYEE = [
    jobs.role_performance_rank, jobs.cohort_retention, jobs.attrition_risk_score, jobs.performance_by_dept_role,
    jobs.attrition_by_dept_gender, jobs.top_departments, jobs.performance_by_tenure, jobs.approx_headcount_by_dept_role,
    jobs.score_trend_around_promotion, jobs.department_transfers,
]


@pytest.mark.parametrize("job", PER_EMPLOYEE, ids=[j.__name__ for j in PER_EMPLOYEE])
def test_employees_are_never_broadcast(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    joins = [line for line in text.splitlines() if "BroadcastHashJoin" in line and "employee_id" in line]
    assert not joins


def test_a_load_broadcasts_no_employees(spark, sf001):
    staging, employees = read_tables(spark, sf001, STAGING, DIM_EMPLOYEE)
    loaded = loads.load_dim_employee(staging, employees)
    for df in (loaded, loads.backfill_hire_date(loaded, staging), quality.quarantine_staging_rows(staging)):
        assert "BroadcastHashJoin" not in plan_text(df)


def test_a_resumed_load_broadcasts_no_employees(spark, sf001, tmp_path):
    names = (STAGING, DIM_EMPLOYEE, DIM_TIME)
    current = dict(zip(names, read_tables(spark, sf001, *names)))
    warehouse.write_table(current[STAGING], STAGING, table_path(str(tmp_path), STAGING))
    accepted = read_tables(spark, str(tmp_path), STAGING)[0]
    planned = warehouse.planned_tables(accepted, current, DEFAULT_AS_OF, 1)
    assert "BroadcastHashJoin" not in plan_text(planned[DIM_EMPLOYEE])


def test_a_load_broadcasts_no_long_calendar(spark, sf001):
    employees, days, scores = read_tables(spark, sf001, DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT)
    checks = warehouse._orphans(scores, PERFORMANCE_FACT, "date_key", employees, days)
    assert not any("BroadcastExchange" in plan_text(df) for df in checks)
    assert "GreaterThanOrEqual(date_key,2025-01-01), LessThanOrEqual(date_key,2025-12-31)" in plan_text(loads.added_days(days))


def test_scores_are_dealt_out_before_they_are_added_up(spark, sf001):
    text = plan_text(jobs.score_trend_around_promotion(spark, sf001))
    assert text.rindex("partial_sum(performance_score") < text.index("REPARTITION_BY_NUM")
    assert "hashpartitioning(employee_id#" in text and ", month#" not in "".join(x for x in text.splitlines() if "Exchange" in x)


def test_months_on_staff_are_listed_after_the_last_exchange(spark, sf001):
    months = history.employee_months(*read_tables(spark, sf001, RETENTION_FACT, DEPARTMENT_HISTORY, PERFORMANCE_FACT))
    text = plan_text(months)
    assert text.index("Generate explode") < text.index("Exchange")


def test_turnover_counts_spans_before_listing_months(spark, sf001):
    text = plan_text(jobs.turnover_by_department(spark, sf001))
    assert text.rindex("Generate explode") < text.index("Window")
