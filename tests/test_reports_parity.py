"""Every report against the SQL that states its result, on two sample folders.

The SQL runs in DuckDB over the same Parquet files. Rounding in the SQL is
exact integer arithmetic, so a match also checks the half-away-from-zero
rounding of means and rates.
"""

from __future__ import annotations

import pytest

from tests.parity import assert_same, duck_connection, rows_of_spark, rows_of_sql
from workforce import jobs
from workforce.plans.reports import attrition as A
from workforce.plans.reports import compensation as C
from workforce.plans.reports import engagement as E
from workforce.plans.reports import headcount as H
from workforce.plans.reports import history as S
from workforce.plans.reports import movement as M
from workforce.plans.reports import performance as P

# (job, SQL, whether the SQL fixes the row order)
CASES = [
    (jobs.rolling_attrition, A.ROLLING_ATTRITION_SQL, True),
    (jobs.rolling_avg_exits, A.ROLLING_AVG_EXITS_SQL, True),
    (jobs.cohort_retention, A.COHORT_RETENTION_SQL, True),
    (jobs.attrition_risk_score, A.ATTRITION_RISK_SCORE_SQL, False),
    (jobs.attrition_by_dept_gender, A.ATTRITION_BY_DEPT_GENDER_SQL, True),
    (jobs.attrition_by_overtime, A.ATTRITION_BY_OVERTIME_SQL, True),
    (jobs.attrition_by_marital, A.ATTRITION_BY_MARITAL_SQL, True),
    (jobs.attrition_by_field, A.ATTRITION_BY_FIELD_SQL, True),
    (jobs.attrition_by_role_tenure, A.ATTRITION_BY_ROLE_TENURE_SQL, True),
    (jobs.count_by_marital_attrition, A.COUNT_BY_MARITAL_ATTRITION_SQL, True),
    (jobs.count_by_education_attrition, A.COUNT_BY_EDUCATION_ATTRITION_SQL, True),
    (jobs.count_by_stock_attrition, A.COUNT_BY_STOCK_ATTRITION_SQL, True),
    (jobs.count_by_travel_attrition, A.COUNT_BY_TRAVEL_ATTRITION_SQL, True),
    (jobs.distance_attrition_corr, A.DISTANCE_ATTRITION_CORR_SQL, True),
    (jobs.income_by_dept_role, C.INCOME_BY_DEPT_ROLE_SQL, True),
    (jobs.income_by_marital, C.INCOME_BY_MARITAL_SQL, True),
    (jobs.hourly_rate_by_role, C.HOURLY_RATE_BY_ROLE_SQL, True),
    (jobs.stock_options_by_dept, C.STOCK_OPTIONS_BY_DEPT_SQL, True),
    (jobs.salary_hike_by_dept, C.SALARY_HIKE_BY_DEPT_SQL, True),
    (jobs.daily_rate_by_dept, C.DAILY_RATE_BY_DEPT_SQL, True),
    (jobs.hourly_rate_by_marital, C.HOURLY_RATE_BY_MARITAL_SQL, True),
    (jobs.salary_hike_by_field, C.SALARY_HIKE_BY_FIELD_SQL, True),
    (jobs.worklife_by_dept, E.WORKLIFE_BY_DEPT_SQL, True),
    (jobs.distance_by_dept, E.DISTANCE_BY_DEPT_SQL, True),
    (jobs.involvement_by_dept, E.INVOLVEMENT_BY_DEPT_SQL, True),
    (jobs.training_by_dept, E.TRAINING_BY_DEPT_SQL, True),
    (jobs.relationship_by_dept, E.RELATIONSHIP_BY_DEPT_SQL, True),
    (jobs.distance_by_overtime, E.DISTANCE_BY_OVERTIME_SQL, True),
    (jobs.training_by_attrition, E.TRAINING_BY_ATTRITION_SQL, True),
    (jobs.job_satisfaction_by_dept, E.JOB_SATISFACTION_BY_DEPT_SQL, True),
    (jobs.count_by_job_satisfaction, E.COUNT_BY_JOB_SATISFACTION_SQL, True),
    (jobs.count_by_environment, E.COUNT_BY_ENVIRONMENT_SQL, True),
    (jobs.count_by_field, H.COUNT_BY_FIELD_SQL, True),
    (jobs.count_by_dept_level, H.COUNT_BY_DEPT_LEVEL_SQL, True),
    (jobs.count_by_travel, H.COUNT_BY_TRAVEL_SQL, True),
    (jobs.count_by_stock_level, H.COUNT_BY_STOCK_LEVEL_SQL, True),
    (jobs.count_by_gender_role, H.COUNT_BY_GENDER_ROLE_SQL, True),
    (jobs.promotion_gap_by_dept, H.PROMOTION_GAP_BY_DEPT_SQL, True),
    (jobs.experience_by_dept, H.EXPERIENCE_BY_DEPT_SQL, True),
    (jobs.role_years_by_dept, H.ROLE_YEARS_BY_DEPT_SQL, True),
    (jobs.manager_years_by_dept, H.MANAGER_YEARS_BY_DEPT_SQL, True),
    (jobs.longest_tenure, H.LONGEST_TENURE_SQL, True),
    (jobs.monthly_new_hires, H.MONTHLY_NEW_HIRES_SQL, True),
    (jobs.role_performance_rank, P.ROLE_PERFORMANCE_RANK_SQL, False),
    (jobs.performance_trend, P.PERFORMANCE_TREND_SQL, False),
    (jobs.performance_by_dept_role, P.PERFORMANCE_BY_DEPT_ROLE_SQL, True),
    (jobs.top_departments, P.TOP_DEPARTMENTS_SQL, True),
    (jobs.performance_by_tenure, P.PERFORMANCE_BY_TENURE_SQL, True),
    (jobs.score_distribution, P.SCORE_DISTRIBUTION_SQL, True),
    (jobs.rating_by_dept, P.RATING_BY_DEPT_SQL, True),
    (jobs.active_headcount_by_month, M.ACTIVE_HEADCOUNT_BY_MONTH_SQL, True),
    (jobs.department_transfers, M.DEPARTMENT_TRANSFERS_SQL, True),
    (jobs.exit_tenure_distribution, M.EXIT_TENURE_DISTRIBUTION_SQL, True),
    (jobs.rehire_rate_by_department, M.REHIRE_RATE_BY_DEPARTMENT_SQL, True),
    (jobs.build_employee_months, S.EMPLOYEE_MONTHS_SQL, False),
    (jobs.turnover_by_department, S.TURNOVER_BY_DEPARTMENT_SQL, True),
    (jobs.reconcile_attrition_records, S.RECONCILE_ATTRITION_RECORDS_SQL, False),
    (jobs.attrition_drivers, A.ATTRITION_DRIVERS_SQL, False),
    (jobs.gender_pay_gap, C.GENDER_PAY_GAP_SQL, True),
    (jobs.score_trend_around_promotion, P.SCORE_TREND_AROUND_PROMOTION_SQL, True),
]


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_connection(odd)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, duck_sf001, job, sql, ordered):
    assert_same(rows_of_spark(job(spark, sf001)), rows_of_sql(duck_sf001, sql), ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql, ordered):
    assert_same(rows_of_spark(job(spark, odd)), rows_of_sql(duck_odd, sql), ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_approx_headcount_within_five_percent(spark, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = {
        (r[0], r[1]): r[2]
        for r in duck_connection(root).execute(
            "SELECT e.department, e.role, count(DISTINCT p.employee_id) FROM performance_fact p "
            "JOIN dim_employee e ON e.employee_id = p.employee_id GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.department, r.role): r.approx_employee_count for r in jobs.approx_headcount_by_dept_role(spark, root).collect()}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)
