"""Invariants across reports, and independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from workforce import schemas
from workforce.plans.reports import attrition, compensation, engagement, headcount, performance
from workforce.sources.tables import read_table


@pytest.fixture(scope="module")
def stg(spark, sf001):
    return read_table(spark, sf001, "staging_hr_employee")


HEADCOUNTS = [
    headcount.count_by_field, headcount.count_by_dept_level, headcount.count_by_travel,
    headcount.count_by_stock_level, headcount.count_by_gender_role, engagement.count_by_job_satisfaction,
    engagement.count_by_environment, attrition.count_by_marital_attrition, attrition.count_by_education_attrition,
    attrition.count_by_stock_attrition, attrition.count_by_travel_attrition,
]


@pytest.mark.parametrize("report", HEADCOUNTS, ids=[r.__name__ for r in HEADCOUNTS])
def test_headcounts_sum_to_staging_rows(stg, report):
    assert report(stg).agg(F.sum("employee_count")).collect()[0][0] == stg.count()


def test_leavers_agree_across_rate_reports(stg):
    leavers = stg.where(F.col("Attrition") == "Yes").count()
    totals = {
        "overtime": attrition.attrition_by_overtime(stg).agg(F.sum("attrition_count")).collect()[0][0],
        "marital": attrition.attrition_by_marital(stg).agg(F.sum("attritions")).collect()[0][0],
        "field": attrition.attrition_by_field(stg).agg(F.sum("attrited_employees")).collect()[0][0],
        "role_tenure": attrition.attrition_by_role_tenure(stg).agg(F.sum("total_exits")).collect()[0][0],
    }
    assert set(totals.values()) == {leavers}


def test_stock_totals_match_staging(stg):
    total = compensation.stock_options_by_dept(stg).agg(F.sum("total_stock_options")).collect()[0][0]
    assert total == stg.agg(F.sum("StockOptionLevel")).collect()[0][0]


def test_score_distribution_counts_every_fact_row(spark, sf001):
    perf = read_table(spark, sf001, "performance_fact")
    assert performance.score_distribution(perf).agg(F.sum("employee_count")).collect()[0][0] == perf.count()


@pytest.mark.parametrize(
    "build",
    [
        lambda t: performance.performance_by_dept_role(t["performance_fact"], t["dim_employee"]),
        lambda t: performance.role_performance_rank(t["performance_fact"], t["dim_employee"]),
        lambda t: attrition.cohort_retention(t["dim_employee"], t["retention_fact"]),
        lambda t: attrition.attrition_by_dept_gender(t["dim_employee"], t["retention_fact"]),
        lambda t: performance.performance_trend(t["performance_fact"]),
        lambda t: headcount.longest_tenure(t["staging_hr_employee"]),
    ],
    ids=["by_dept_role", "rank", "cohort", "dept_gender", "trend", "longest_tenure"],
)
def test_results_do_not_depend_on_partitioning(spark, sf001, build):
    tables = {t: read_table(spark, sf001, t) for t in schemas.TABLE_NAMES}
    shuffled = {t: df.repartition(13).orderBy(F.rand(3)) for t, df in tables.items()}
    a = sorted(map(tuple, build(tables).collect()), key=str)
    b = sorted(map(tuple, build(shuffled).collect()), key=str)
    assert a == b
