"""Hand-sized cases pinning the semantics that invite a 'fix'.

All inputs are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from workforce import schemas
from workforce.functions import is_leaver, tenure_bucket
from workforce.operators.aggregates import mean_by, rate_by
from workforce.plans import loads
from workforce.plans.reports import attrition, headcount, performance

D = dt.date


def staging(spark, rows: list[dict]):
    cols = schemas.columns_of("staging_hr_employee")
    return spark.createDataFrame(
        [tuple(r.get(c) for c in cols) for r in rows], schemas.schema_of("staging_hr_employee")
    )


def perf(spark, rows):
    return spark.createDataFrame(rows, schemas.schema_of("performance_fact"))


def ret(spark, rows):
    return spark.createDataFrame(rows, schemas.schema_of("retention_fact"))


def emp(spark, rows):
    cols = schemas.columns_of("dim_employee")
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.schema_of("dim_employee"))


def test_rounding_half_away_from_zero(spark):
    ones = [("a", 1)] * 199 + [("a", 2)] + [("b", 1)] * 200 + [("b", 2)]
    df = spark.createDataFrame(ones, "k string, v int")
    got = {r.k: r.m for r in mean_by(df, "k", "v", "m").collect()}
    assert got == {"a": 1.01, "b": 1.0}
    flags = spark.createDataFrame([("x", i < 23) for i in range(160)], "k string, f boolean")
    rate = rate_by(flags, "k", F.col("f"), "n", "hits").collect()[0]
    assert rate.attrition_rate_percent == 14.38


def test_tenure_buckets(spark):
    years = [-1, 0, 1, 3, 4, 6, 7, 10, 11, None]
    stg = staging(spark, [{"EmployeeNumber": i, "YearsAtCompany": y} for i, y in enumerate(years)])
    p = perf(spark, [(i, i, D(2025, 6, 15), 4) for i in range(len(years))])
    out = performance.performance_by_tenure(p, stg).collect()
    assert [r.tenure_bucket for r in out] == ["1-3 years", "10+ years", "4-6 years", "7-10 years", "< 1 year"]
    bucketed = stg.select(F.col("YearsAtCompany").alias("y"))
    labels = {r.y: r.b for r in bucketed.select("y", tenure_bucket("y").alias("b")).collect()}
    assert labels[10] == "7-10 years" and labels[None] == "10+ years" and labels[-1] == "< 1 year"


def test_role_tenure_buckets(spark):
    years = [0, 1, 3, 4, 6, 7, None]
    stg = staging(spark, [{"EmployeeNumber": i, "YearsInCurrentRole": y, "Attrition": "No"} for i, y in enumerate(years)])
    out = {r.role_tenure_bucket: r.total_employees for r in attrition.attrition_by_role_tenure(stg).collect()}
    assert out == {"< 1 year": 1, "1-3 years": 2, "4-6 years": 2, "7+ years": 2}


def test_trailing_frames_count_rows_not_months(spark):
    days = [D(2025, 1, 5)] * 2 + [D(2025, 2, 3)] + [D(2025, 6, 9)] * 4 + [D(2025, 7, 1)]
    r = ret(spark, [(i, i, d, "exit") for i, d in enumerate(days)] + [(99, 99, D(2025, 3, 1), "Exit")])
    sums = [x.rolling_12_month_attrition for x in attrition.rolling_attrition(r).collect()]
    means = [x.rolling_3m_avg_exits for x in attrition.rolling_avg_exits(r).collect()]
    assert sums == [2, 3, 7, 8]
    assert means == [2.0, 1.5, 2.33, 2.0]


def test_rank_ties_leave_gaps(spark):
    e = emp(spark, [{"employee_id": i, "role": "R"} for i in range(1, 5)])
    p = perf(spark, [(1, 1, D(2025, 6, 15), 4), (2, 2, D(2025, 6, 15), 4), (3, 3, D(2025, 6, 15), 3),
                     (4, 4, D(2025, 6, 15), None), (5, 1, D(2025, 6, 14), 5)])
    got = sorted((r.employee_id, r.role_performance_rank) for r in performance.role_performance_rank(p, e).collect())
    assert got == [(1, 2), (2, 2), (3, 4), (4, 1)]


def test_trend_keeps_no_upper_bound(spark):
    p = perf(spark, [(1, 1, D(2025, 2, 27), 5), (2, 1, D(2025, 2, 28), 3), (3, 1, D(2025, 5, 31), 4),
                     (4, 1, D(2025, 9, 15), 2)])
    out = performance.performance_trend(p, as_of=D(2025, 8, 31)).collect()
    assert [(r.date_key, r.prev_month_score, r.month_score_diff) for r in out] == [
        (D(2025, 2, 28), None, None), (D(2025, 5, 31), 3, 1), (D(2025, 9, 15), 4, -2)
    ]


def test_trend_same_day_rows_follow_one_order(spark):
    """Two scores on one day: one row follows the previous day, the other follows it."""
    rows = [(1, 1, D(2025, 6, 1), 2), (2, 1, D(2025, 6, 15), 5), (3, 1, D(2025, 6, 15), 3)]
    out = performance.performance_trend(perf(spark, rows)).collect()
    assert sorted((r.performance_score, r.prev_month_score) for r in out) == [(2, None), (3, 2), (5, 3)]


def test_backfill_clamps_leap_day(spark):
    e = emp(spark, [{"employee_id": 1}, {"employee_id": 2}, {"employee_id": 3},
                    {"employee_id": 4, "hire_date": D(2001, 1, 1)}, {"employee_id": 5}])
    s = staging(spark, [{"EmployeeNumber": 1, "YearsAtCompany": 1}, {"EmployeeNumber": 2, "YearsAtCompany": 4},
                        {"EmployeeNumber": 3}, {"EmployeeNumber": 4, "YearsAtCompany": 2},
                        {"EmployeeNumber": 5, "YearsAtCompany": -1}])
    out = {r.employee_id: r.hire_date for r in loads.backfill_hire_date(e, s, D(2024, 2, 29)).collect()}
    assert out == {1: D(2023, 2, 28), 2: D(2020, 2, 29), 3: None, 4: D(2001, 1, 1), 5: D(2025, 2, 28)}
    again = loads.backfill_hire_date(loads.backfill_hire_date(e, s, D(2024, 2, 29)), s, D(2025, 6, 15))
    assert {r.employee_id: r.hire_date for r in again.collect()} == out


def test_corr_is_not_pearson_when_distance_missing(spark):
    s = staging(spark, [{"DistanceFromHome": 1, "Attrition": "No"}, {"DistanceFromHome": 2, "Attrition": "No"},
                        {"DistanceFromHome": 9, "Attrition": "Yes"}, {"DistanceFromHome": None, "Attrition": "No"}])
    assert attrition.distance_attrition_corr(s).collect()[0][0] == 1.08


def test_corr_null_when_constant_or_empty(spark):
    nobody = staging(spark, [{"DistanceFromHome": d, "Attrition": "No"} for d in (1, 2, 3)])
    assert attrition.distance_attrition_corr(nobody).collect()[0][0] is None
    empty = staging(spark, [])
    assert attrition.distance_attrition_corr(empty).collect()[0][0] is None


def test_dept_gender_counts_repeated_exits(spark):
    e = emp(spark, [{"employee_id": 1, "department": "D", "gender": "F"},
                    {"employee_id": 2, "department": "D", "gender": "F"}])
    r = ret(spark, [(1, 1, D(2025, 1, 1), "exit"), (2, 1, D(2025, 2, 1), "exit"), (3, 2, D(2025, 1, 1), "hire")])
    row = attrition.attrition_by_dept_gender(e, r).collect()[0]
    assert (row.total_employees, row.total_exits, row.attrition_rate_percent) == (3, 2, 66.67)


def test_cohort_counts_exits_in_hire_year_only(spark):
    e = emp(spark, [{"employee_id": 1, "hire_date": D(2025, 2, 1)}, {"employee_id": 2, "hire_date": D(2025, 3, 1)},
                    {"employee_id": 3, "hire_date": D(2023, 1, 1)}, {"employee_id": 4}])
    r = ret(spark, [(1, 1, D(2025, 5, 1), "exit"), (2, 3, D(2025, 5, 1), "exit"), (3, 1, D(2025, 6, 1), "exit")])
    out = [tuple(x) for x in attrition.cohort_retention(e, r, D(2025, 6, 15)).collect()]
    assert out == [(2023, 1, 0, 100.0), (2025, 3, 1, 66.67)]


def test_risk_score_rules(spark):
    e = emp(spark, [{"employee_id": i} for i in (1, 2, 3, 4)])
    day = D(2025, 6, 15)
    p = perf(spark, [(1, 1, day, 2), (2, 2, day, 3), (3, 3, day, 2), (4, 4, D(2025, 6, 1), 1)])
    s = staging(spark, [{"EmployeeNumber": 1, "YearsAtCompany": 1, "Attrition": "Yes"},
                        {"EmployeeNumber": 2, "YearsAtCompany": 2, "Attrition": "No"}])
    got = sorted(tuple(r) for r in attrition.attrition_risk_score(e, p, s, day).collect())
    assert got == [(1, 100), (2, 0), (3, 50)]


def test_longest_tenure_puts_null_first(spark):
    s = staging(spark, [{"EmployeeNumber": 1, "YearsAtCompany": 40}, {"EmployeeNumber": 2},
                        {"EmployeeNumber": 3, "YearsAtCompany": 5}])
    assert [r.YearsAtCompany for r in headcount.longest_tenure(s).collect()] == [None, 40, 5]


def test_load_twice_keeps_dimensions_and_doubles_facts(spark):
    s1 = staging(spark, [{"EmployeeNumber": 1, "Gender": "F", "Department": "A", "JobRole": "R", "Attrition": "No",
                          "PerformanceRating": 3}])
    s2 = staging(spark, [{"EmployeeNumber": 1, "Gender": "F", "Department": "B", "JobRole": "R", "Attrition": "No",
                          "PerformanceRating": 3}])
    e0 = emp(spark, [])
    e1 = loads.load_dim_employee(s1, e0)
    e2 = loads.load_dim_employee(s2, e1)
    assert [r.department for r in e2.collect()] == ["A"]
    f1 = loads.load_performance_fact(s1, load_id=1)
    f2 = loads.load_performance_fact(s2, load_id=2)
    both = f1.unionByName(f2).collect()
    assert len(both) == 2 and len({r.perf_id for r in both}) == 2


def test_calendar_weekday_starts_sunday(spark):
    cal = loads.calendar_days(spark, D(2025, 1, 5), D(2025, 1, 11)).collect()
    assert [r.day_of_week for r in cal] == [0, 1, 2, 3, 4, 5, 6]
    assert loads.calendar_days(spark, D(2025, 1, 5), D(2025, 1, 4)).count() == 0


def test_exit_event_needs_exact_yes(spark):
    s = staging(spark, [{"EmployeeNumber": i, "Attrition": a} for i, a in enumerate(["Yes", "No", "yes", None, "Yes "])])
    got = [r.event_type for r in loads.retention_rows(s).orderBy("employee_id").collect()]
    assert got == ["exit", "hire", "hire", "hire", "hire"]
    assert s.where(is_leaver()).count() == 1
