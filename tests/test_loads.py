"""Load steps: schema conformance, dimension loads, fact keys, backfill."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.parity import duck_connection
from workforce import jobs, schemas
from workforce.operators.keys import assign_fact_keys, load_id_range
from workforce.plans import loads
from workforce.session import scratch_path
from workforce.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_conform_is_identity_on_conforming_rows(spark, sf001):
    stg = read_table(spark, sf001, "staging_hr_employee")
    out = loads.conform_schema(stg)
    assert out.schema == schemas.schema_of("staging_hr_employee")
    assert out.exceptAll(stg).count() == 0 and stg.exceptAll(out).count() == 0


def test_conform_matches_by_name_and_fills_missing(spark):
    df = spark.createDataFrame([("12", 7, "x")], "Age string, EmployeeNumber int, Extra string")
    out = loads.conform_schema(df)
    assert out.columns == schemas.columns_of("staging_hr_employee")
    row = out.collect()[0]
    assert row.Age == 12 and row.EmployeeNumber == 7 and row.Attrition is None


@pytest.mark.parametrize(
    "value,ddl",
    [(2**40, "Age bigint"), ("abc", "Age string"), (1.5, "Age double")],
)
def test_conform_fails_on_lossy_values(spark, value, ddl):
    df = spark.createDataFrame([(value,)], ddl)
    with pytest.raises(Exception):
        loads.conform_schema(df).collect()


def test_load_dim_employee_adds_only_unseen_and_is_idempotent(spark, sf001):
    stg, emp = read_table(spark, sf001, "staging_hr_employee"), read_table(spark, sf001, "dim_employee")
    once = loads.load_dim_employee(stg, emp)
    twice = loads.load_dim_employee(stg, once)
    assert _rows(once) == _rows(twice)
    assert emp.exceptAll(once).count() == 0
    con = duck_connection(sf001)
    expected = con.execute(
        "SELECT count(DISTINCT EmployeeNumber) FROM staging_hr_employee s WHERE EmployeeNumber IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM dim_employee e WHERE e.employee_id = s.EmployeeNumber)"
    ).fetchall()[0][0]
    assert once.count() == emp.count() + expected
    # Keys with a single candidate row carry its values exactly as stored.
    single = con.execute(
        "SELECT EmployeeNumber, any_value(Gender), any_value(Department), any_value(JobRole) "
        "FROM staging_hr_employee s WHERE EmployeeNumber IS NOT NULL AND NOT EXISTS "
        "(SELECT 1 FROM dim_employee e WHERE e.employee_id = s.EmployeeNumber) "
        "GROUP BY 1 HAVING count(DISTINCT (Gender, Department, JobRole)) = 1 AND count(*) = 1"
    ).fetchall()
    got = {r.employee_id: (r.gender, r.department, r.role) for r in loads.added_employees(stg, emp).collect()}
    for key, g, d, r in single:
        assert got[key] == (g, d, r)


def test_load_dim_time_adds_missing_days(spark, sf001):
    cal = read_table(spark, sf001, "dim_time")
    out = loads.load_dim_time(cal, dt.date(2025, 1, 1), dt.date(2026, 12, 31))
    assert cal.exceptAll(out).count() == 0
    assert out.select("date_key").distinct().count() == out.count()
    assert _rows(loads.load_dim_time(out, dt.date(2025, 1, 1), dt.date(2026, 12, 31))) == _rows(out)
    con = duck_connection(sf001)
    existing = con.execute("SELECT count(*) FROM dim_time WHERE date_key BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'").fetchall()[0][0]
    assert out.count() == cal.count() + (365 * 2 - existing)
    added = loads.added_days(cal, dt.date(2025, 1, 1), dt.date(2026, 12, 31))
    for r in added.collect():
        d = r.date_key
        assert (r.year, r.quarter, r.month, r.day, r.day_of_week) == (
            d.year, (d.month - 1) // 3 + 1, d.month, d.day, (d.weekday() + 1) % 7
        )


def test_fact_keys_unique_stable_and_in_range(spark, sf001):
    rows = loads.performance_rows(read_table(spark, sf001, "staging_hr_employee"))
    a = assign_fact_keys(rows.repartition(7), 3)
    b = assign_fact_keys(rows.repartition(2).orderBy(F.rand(5)), 3)
    c = assign_fact_keys(rows, 3, chunk=1, buckets=5)
    ra, rb, rc = _rows(a), _rows(b), _rows(c)
    assert len(ra) == rows.count()
    assert len({r[0] for r in ra}) == len(ra)
    assert ra == rb
    assert {r[1:] for r in ra} == {r[1:] for r in rc}
    lo, hi = load_id_range(3)
    assert all(lo <= r[0] <= hi for r in ra + rc)
    other = {r[0] for r in _rows(assign_fact_keys(rows, 4))}
    assert not other & {r[0] for r in ra}


def test_fact_keys_split_many_copies(spark):
    """A row repeated more often than one chunk still gets distinct ids."""
    df = spark.range(0, 2500).select(F.lit(7).cast("bigint").alias("employee_id"))
    out = assign_fact_keys(df, 1, chunk=100)
    ids = [r.fact_id for r in out.collect()]
    assert len(ids) == 2500 and len(set(ids)) == 2500
    lo, _ = load_id_range(1)
    assert sorted(ids) == list(range(lo, lo + 2500))


def test_fact_loads_are_stored_by_date(spark, sf001):
    target = scratch_path(spark, "facts")
    perf = jobs.load_performance_fact(spark, sf001, target=target)
    assert perf.count() == read_table(spark, sf001, "staging_hr_employee").count()
    assert glob.glob(os.path.join(target, "performance_fact.parquet", "date_key=2025-06-15"))
    ret = jobs.load_retention_fact(spark, sf001, target=target)
    assert {r.event_type for r in ret.select("event_type").distinct().collect()} <= {"hire", "exit"}
    assert glob.glob(os.path.join(target, "retention_fact.parquet", "event_date=2025-06-15"))


def test_backfill_matches_sql(spark, sf001):
    out = jobs.backfill_hire_date(spark, sf001)
    con = duck_connection(sf001)
    expected = con.execute(
        "WITH y AS (SELECT EmployeeNumber AS id, min(YearsAtCompany) AS y FROM staging_hr_employee "
        "WHERE EmployeeNumber IS NOT NULL AND YearsAtCompany IS NOT NULL GROUP BY 1) "
        "SELECT e.employee_id, coalesce(e.hire_date, CAST(DATE '2025-06-15' - to_years(CAST(y.y AS INT)) AS DATE)) "
        "FROM dim_employee e LEFT JOIN y ON y.id = e.employee_id"
    ).fetchall()
    assert sorted(expected) == sorted((r.employee_id, r.hire_date) for r in out.collect())


def test_conform_is_identity_on_odd_rows(spark, odd):
    stg = spark.read.parquet(os.path.join(odd, "staging_hr_employee.parquet"))
    out = loads.conform_schema(stg)
    assert out.exceptAll(stg).count() == 0 and stg.exceptAll(out).count() == 0


def test_fact_keys_on_odd_rows_are_unique(spark, odd):
    rows = loads.performance_rows(read_table(spark, odd, "staging_hr_employee"))
    ids = assign_fact_keys(rows, 9).select("fact_id")
    assert ids.count() == rows.count() == ids.distinct().count()
