"""Quality checks against their SQL, and the laws of the quarantine split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.parity import assert_same, duck_connection, rows_of_spark, rows_of_sql
from workforce import jobs, schemas
from workforce.plans import quality as Q
from workforce.sources.tables import read_table

CASES = [
    (jobs.check_missing_hire_dates, Q.CHECK_MISSING_HIRE_DATES_SQL),
    (jobs.check_missing_gender, Q.CHECK_MISSING_GENDER_SQL),
    (jobs.check_invalid_departments, Q.CHECK_INVALID_DEPARTMENTS_SQL),
    (jobs.check_primary_key, Q.CHECK_PRIMARY_KEY_SQL),
    (jobs.check_not_null, Q.CHECK_NOT_NULL_SQL),
    (jobs.check_foreign_key, Q.CHECK_FOREIGN_KEY_SQL),
    (jobs.check_score_range, Q.CHECK_SCORE_RANGE_SQL),
    (jobs.check_string_length, Q.CHECK_STRING_LENGTH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, scale, job, sql):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(rows_of_spark(job(spark, root)), rows_of_sql(duck_connection(root), sql), ordered=False)


def test_checks_find_planted_defects(spark):
    """Small made-up tables with one defect of each kind."""
    stg = spark.createDataFrame(
        [(1, "Sales", "R" * 51), (1, "Sales", "Analyst"), (None, "Sales", "Analyst")],
        "EmployeeNumber bigint, Department string, JobRole string",
    )
    pk = Q.primary_key_violations(stg, "staging_hr_employee", "EmployeeNumber").collect()
    assert {(r.key_value, r.row_count) for r in pk} == {("1", 2), (None, 1)}


def test_string_length_ignores_trailing_spaces_only(spark):
    df = spark.createDataFrame([("a" * 10 + "   ",), (" " + "a" * 10,), (None,)], "event_type string")
    out = Q.string_length_violations(df, "retention_fact", [("event_type", "event_type", 10)]).collect()
    assert out[0].violations == 1


def test_foreign_key_reports_both_kinds(spark):
    emp = spark.createDataFrame([(1,)], "employee_id bigint")
    cal = spark.createDataFrame([("2025-01-01",)], "d string").select(F.to_date("d").alias("date_key"))
    fact = spark.createDataFrame(
        [(10, 1, "2025-01-01"), (11, 2, "2025-01-01"), (12, 2, "2026-01-01"), (13, None, None)],
        "perf_id bigint, employee_id bigint, d string",
    ).select("perf_id", "employee_id", F.to_date("d").alias("date_key"))
    out = Q.foreign_key_violations(fact, "performance_fact", "perf_id", "date_key", emp, cal).collect()
    assert sorted((r.fact_id, r.missing) for r in out) == [(11, "employee"), (12, "date"), (12, "employee")]


def test_date_reference_fails_outside_calendar(spark):
    """A load dated after the calendar's last day breaks every date reference."""
    cal = spark.createDataFrame([("2025-12-31",)], "d string").select(F.to_date("d").alias("date_key"))
    emp = spark.createDataFrame([(1,), (2,)], "employee_id bigint")
    fact = spark.createDataFrame([(1, 1), (2, 2)], "perf_id bigint, employee_id bigint").withColumn(
        "date_key", F.to_date(F.lit("2026-01-01"))
    )
    out = Q.foreign_key_violations(fact, "performance_fact", "perf_id", "date_key", emp, cal).collect()
    assert sorted(r.fact_id for r in out if r.missing == "date") == [1, 2]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_laws(spark, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    stg = read_table(spark, root, "staging_hr_employee")
    out = jobs.quarantine_staging_rows(spark, root)
    # Accepted plus rejected is the input, as a multiset of rows.
    assert out.drop("reasons").exceptAll(stg).count() == 0
    assert stg.exceptAll(out.drop("reasons")).count() == 0
    accepted = out.where(F.size("reasons") == 0).drop("reasons")
    assert accepted.count() == accepted.select("EmployeeNumber").distinct().count()
    assert Q.primary_key_violations(accepted, "staging_hr_employee", "EmployeeNumber").count() == 0
    nn = Q.not_null_violations(accepted, "staging_hr_employee", schemas.SPECS["staging_hr_employee"].required)
    assert nn.where("violations > 0").count() == 0
    staging_limits = [(name, src, n) for t, name, src, n in Q.length_limits() if t == "staging_hr_employee"]
    lengths = Q.string_length_violations(accepted, "staging_hr_employee", staging_limits)
    assert lengths.where("violations > 0").count() == 0
    # Reasons come in rule order.
    order = {r: i for i, r in enumerate(Q.REASONS)}
    for row in out.where(F.size("reasons") > 1).select("reasons").collect():
        assert [order[r] for r in row.reasons] == sorted(order[r] for r in row.reasons)


def test_quarantine_reasons_on_made_up_rows(spark):
    cols = schemas.columns_of("staging_hr_employee")
    base = {c: None for c in cols}
    rows = [
        dict(base, EmployeeNumber=None, Gender="F", Department="D", JobRole="R", PerformanceRating=3),
        dict(base, EmployeeNumber=1, Gender="F", Department="D", JobRole="R", PerformanceRating=3),
        dict(base, EmployeeNumber=1, Gender="F", Department="D", JobRole="R", PerformanceRating=3),
        dict(base, EmployeeNumber=2, Gender=None, Department="D", JobRole="R" * 60, PerformanceRating=6),
        dict(base, EmployeeNumber=3, Gender="F", Department="D", JobRole="R" * 50 + "  ", PerformanceRating=None),
    ]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schemas.schema_of("staging_hr_employee"))
    got = sorted(
        ((r.EmployeeNumber if r.EmployeeNumber is not None else -1), tuple(r.reasons))
        for r in Q.quarantine_staging_rows(df).collect()
    )
    assert got == [
        (-1, ("null_key",)),
        (1, ("duplicate_key",)),
        (1, ("duplicate_key",)),
        (2, ("missing_required", "too_long", "bad_rating")),
        (3, ("missing_required",)),
    ]


def test_quality_report_covers_every_check(spark, sf001):
    report = jobs.run_quality_report(spark, sf001).collect()
    checks = {r.check_name for r in report}
    assert checks == {
        "check_missing_hire_dates", "check_missing_gender", "check_invalid_departments", "check_primary_key",
        "check_not_null", "check_foreign_key", "check_score_range", "check_string_length",
    }
    found = {(r.check_name, r.table_name, r.column_name): r.violations for r in report}
    assert len(found) == len(report)
    orphans = [(r.table_name, r.missing) for r in jobs.check_foreign_key(spark, sf001).collect()]
    for table in ("performance_fact", "retention_fact"):
        assert found["check_foreign_key", table, "employee_id"] == orphans.count((table, "employee"))
        assert found["check_foreign_key", table, "date"] == orphans.count((table, "date"))
    assert found["check_score_range", "performance_fact", "performance_score"] == jobs.check_score_range(spark, sf001).count()
    assert found["check_missing_gender", "dim_employee", "gender"] == jobs.check_missing_gender(spark, sf001).first()[0]
