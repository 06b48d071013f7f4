"""Upkeep jobs on small tables made up for the tests, and their laws on sample data."""

from __future__ import annotations

import datetime as dt

from tests.parity import duck_connection
from workforce import jobs, schemas
from workforce.plans import maintenance as M
from workforce.sources.tables import read_table

DAY = dt.date.fromisoformat


def frame(spark, table, rows):
    return spark.createDataFrame(rows, schemas.schema_of(table))


def people(spark, *rows):
    """Staging rows of (EmployeeNumber, Attrition, Department)."""
    full = [tuple(dict(zip(("EmployeeNumber", "Attrition", "Department"), r)).get(c) for c in schemas.columns_of(schemas.STAGING)) for r in rows]
    return frame(spark, schemas.STAGING, full)


def test_former_employees(spark):
    events = [
        (1, 1, DAY("2023-05-01"), "exit"), (2, 1, DAY("2023-01-01"), "hire"),
        (3, 2, DAY("2023-05-01"), "exit"), (4, 2, DAY("2023-05-01"), None),
        (5, 3, DAY("2023-05-01"), "exit "), (6, 4, DAY("2024-01-01"), "exit"),
        (7, 5, DAY("2023-05-01"), "exit"), (8, 5, DAY("2023-06-01"), "rehire"),
    ]
    assert M.former_employees(frame(spark, schemas.RETENTION_FACT, events)).collect() == [(1,)]


def test_purge_leaves_no_trace(spark, tiny, tmp_path):
    first = {r[0]: r[1:] for r in jobs.purge_former_employees(spark, tiny, target=str(tmp_path / "a")).collect()}
    assert len(first) == 5 and first["performance_fact"][0] > 0
    for name, (removed, remaining) in first.items():
        assert removed + remaining == read_table(spark, tiny, name).count()
    kept = M.purged_tables(spark, str(tmp_path / "a"))
    gone = M.former_employees(read_table(spark, tiny, schemas.RETENTION_FACT))
    for name, table in kept.items():
        key = "EmployeeNumber" if name == schemas.STAGING else "employee_id"
        assert table.join(gone, table[key] == gone["employee_id"]).count() == 0
    again = M.purge_former_employees(spark, kept, str(tmp_path / "b")).collect()
    assert all(r.removed_rows == 0 and r.remaining_rows == first[r.table_name][1] for r in again)


def test_unfinished_purge_is_not_seen(spark, tmp_path):
    assert M.purged_tables(spark, str(tmp_path)) == {}


def test_repeated_loads(spark, tmp_path):
    again, other = DAY("2025-03-15"), DAY("2025-04-15")
    scores = frame(spark, schemas.PERFORMANCE_FACT, [(9, 1, again, 3), (4, 1, again, 5), (5, 1, other, 3), (6, 1, other, 3), (7, 2, again, None)])
    events = frame(spark, schemas.RETENTION_FACT, [(1, 1, other, None), (2, 1, other, None), (3, 1, other, "exit"), (4, 1, other, "exit ")])
    removed = M.remove_repeated_loads(scores, events, str(tmp_path / "a"))
    assert sorted(removed.collect()) == [("performance_fact", 9, 4, 1, again), ("retention_fact", 2, 1, 1, other)]
    left = [read_table(spark, str(tmp_path / "a"), t) for t in (schemas.PERFORMANCE_FACT, schemas.RETENTION_FACT)]
    assert [t.count() for t in left] == [4, 3]
    assert M.remove_repeated_loads(*left, str(tmp_path / "b")).count() == 0


def test_a_repaired_fact_has_one_file_for_each_day(spark, tmp_path):
    days = [DAY("2025-03-15"), DAY("2025-04-15")]
    scores = frame(spark, schemas.PERFORMANCE_FACT, [(i, i, days[i % 2], 3) for i in range(1, 41)]).repartition(5)
    events = frame(spark, schemas.RETENTION_FACT, [(i, i, days[i % 2], "exit") for i in range(1, 41)]).repartition(5)
    M.remove_repeated_loads(scores, events, str(tmp_path))
    for table in (schemas.PERFORMANCE_FACT, schemas.RETENTION_FACT):
        assert len(list((tmp_path / f"{table}.parquet").glob("*/*.parquet"))) == len(days)
        assert read_table(spark, str(tmp_path), table).count() == 40


REPEATED_LOADS_SQL = """
WITH r AS (
  SELECT 'performance_fact' AS t, perf_id AS id, min(perf_id) OVER (PARTITION BY employee_id, date_key) AS kept
  FROM performance_fact WHERE date_key = DATE '2025-03-15'
  UNION ALL
  SELECT 'retention_fact', event_id, min(event_id) OVER (PARTITION BY employee_id, event_date, event_type) FROM retention_fact
)
SELECT t, id, kept FROM r WHERE id <> kept ORDER BY ALL
"""


def test_repeated_loads_of_sample_data(spark, sf001):
    got = jobs.remove_repeated_loads(spark, sf001).select("table_name", "row_id", "kept_id").collect()
    assert sorted(map(tuple, got)) == duck_connection(sf001).execute(REPEATED_LOADS_SQL).fetchall()


def test_department_moves(spark, tmp_path):
    old, day = DAY("2024-01-01"), DAY("2025-06-15")
    history = frame(spark, schemas.DEPARTMENT_HISTORY, [
        (1, 1, old, "Sales"), (2, 1, old, "R&D "), (3, 2, old, "Caf\u00e9"), (4, 3, old, " "), (5, 6, DAY("2026-01-01"), "Sales"),
    ])
    extract = people(
        spark, (1, "No", "sales"), (1, None, " Sales"), (2, "No", "CAFE\u0301 "), (3, "No", "Sales"), (4, "Yes", "Sales"),
        (5, "No", "Sales"), (5, "No", "R&D"), (5, "No", None), (None, "No", "Sales"), (6, "yes", "Sales"),
    )
    updated = M.update_department_history(history, extract, str(tmp_path / "a"), day)
    added = sorted(tuple(r)[1:] for r in updated.where("assignment_id > 5").collect())
    assert added == [(1, day, "Sales"), (3, day, "Sales"), (6, day, "Sales")]
    assert updated.where("assignment_id <= 5").count() == 5 and updated.select("assignment_id").distinct().count() == 8
    assert spark.read.parquet(str(tmp_path / "a" / f"{M.CONFLICTS}.parquet")).select("EmployeeNumber").collect() == [(5,), (5,)]
    again = M.update_department_history(updated, extract, str(tmp_path / "b"), day)
    assert sorted(again.collect()) == sorted(updated.collect())
