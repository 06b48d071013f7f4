"""Jobs that run more than once into one place."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workforce import jobs
from workforce.operators.keys import MAX_LOAD_ID, assign_fact_keys, load_id_of
from workforce.plans import runs, warehouse
from workforce.plans.model import score_current_employees, train_attrition_model
from workforce.plans.reports import movement
from workforce.session import scratch_path
from workforce.sources.tables import read_table


def test_two_default_loads_share_no_id(spark, tiny):
    target = scratch_path(spark, "facts")
    for load, key, table in (
        (jobs.load_performance_fact, "perf_id", "performance_fact"),
        (jobs.load_retention_fact, "event_id", "retention_fact"),
    ):
        first, second = load(spark, tiny, target=target).count(), load(spark, tiny, target=target).count()
        ids = read_table(spark, target, table).select(key)
        assert first == second and ids.count() == ids.distinct().count() == first + second


def test_load_ids_can_be_dates(spark):
    for load_id in (20250615, MAX_LOAD_ID, -MAX_LOAD_ID):
        ids = [r.fact_id for r in assign_fact_keys(spark.range(3).toDF("n"), load_id).collect()]
        assert len(set(ids)) == 3 and all(load_id_of(i) == load_id for i in ids)


def test_versions_follow_the_order_of_the_commits(spark, tiny):
    tagged = runs.quarantine_and_split(read_table(spark, tiny, "staging_hr_employee"), scratch_path(spark, "quarantine"))
    good = tagged.where("size(reasons) = 0").drop("reasons").limit(20).checkpoint()
    root = scratch_path(spark, "warehouse")
    # Two employees made up for the test, one in each load.
    one, two = (good.limit(1).withColumn("EmployeeNumber", F.lit(n).cast("bigint")) for n in (10**12, 10**12 + 1))
    counts = sorted(warehouse.build_warehouse(spark, tiny, root, load_id=5, staging=one).collect())
    warehouse.build_warehouse(spark, tiny, root, load_id=3, staging=two)
    stored = warehouse.Warehouse(spark, root, base=tiny).table("dim_employee")
    assert stored.where(F.col("employee_id") >= 10**12).count() == 2
    assert sorted(warehouse.resume_warehouse_load(spark, tiny, root, load_id=5, staging=one).collect()) == counts


def test_reports_replace_those_of_the_run_before(spark, tiny):
    target = scratch_path(spark, "reports")
    names = [f"report_{i}" for i in range(50)]
    for _ in range(2):
        out = {r.report_name: r.row_count for r in jobs.run_all_reports(spark, tiny, target=target, names=names).collect()}
    assert sorted(out) == sorted(names)
    for name in names[::10]:
        assert runs.latest_report(spark, target, name).count() == out[name]


def test_headcount_ignores_reloads_of_unchanged_staff(spark):
    day = dt.date(2025, 1, 5)
    rows = [(1, 1, day, "hire"), (2, 2, day, "hire"), (3, 2, dt.date(2025, 2, 1), "exit")]
    stranger = [(6, 3, dt.date(2025, 2, 2), "exit"), (7, 4, dt.date(2025, 2, 3), "exit")]
    again = [*stranger, (4, 1, dt.date(2025, 3, 1), "hire"), (5, 2, dt.date(2025, 3, 1), "exit")]
    schema = "event_id long, employee_id long, event_date date, event_type string"
    out = movement.active_headcount_by_month(spark.createDataFrame(rows + again, schema)).collect()
    assert [(r.month.month, r.headcount) for r in out] == [(1, 2), (2, 1)]


def test_spelling_is_no_transfer(spark):
    staging = spark.createDataFrame([(1, "Büro"), (2, " "), (3, "Sales")], "EmployeeNumber long, Department string")
    kept = spark.createDataFrame([(1, "büro "), (2, "Sales"), (3, "Legal")], "employee_id long, department string")
    assert [tuple(r) for r in movement.department_transfers(staging, kept).collect()] == [("legal", "sales", 1)]


def test_every_employee_has_one_score(spark, tiny):
    staging = read_table(spark, tiny, "staging_hr_employee")
    ids = score_current_employees(train_attrition_model(staging, holdout=0), staging.unionByName(staging)).select("employee_id")
    assert ids.where("employee_id is null").count() == 0 and ids.count() == ids.distinct().count() > 0


def test_a_cluster_needs_shared_storage(monkeypatch):
    from types import SimpleNamespace

    from workforce import session

    context = SimpleNamespace(master="spark://example:7077", getCheckpointDir=lambda: None)
    cluster = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="checkpoint"):
        session.checkpoint_root(cluster)
