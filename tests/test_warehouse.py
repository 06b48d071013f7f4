"""Whole loads: checks before writes, append-only facts, resume after a stop."""

from __future__ import annotations

from contextlib import suppress

import pytest
from pyspark.sql import functions as F

from workforce import schemas
from workforce.operators.keys import load_id_range
from workforce.plans import quality, warehouse
from workforce.session import scratch_path
from workforce.sources.tables import read_table


def loadable(spark, root):
    tagged = quality.quarantine_staging_rows(read_table(spark, root, "staging_hr_employee"))
    return tagged.where((F.size("reasons") == 0) & F.col("PerformanceRating").isNotNull()).drop("reasons")


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_violations_stop_a_load_before_it_writes(spark, tiny):
    """A stored score that uses an id of the load, as a hand-edited table might."""
    base = scratch_path(spark, "base")
    for table in schemas.TABLE_NAMES:
        rows = read_table(spark, tiny, table)
        if table == "performance_fact":
            rows = rows.withColumn("perf_id", F.when(F.col("perf_id") == rows.agg(F.min("perf_id")).first()[0], load_id_range(3)[0]).otherwise(F.col("perf_id")))
        rows.write.parquet(f"{base}/{table}.parquet")
    root = scratch_path(spark, "wh")
    with pytest.raises(warehouse.LoadRejected) as err:
        warehouse.build_warehouse(spark, base, root, load_id=3)
    assert err.value.violations == [("primary_key", "performance_fact", "perf_id", 1)]
    assert warehouse.Warehouse(spark, root).commits().count() == 0
    assert warehouse.finished_tables(spark, root, 3) == {}


def test_rejected_rows_are_stored_with_reasons(spark, tiny):
    root = scratch_path(spark, "wh")
    extract = read_table(spark, tiny, "staging_hr_employee")
    warehouse.build_warehouse(spark, tiny, root)
    wh = warehouse.Warehouse(spark, root, base=tiny)
    accepted, rejected = wh.table("staging_hr_employee"), wh.loaded(warehouse.REJECTS)
    assert accepted.exceptAll(loadable(spark, tiny)).count() == 0 == loadable(spark, tiny).exceptAll(accepted).count()
    assert rejected.where("size(reasons) = 0").count() == 0 < rejected.count() == extract.count() - accepted.count()


def test_load_appends_facts_and_keeps_stored_rows(spark, tiny):
    root = scratch_path(spark, "wh")
    stg = loadable(spark, tiny)
    n = stg.count()
    base = {t: read_table(spark, tiny, t) for t in ("dim_employee", "performance_fact", "retention_fact", "dim_time")}
    first = counts(warehouse.build_warehouse(spark, tiny, root, staging=stg, load_id=1))
    assert first["staging_hr_employee"] == n
    assert first["performance_fact"] == base["performance_fact"].count() + n
    assert first["retention_fact"] == base["retention_fact"].count() + n
    wh = warehouse.Warehouse(spark, root, base=tiny)
    emp = wh.table("dim_employee")
    # Stored employees keep every column but a filled hire date.
    kept = base["dim_employee"].drop("hire_date").exceptAll(emp.drop("hire_date")).count()
    assert kept == 0
    known = base["dim_employee"].where("hire_date IS NOT NULL")
    assert known.exceptAll(emp).count() == 0
    # The calendar covers the load year.
    assert wh.table("dim_time").where("year = 2025").count() == 365
    # A second load appends the facts again with ids of its own.
    second = counts(warehouse.build_warehouse(spark, wh, root, staging=stg, load_id=2))
    assert second["performance_fact"] == first["performance_fact"] + n
    assert second["dim_employee"] == first["dim_employee"]
    ids = wh.table("performance_fact").select("perf_id")
    assert ids.distinct().count() == ids.count()


def test_same_load_cannot_commit_twice(spark, tiny):
    root = scratch_path(spark, "wh")
    stg = loadable(spark, tiny)
    warehouse.build_warehouse(spark, tiny, root, staging=stg, load_id=1)
    with pytest.raises(RuntimeError):
        warehouse.build_warehouse(spark, tiny, root, staging=stg, load_id=1)


@pytest.mark.parametrize("stop_after", ["staging_hr_employee", "performance_fact", "retention_fact"])
def test_resume_finishes_without_losing_or_repeating(spark, tiny, stop_after):
    stg = loadable(spark, tiny)
    clean_root = scratch_path(spark, "wh")
    expected = counts(warehouse.build_warehouse(spark, tiny, clean_root, staging=stg, load_id=1))
    clean = warehouse.Warehouse(spark, clean_root, base=tiny)

    root = scratch_path(spark, "wh")

    class Stop(Exception):
        pass

    def stop(table):
        if table == stop_after:
            raise Stop(table)

    with pytest.raises(Stop):
        warehouse.build_warehouse(spark, tiny, root, staging=stg, load_id=1, after_write=stop)
    assert warehouse.Warehouse(spark, root).commits().count() == 0
    finished = warehouse.finished_tables(spark, root, 1)
    assert stop_after in finished
    resumed = counts(warehouse.resume_warehouse_load(spark, tiny, root, staging=stg, load_id=1))
    assert resumed == expected
    wh = warehouse.Warehouse(spark, root, base=tiny)
    kept = {r.table_name: r.attempt for r in wh.commits().collect()}
    assert kept.items() >= finished.items()
    for t in ("performance_fact", "retention_fact", "dim_employee"):
        a, b = wh.table(t), clean.table(t)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_views_answer_ad_hoc_sql(spark, tiny):
    wh = warehouse.Warehouse(spark, scratch_path(spark, "wh"), base=tiny)
    assert set(wh.register_views()) == {
        "staging_hr_employee", "dim_employee", "dim_time", "performance_fact", "retention_fact"
    }
    n = spark.sql("SELECT count(*) AS n FROM performance_fact WHERE performance_score BETWEEN 1 AND 5").collect()[0].n
    assert n == read_table(spark, tiny, "performance_fact").where("performance_score BETWEEN 1 AND 5").count()


def test_second_resume_reuses_finished_attempts(spark, tiny):
    stg = loadable(spark, tiny)
    root = scratch_path(spark, "wh")

    class Stop(Exception):
        pass

    def stop_at(name):
        def stop(table):
            if table == name:
                raise Stop(table)
        return stop

    with pytest.raises(Stop):
        warehouse.build_warehouse(spark, tiny, root, staging=stg, load_id=1, after_write=stop_at("dim_time"))
    with suppress(Stop):  # the first attempt may have finished this table beside the other
        warehouse.build_warehouse(
            spark, tiny, root, staging=stg, load_id=1, resume=True, after_write=stop_at("retention_fact")
        )
    out = {r.table_name: r.row_count for r in warehouse.resume_warehouse_load(spark, tiny, root, staging=stg).collect()}
    n = stg.count()
    assert out["performance_fact"] == read_table(spark, tiny, "performance_fact").count() + n
    assert out["retention_fact"] == read_table(spark, tiny, "retention_fact").count() + n
    ids = warehouse.Warehouse(spark, root, base=tiny).table("retention_fact").select("event_id")
    assert ids.count() == ids.distinct().count()


def test_a_resume_computes_only_what_is_missing(spark, tiny, monkeypatch):
    """The load stops with two tables unwritten, the dimensions."""
    root = scratch_path(spark, "wh")
    write = warehouse.write_attempt

    def write_some(root, load_id, attempt, tables, after_write=None):
        write(root, load_id, attempt, {t: df for t, df in tables.items() if not t.startswith("dim_")})
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "write_attempt", write_some)
        with pytest.raises(InterruptedError):
            warehouse.build_warehouse(spark, tiny, root)
    written = []
    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "load_violations", None)
        patched.setattr(warehouse.quality, "quarantine_staging_rows", None)
        resumed = counts(warehouse.build_warehouse(spark, tiny, root, resume=True, after_write=written.append))
    assert sorted(written) == ["dim_employee", "dim_time"]
    assert resumed == counts(warehouse.build_warehouse(spark, tiny, scratch_path(spark, "wh")))


def test_load_ids_may_be_epoch_seconds(spark, tiny):
    roots = [scratch_path(spark, "wh") for _ in range(2)]
    for root in roots:
        warehouse.build_warehouse(spark, tiny, root, load_id=1_750_000_000)
    first, second = (warehouse.Warehouse(spark, root).table("performance_fact") for root in roots)
    assert first.count() > 0 == first.exceptAll(second).count() == second.exceptAll(first).count()


@pytest.mark.parametrize("undone", [1, 2])
def test_undone_load_leaves_no_trace(spark, tiny, undone):
    """Two loads, the second with an employee and a hire year of its own, made up for the test."""
    stg = loadable(spark, tiny)
    newcomer = stg.limit(1).withColumns({"EmployeeNumber": F.lit(10**12), "YearsAtCompany": F.lit(3)})
    extracts = {1: (stg, "2025-06-15"), 2: (stg.unionByName(newcomer), "2026-01-31")}
    both, alone = (warehouse.Warehouse(spark, scratch_path(spark, "wh"), base=tiny) for _ in range(2))
    for load_id, (extract, as_of) in extracts.items():
        warehouse.build_warehouse(spark, both, both.root, as_of, load_id, extract)
        if load_id != undone:
            warehouse.build_warehouse(spark, alone, alone.root, as_of, load_id, extract)
    for _ in range(2):
        got = warehouse.undo_warehouse_load(both, undone)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, alone.rows_by_day().collect()), key=str)
    for t in schemas.TABLE_NAMES:
        a, b = both.table(t), alone.table(t)
        assert a.exceptAll(b).count() == 0 == b.exceptAll(a).count()
