"""Streams agree with their batch counterparts once the arriving files are processed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from workforce.operators.windows import monthly_counts
from workforce.plans import loads, quality
from workforce.plans.reports import attrition
from workforce.plans.reports.attrition import exits
from workforce.plans.warehouse import REJECTS, Warehouse, build_warehouse
from workforce.session import scratch_path
from workforce.sources.tables import read_table
from workforce.streaming import retention


def _arrive(spark, df, parts=3):
    folder = scratch_path(spark, "arriving")
    df.repartition(parts).write.parquet(folder)
    return folder


def new_warehouse(spark, base):
    return Warehouse(spark, scratch_path(spark, "warehouse"), base)


def test_streamed_events_equal_the_batch_load(spark, tiny):
    stg = read_table(spark, tiny, "staging_hr_employee")
    unknown = stg.limit(3).withColumn("EmployeeNumber", F.lit(None).cast("bigint"))  # made up for the test
    source = _arrive(spark, stg.unionByName(unknown))
    wh, state = new_warehouse(spark, tiny), scratch_path(spark, "state")
    before = attrition.rolling_attrition(wh.table("retention_fact")).agg(F.sum("attrition_count")).first()[0]
    got = retention.stream_retention_events(wh, source, state, files_per_batch=1)
    batch = loads.retention_rows(stg.where("EmployeeNumber is not null"))
    assert got.columns == ["employee_id", "event_date", "event_type"]
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    assert wh.loaded(REJECTS, state).count() == 3 + stg.where("EmployeeNumber is null").count()
    # Reports over the warehouse count the streamed exits.
    after = attrition.rolling_attrition(wh.table("retention_fact")).agg(F.sum("attrition_count")).first()[0]
    assert after - before == batch.where("event_type = 'exit'").count() > 0
    # A batch load beside the stream shares no id with it.
    build_warehouse(spark, wh, wh.root)
    ids = wh.table("retention_fact").select("event_id")
    assert ids.distinct().count() == ids.count()
    # Running again over the same folder processes nothing twice.
    assert retention.stream_retention_events(wh, source, state).count() == got.count()


def test_a_stopped_batch_is_written_anew(spark, tiny, monkeypatch):
    source = _arrive(spark, read_table(spark, tiny, "staging_hr_employee"), parts=1)
    wh, state = new_warehouse(spark, tiny), scratch_path(spark, "state")

    def stop(*_):
        raise RuntimeError("stopped after writing, before the batch is committed")

    with monkeypatch.context() as patched:
        patched.setattr(retention, "commit", stop)
        with pytest.raises(Exception, match="stopped after writing"):
            retention.stream_retention_events(wh, source, state)
    assert wh.loaded("retention_fact").count() == 0
    out = retention.stream_retention_events(wh, source, state)
    assert out.count() == spark.read.parquet(source).where("EmployeeNumber is not null").count()


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_streamed_load_adds_what_a_batch_load_adds(spark, tiny, files_per_batch):
    extract = read_table(spark, tiny, "staging_hr_employee")
    source, wh = _arrive(spark, extract), new_warehouse(spark, tiny)
    got = {r.table_name: r.row_count for r in retention.stream_warehouse_load(wh, source, scratch_path(spark, "state"), files_per_batch=files_per_batch).collect()}
    sound = extract.where(F.size(quality.broken_rules(F.lit(False))) == 0)
    loaded = sound.select("EmployeeNumber").distinct().count()
    assert got["rejected"] == extract.count() - loaded
    for fact in ("performance_fact", "retention_fact"):
        assert got[fact] == read_table(spark, tiny, fact).count() + loaded
    employees = read_table(spark, tiny, "dim_employee").select("employee_id")
    assert got["dim_employee"] == employees.union(sound.select("EmployeeNumber")).distinct().count()
    assert wh.table("dim_time").where("year = 2025").count() == 365


def test_streamed_monthly_exits_equal_the_batch_counts(spark, tiny):
    events = read_table(spark, tiny, "retention_fact")
    source = _arrive(spark, events, parts=4)
    out = retention.stream_monthly_exits(spark, source, scratch_path(spark, "monthly"), scratch_path(spark, "state"))
    batch = monthly_counts(exits(events), "event_date", "exits")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, batch.collect()))


def test_running_stream_picks_up_new_files(spark, tiny):
    stg = read_table(spark, tiny, "staging_hr_employee")
    source = scratch_path(spark, "arriving")
    first, second = stg.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{source}/part-a")
    wh, state = new_warehouse(spark, tiny), scratch_path(spark, "state")
    query = retention.start_warehouse_stream(wh, f"{source}/*", state, retention.retention_events(), processing_time="1 second")
    try:
        query.processAllAvailable()
        second.write.parquet(f"{source}/part-b")
        query.processAllAvailable()
    finally:
        query.stop()
    assert wh.loaded("retention_fact", state).count() == stg.where("EmployeeNumber is not null").count()
