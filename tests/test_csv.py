"""CSV extracts: exact round trip, NULL versus empty text, whole-load rejection."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from workforce import schemas
from workforce.session import scratch_path
from workforce.sources import csv
from workforce.sources.tables import read_table

HEADER = ",".join(f"c{i}" for i in range(35))


def _line(values):
    return ",".join(values)


def _write(folder, lines):
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_round_trip_keeps_every_row(spark, odd):
    stg = read_table(spark, odd, "staging_hr_employee")
    folder = scratch_path(spark, "csv")
    csv.write_staging_csv(stg.repartition(3), folder)
    back = csv.load_staging_csv(spark, folder, scratch_path(spark, "stg"))
    assert back.schema == schemas.schema_of("staging_hr_employee")
    assert stg.exceptAll(back).count() == 0 and back.exceptAll(stg).count() == 0


def _row(text_value: str, int_value: str = "1"):
    fields = []
    for name, dtype in schemas.STAGING_COLUMNS:
        fields.append(text_value if dtype.simpleString() == "string" else int_value)
    return _line(fields)


def test_empty_unquoted_is_null_and_quoted_is_empty(spark):
    folder = scratch_path(spark, "csv")
    # Made-up extract lines; header names are deliberately wrong, fields are positional.
    _write(folder, [HEADER, _row(""), _row('""'), _row('"a, ""b""\nc"')])
    rows = csv.read_staging_csv(spark, folder).collect()
    values = sorted([r.Department for r in rows], key=lambda v: (v is not None, v or ""))
    assert values == [None, "", 'a, "b"\nc']


def test_malformed_value_rejects_the_load(spark):
    folder = scratch_path(spark, "csv")
    _write(folder, [HEADER, _row("x"), _row("x", int_value="oops")])
    target = scratch_path(spark, "stg")
    with pytest.raises(Exception):
        csv.load_staging_csv(spark, folder, target)
    with pytest.raises(Exception):
        spark.read.parquet(os.path.join(target, "staging_hr_employee.parquet")).count()


def test_wrong_field_count_rejects_the_load(spark):
    folder = scratch_path(spark, "csv")
    _write(folder, [HEADER, _row("x"), "1,2,3"])
    with pytest.raises(Exception):
        csv.load_staging_csv(spark, folder, scratch_path(spark, "stg"))


def test_only_files_with_quoted_line_breaks_are_read_whole(spark, tiny):
    """One large file, and a small one with a line break inside a quoted field."""
    rows = read_table(spark, tiny, "staging_hr_employee")
    broken = rows.limit(20).withColumn("JobRole", F.lit('Head of "R\nand" D'))  # made up for the test
    large, small = scratch_path(spark, "extracts"), scratch_path(spark, "extracts")
    csv.write_staging_csv(rows.coalesce(1), large)
    csv.write_staging_csv(broken.coalesce(1), small)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        assert {k: len(v) for k, v in csv.files_by_line_breaks(spark, [large, small]).items()} == {True: 1, False: 1}
        got = csv.read_staging_csv(spark, [large, small])
        assert got.exceptAll(rows.unionByName(broken)).count() == 0 == rows.unionByName(broken).exceptAll(got).count()
        tasks = csv.read_staging_csv(spark, large).groupBy(F.spark_partition_id()).count().count()
        assert tasks > 3
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
