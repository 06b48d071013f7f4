"""Small tables that record which written folders are complete.

A job that may be stopped writes its result into a new folder and records it
afterwards, so readers see only whole results and nothing is overwritten.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The records so far; an empty table before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def add_record(spark: SparkSession, path: str, schema: str, *rows: tuple) -> None:
    """Add one record of one or more rows; readers see all of them or none."""
    spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(path)
