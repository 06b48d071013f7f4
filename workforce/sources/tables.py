"""Reading and writing the warehouse's Parquet tables.

A warehouse root is a folder (local, HDFS, object store) holding one Parquet
dataset per table, named ``<table>.parquet``. A dataset may be a single file or
a folder of part files; Spark reads both the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce import schemas


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a declared table with its declared schema (nothing is inferred).

    Declaring the schema skips footer-based schema merging, and lets Catalyst
    prune columns and push filters into the Parquet scan.
    """
    return spark.read.schema(schemas.schema_of(table)).parquet(table_path(root, table))


def read_tables(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, root, t) for t in tables]
