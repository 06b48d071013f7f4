"""Intermediate tables on the session's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.session import scratch_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the
    measured size of the result, so that a join broadcasts it only when it is
    small. ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
