"""Joins with tables that grow with the number of employees."""

from __future__ import annotations

from pyspark.sql import DataFrame


def many_rows(df: DataFrame) -> DataFrame:
    """``df`` as one side of an equi-join that is sorted and merged, never broadcast.

    Spark plans a broadcast by the size of the Parquet files. Ids and repeated texts take
    little room there, but millions of them fill the driver's memory.
    """
    return df.hint("merge")
