"""Monthly event counts and trailing row windows.

The trailing frames run over the monthly aggregate, never over raw rows: the
aggregate has one row per month with events, so the single-partition window
that an unpartitioned frame needs only ever sees a few hundred rows, however
large the fact table grows. Frames count rows, not calendar months, so a month
without events is skipped rather than counted as zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions import month_start


def monthly_counts(df: DataFrame, date_col: str, alias: str, month_alias: str = "month") -> DataFrame:
    """Rows per calendar month of ``date_col``; months without rows are absent."""
    return df.groupBy(month_start(date_col).alias(month_alias)).agg(F.count(F.lit(1)).alias(alias))


def trailing(order_col: str, rows_back: int):
    """A window over this row and the ``rows_back`` rows before it."""
    return Window.orderBy(F.col(order_col).asc_nulls_last()).rowsBetween(-rows_back, Window.currentRow)


def trailing_sum(value: str, order_col: str, rows_back: int) -> Column:
    return F.sum(value).over(trailing(order_col, rows_back))


def trailing_mean(value: str, order_col: str, rows_back: int) -> Column:
    return F.round(F.avg(value).over(trailing(order_col, rows_back)), 2)
