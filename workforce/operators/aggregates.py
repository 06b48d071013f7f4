"""Grouped means, sums, counts and rates, with NULL-safe ordering.

These are the shapes behind most reports. Each is a single ``groupBy``:
Spark aggregates partially inside every map task, so only one row per group and
task crosses the shuffle and a group holding a third of all rows costs no more
than any other. Groups are keyed by the exact stored value: case, blanks and
Unicode form are kept, and NULL and '' are groups of their own.

Ordering follows the convention of the reports: NULLs last when ascending and
first when descending. Group keys are appended ascending as a tie-break, so
results (and any ``limit``) are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions import mean2, percent2

Order = Sequence[tuple[str, str]]


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def order_columns(order: Order, tiebreak: Sequence[str] = ()) -> list[Column]:
    """Sort columns: ('col', 'asc') sorts NULLs last, ('col', 'desc') first."""
    cols = []
    seen = set()
    for name, direction in order:
        seen.add(name)
        cols.append(F.col(name).asc_nulls_last() if direction == "asc" else F.col(name).desc_nulls_first())
    cols.extend(F.col(k).asc_nulls_last() for k in tiebreak if k not in seen)
    return cols


def sort_result(df: DataFrame, order: Order, tiebreak: Sequence[str] = (), limit: int | None = None) -> DataFrame:
    """Sort a (small) aggregated result; with a limit, Spark plans a top-k."""
    out = df.orderBy(*order_columns(order, tiebreak))
    return out.limit(limit) if limit is not None else out


def rename_keys(df: DataFrame, keys: Sequence[str], names: Sequence[str] | None) -> DataFrame:
    if not names:
        return df
    for old, new in zip(keys, names):
        if old != new:
            df = df.withColumnRenamed(old, new)
    return df


def mean_by(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    alias: str,
    key_names: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Rounded mean of ``value`` per group, best first (NULL mean first)."""
    ks = _keys(keys)
    out = df.groupBy(*ks).agg(mean2(value).alias(alias))
    out = rename_keys(out, ks, key_names)
    names = list(key_names) if key_names else ks
    return sort_result(out, [(alias, "desc")], names, limit)


def sum_by(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    alias: str,
    key_names: Sequence[str] | None = None,
) -> DataFrame:
    """Sum of ``value`` per group as bigint (NULL if the group has none)."""
    ks = _keys(keys)
    out = df.groupBy(*ks).agg(F.sum(F.col(value).cast("bigint")).alias(alias))
    out = rename_keys(out, ks, key_names)
    names = list(key_names) if key_names else ks
    return sort_result(out, [(alias, "desc")], names)


def count_by(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Order,
    alias: str = "employee_count",
    key_names: Sequence[str] | None = None,
) -> DataFrame:
    """Rows per group; combinations that do not occur yield no row."""
    ks = _keys(keys)
    out = df.groupBy(*ks).agg(F.count(F.lit(1)).alias(alias))
    out = rename_keys(out, ks, key_names)
    names = list(key_names) if key_names else ks
    return sort_result(out, order, names)


def rate_by(
    df: DataFrame,
    keys: str | Sequence[str],
    flag: Column,
    total_alias: str,
    hits_alias: str,
    rate_alias: str = "attrition_rate_percent",
    order: Order | None = None,
) -> DataFrame:
    """Rows, flagged rows and their rounded percentage per group.

    Rows where ``flag`` is False or NULL count in the total only. Default order: rate descending.
    """
    ks = _keys(keys)
    out = df.groupBy(*ks).agg(
        F.count(F.lit(1)).alias(total_alias),
        F.count_if(flag).alias(hits_alias),
    )
    out = out.withColumn(rate_alias, percent2(F.col(hits_alias), F.col(total_alias)))
    return sort_result(out, order or [(rate_alias, "desc")], ks)
