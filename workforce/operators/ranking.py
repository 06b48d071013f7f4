"""Rank and lag within groups, computed so that no single task holds a group.

A ``Window.partitionBy(key)`` sends every row of a key to one task. When one
key holds a large share of the rows (a role with a third of all staff, an
employee with an outsized score history) that task sorts the share alone.
The operators here give the same answers as ``rank()`` and ``lag()`` but only
ever window over small aggregates, and join the answer back to the rows; the
join is an equi-join that AQE broadcasts when the aggregate is small. Where many
rows share a group and a value, they are spread over salts and meet a copy of the
aggregate for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of one group and value are spread over.
SALTS = 32


def _null_safe_on(cols) -> Column:
    """Null-safe equality of the listed columns of the frames aliased l and r."""
    cond = None
    for c in cols:
        e = F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
        cond = e if cond is None else cond & e
    return cond


def rank_desc_nulls_first(df: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """``rank() over (partition by group order by value desc nulls first)``.

    rank = 1 + rows of the same group that sort strictly before the row. Rows
    are first counted per (group, value); the running count over that small
    table gives each distinct value its rank, which is joined back.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.select(
        group,
        value,
        (F.coalesce(F.sum("_n").over(before), F.lit(0).cast("bigint")) + F.lit(1)).alias(alias),
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(SALTS)))
    ranks = ranks.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    joined = salted.alias("l").join(ranks.alias("r"), _null_safe_on([group, value, "_salt"]), "inner")
    return joined.select(*[F.col(f"l.{c}") for c in df.columns], F.col(f"r.{alias}"))


def lag_within(df: DataFrame, group: str, order: str, value: str, tie: str, alias: str) -> DataFrame:
    """The previous row's ``value`` within ``group``, rows ordered by
    (``order``, ``value`` NULLs first, ``tie``); NULL for a group's first row.

    Within one (group, order) cell, rows sort by value, so a row that is not
    the first of its value's run follows a row with the same value. The first
    row of a run follows the previous run of the cell, or, for the first run,
    the last row of the group's previous cell, whose value is the cell's
    maximum (NULL only if the whole cell is NULL). ``tie`` must be unique.
    """
    cell = [group, order]
    runs = df.groupBy(*cell, value).agg(F.min(tie).alias("_first_tie"))
    in_cell = Window.partitionBy(*cell).orderBy(F.col(value).asc_nulls_first())
    runs = runs.select(
        *cell,
        value,
        "_first_tie",
        F.lag(value, 1).over(in_cell).alias("_prev_in_cell"),
        F.lag(F.lit(True), 1).over(in_cell).isNull().alias("_first_run"),
    )
    cells = runs.groupBy(*cell).agg(F.max(value).alias("_cell_last"))
    by_group = Window.partitionBy(group).orderBy(F.col(order).asc_nulls_last())
    cells = cells.select(*cell, F.lag("_cell_last", 1).over(by_group).alias("_prev_cell_last"))
    runs = runs.alias("l").join(cells.alias("r"), _null_safe_on(cell), "inner").select(
        *[F.col(f"l.{c}") for c in cell],
        F.col(f"l.{value}"),
        F.col("l._first_tie"),
        F.when(F.col("l._first_run"), F.col("r._prev_cell_last"))
        .otherwise(F.col("l._prev_in_cell"))
        .alias("_run_prev"),
    )
    joined = df.alias("l").join(runs.alias("r"), _null_safe_on(cell + [value]), "inner")
    prev = F.when(F.col(f"l.{tie}") == F.col("r._first_tie"), F.col("r._run_prev")).otherwise(F.col(f"l.{value}"))
    return joined.select(*[F.col(f"l.{c}") for c in df.columns], prev.alias(alias))
