"""Helpers to compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from workforce import schemas
from workforce.sources.tables import table_path


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each warehouse table as a view of its Parquet."""
    con = duckdb.connect()
    for t in schemas.SPECS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}/**/*.parquet', union_by_name=true)"
                    if not table_path(root, t).endswith(".parquet") else
                    f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(root, t)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(type(v)), v if v is not None else 0) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows, sql_rows, ordered: bool):
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        sql_rows = sorted(sql_rows, key=_key)
    assert len(spark_rows) == len(sql_rows), f"row counts differ: {len(spark_rows)} vs {len(sql_rows)}"
    for i, (a, b) in enumerate(zip(spark_rows, sql_rows)):
        assert a == b, f"row {i} differs: spark={a} sql={b}"
