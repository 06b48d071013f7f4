"""Builders for the SQL texts that state each report's result (DuckDB dialect).

Each report module keeps, beside its DataFrame code, a SQL text stating what the
report returns; the tests run that SQL in DuckDB over the same Parquet tables
and compare. These builders keep the repeated shapes in one place.

Rounding in the SQL is done in integer arithmetic, half away from zero, so that
it states the exact answer rather than one more floating-point computation.
Counts and sums are cast to BIGINT so that the types line up with Spark's.
"""

from __future__ import annotations


def exact_mean(col: str) -> str:
    """Mean of the non-NULL values of ``col`` rounded half away from zero to 2 places."""
    s = f"sum({col})"
    n = f"count({col})"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE "
        f"CAST(sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})) AS DOUBLE) / 100 END"
    )


def exact_ratio(num: str, den: str) -> str:
    """num / den (both expressions) rounded half away from zero to 2 places."""
    return (
        f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
        f"CAST(sign({num}) * ((200 * abs({num}) + ({den})) // (2 * ({den}))) AS DOUBLE) / 100 END"
    )


def exact_percent(hits: str, total: str) -> str:
    """100 * hits / total rounded half away from zero to 2 places."""
    return exact_ratio(f"(100 * ({hits}))", total)


def _select_keys(keys, names):
    names = names or keys
    return ", ".join(k if k == n else f"{k} AS {n}" for k, n in zip(keys, names))


def mean_by_sql(table, keys, value, alias, names=None, limit=None) -> str:
    names = names or keys
    lim = f" LIMIT {limit}" if limit else ""
    ties = ", ".join(f"{n} ASC NULLS LAST" for n in names)
    return (
        f"SELECT {_select_keys(keys, names)}, {exact_mean(value)} AS {alias} "
        f"FROM {table} GROUP BY {', '.join(keys)} "
        f"ORDER BY {alias} DESC NULLS FIRST, {ties}{lim}"
    )


def sum_by_sql(table, keys, value, alias) -> str:
    ties = ", ".join(f"{k} ASC NULLS LAST" for k in keys)
    return (
        f"SELECT {', '.join(keys)}, CAST(sum({value}) AS BIGINT) AS {alias} "
        f"FROM {table} GROUP BY {', '.join(keys)} ORDER BY {alias} DESC NULLS FIRST, {ties}"
    )


def count_by_sql(table, keys, order, names=None, alias="employee_count") -> str:
    names = names or keys
    parts = []
    for col, direction in order:
        parts.append(f"{col} {'ASC NULLS LAST' if direction == 'asc' else 'DESC NULLS FIRST'}")
    parts += [f"{n} ASC NULLS LAST" for n in names if n not in dict(order)]
    return (
        f"SELECT {_select_keys(keys, names)}, CAST(count(*) AS BIGINT) AS {alias} "
        f"FROM {table} GROUP BY {', '.join(keys)} ORDER BY {', '.join(parts)}"
    )


def rate_by_sql(table, key_expr, key_name, total_alias, hits_alias, flag, order=None) -> str:
    order = order or "attrition_rate_percent DESC NULLS FIRST"
    return (
        f"SELECT {key_expr} AS {key_name}, CAST(count(*) AS BIGINT) AS {total_alias}, "
        f"CAST(count(*) FILTER (WHERE {flag}) AS BIGINT) AS {hits_alias}, "
        f"{exact_percent(f'count(*) FILTER (WHERE {flag})', 'count(*)')} AS attrition_rate_percent "
        f"FROM {table} GROUP BY 1 ORDER BY {order}, {key_name} ASC NULLS LAST"
    )
