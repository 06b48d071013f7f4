"""Data-quality checks: the warehouse's declared constraints as Spark jobs.

Parquet enforces no key, not-null, range, reference or length rule, so each
rule is a job that returns its violations. The loads run them before writing
and refuse to write on any violation; the quality report runs them all and
blocks nothing.

Every check reads only the columns it needs, so Parquet column pruning keeps
the scans narrow. Checks over several columns of one table are one aggregate
(one scan) whose result is unpivoted into long form.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce import schemas
from workforce.operators.joins import many_rows
from workforce.schemas import DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT, STAGING

# Label used for staging JobRole measured against dim_employee.role's limit.
ROLE_FEED_COLUMN = "JobRole->role"

# Reasons a staging row can be rejected, in the order they are reported.
REASONS = ("null_key", "duplicate_key", "missing_required", "too_long", "bad_rating")

# Staging columns that the employee dimension requires.
STAGING_REQUIRED_FOR_LOAD = ("Gender", "Department", "JobRole", "PerformanceRating")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def collect_summaries(frames: list[DataFrame], parallel: int = 8) -> DataFrame:
    """Run independent small summaries as concurrent jobs and stack their rows.

    Each frame must be a summary of a few rows (counts per rule, per table).
    Submitting them as separate jobs from driver threads lets their stages
    run side by side, where one union of many aggregates would make the
    adaptive planner re-plan the whole union after every finished stage.
    The frames must share one schema.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        parts = list(pool.map(lambda df: df.collect(), frames))
    rows = [tuple(row) for part in parts for row in part]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in frames[0].schema.fields])
    return frames[0].sparkSession.createDataFrame(rows, schema)


def text_length(col: str | Column) -> Column:
    """Code points after trailing spaces are removed; leading spaces count."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.rtrim(c))


# --------------------------------------------------------------------------
# Validation reports on the employee dimension


def check_missing_hire_dates(dim_employee: DataFrame) -> DataFrame:
    """One row: employees with no hire date."""
    return dim_employee.agg(F.count_if(F.col("hire_date").isNull()).alias("missing_hire_dates"))


CHECK_MISSING_HIRE_DATES_SQL = """
SELECT CAST(count(*) FILTER (WHERE hire_date IS NULL) AS BIGINT) AS missing_hire_dates FROM dim_employee
"""


def check_missing_gender(dim_employee: DataFrame) -> DataFrame:
    """One row: employees whose gender is NULL or exactly ''."""
    g = F.col("gender")
    return dim_employee.agg(F.count_if(g.isNull() | (g == F.lit(""))).alias("missing_gender"))


CHECK_MISSING_GENDER_SQL = """
SELECT CAST(count(*) FILTER (WHERE gender IS NULL OR gender = '') AS BIGINT) AS missing_gender FROM dim_employee
"""


def check_invalid_departments(dim_employee: DataFrame) -> DataFrame:
    """Rows whose department is NULL or exactly '', one group per kind."""
    d = F.col("department")
    return (
        dim_employee.where(d.isNull() | (d == F.lit("")))
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("department").asc_nulls_last())
    )


CHECK_INVALID_DEPARTMENTS_SQL = """
SELECT department, CAST(count(*) AS BIGINT) AS count FROM dim_employee
WHERE department IS NULL OR department = '' GROUP BY 1 ORDER BY 1 NULLS LAST
"""


# --------------------------------------------------------------------------
# Declared constraints


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values of one table that are NULL or held by more than one row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1)).select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"),
        "row_count",
    )


def check_primary_key(
    staging: DataFrame, dim_employee: DataFrame, dim_time: DataFrame, performance: DataFrame, retention: DataFrame
) -> DataFrame:
    """Duplicate or NULL keys of every table that declares a primary key."""
    frames = dict(zip(schemas.TABLE_NAMES, (staging, dim_employee, dim_time, performance, retention)))
    return _union(
        [primary_key_violations(df, t, schemas.SPECS[t].primary_key) for t, df in frames.items()]
    )


def _pk_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS key_column, CAST({key} AS VARCHAR) AS key_value, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM {table} GROUP BY {key} "
        f"HAVING {key} IS NULL OR count(*) > 1"
    )


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(_pk_sql(t, schemas.SPECS[t].primary_key) for t in schemas.TABLE_NAMES)


def not_null_violations(df: DataFrame, table: str, columns) -> DataFrame:
    """NULL count of each listed column of one table, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], list(columns), "column_name", "violations")
    return stacked.select(F.lit(table).alias("table_name"), "column_name", F.col("violations").cast("bigint"))


def check_not_null(
    staging: DataFrame, dim_employee: DataFrame, dim_time: DataFrame, performance: DataFrame, retention: DataFrame
) -> DataFrame:
    """NULL counts of every column a schema declares required (0 included)."""
    frames = dict(zip(schemas.TABLE_NAMES, (staging, dim_employee, dim_time, performance, retention)))
    # One row per required column, so the per-table scans run as concurrent jobs.
    return collect_summaries([not_null_violations(df, t, schemas.SPECS[t].required) for t, df in frames.items()])


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {t}"
    for t in schemas.TABLE_NAMES
    for c in schemas.SPECS[t].required
)


def foreign_key_violations(
    fact: DataFrame, table: str, id_col: str, date_col: str, dim_employee: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Rows of one fact whose employee or date is missing from its dimension.

    The employee check first reduces the fact to its distinct employee ids
    (partial aggregation makes that exchange far smaller than the rows), finds
    the orphans among them with an anti join, and only then picks the orphan
    rows with a semi join, which AQE broadcasts when the orphan list is small.
    The calendar holds one row per day, so its keys are broadcast.
    """
    ids = fact.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    orphan_ids = ids.join(many_rows(dim_employee.select("employee_id")), "employee_id", "left_anti")
    bad_employee = fact.join(orphan_ids, "employee_id", "left_semi").withColumn("missing", F.lit("employee"))
    days = F.broadcast(dim_time.select(F.col("date_key").alias(date_col)).distinct())
    bad_date = (
        fact.where(F.col(date_col).isNotNull())
        .join(days, date_col, "left_anti")
        .withColumn("missing", F.lit("date"))
    )
    return bad_employee.unionByName(bad_date).select(
        F.lit(table).alias("table_name"),
        F.col(id_col).alias("fact_id"),
        "employee_id",
        F.col(date_col).alias("fact_date"),
        "missing",
    )


def check_foreign_key(
    performance: DataFrame, retention: DataFrame, dim_employee: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Fact rows whose employee or date is missing from its dimension."""
    return foreign_key_violations(
        performance, PERFORMANCE_FACT, "perf_id", "date_key", dim_employee, dim_time
    ).unionByName(foreign_key_violations(retention, RETENTION_FACT, "event_id", "event_date", dim_employee, dim_time))


def _fk_sql(table: str, id_col: str, date_col: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, f.{id_col} AS fact_id, f.employee_id, f.{date_col} AS fact_date, "
        f"'employee' AS missing FROM {table} f WHERE f.employee_id IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM dim_employee e WHERE e.employee_id = f.employee_id)\n"
        f"UNION ALL\n"
        f"SELECT '{table}', f.{id_col}, f.employee_id, f.{date_col}, 'date' FROM {table} f "
        f"WHERE f.{date_col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.date_key = f.{date_col})"
    )


CHECK_FOREIGN_KEY_SQL = (
    _fk_sql(PERFORMANCE_FACT, "perf_id", "date_key") + "\nUNION ALL\n" + _fk_sql(RETENTION_FACT, "event_id", "event_date")
)


def check_score_range(performance: DataFrame, lo: int = schemas.SCORE_RANGE[0], hi: int = schemas.SCORE_RANGE[1]):
    """Performance rows whose score lies outside lo..hi (NULL is left to the not-null check)."""
    s = F.col("performance_score")
    return performance.where((s < lo) | (s > hi)).select("perf_id", "employee_id", "date_key", "performance_score")


CHECK_SCORE_RANGE_SQL = f"""
SELECT perf_id, employee_id, date_key, performance_score FROM performance_fact
WHERE performance_score < {schemas.SCORE_RANGE[0]} OR performance_score > {schemas.SCORE_RANGE[1]}
"""


def length_limits() -> list[tuple[str, str, str, int]]:
    """(table, column reported, column read, limit) for every text limit checked."""
    out = []
    for t in (STAGING, DIM_EMPLOYEE, RETENTION_FACT):
        for col, n in schemas.SPECS[t].max_length.items():
            out.append((t, col, col, n))
    out.append((STAGING, ROLE_FEED_COLUMN, "JobRole", schemas.ROLE_LIMIT))
    return out


def string_length_violations(df: DataFrame, table: str, limits: list[tuple[str, str, int]]) -> DataFrame:
    """Over-long values per listed column of one table, in one scan."""
    aliases = [f"_c{i}" for i in range(len(limits))]
    counts = df.agg(
        *[F.count_if(text_length(src) > F.lit(n)).alias(a) for a, (_, src, n) in zip(aliases, limits)]
    )
    stacked = counts.unpivot([], aliases, "_alias", "violations")
    names = F.create_map(*[x for a, (name, _, _) in zip(aliases, limits) for x in (F.lit(a), F.lit(name))])
    return stacked.select(
        F.lit(table).alias("table_name"),
        names[F.col("_alias")].alias("column_name"),
        F.col("violations").cast("bigint"),
    )


def check_string_length(staging: DataFrame, dim_employee: DataFrame, retention: DataFrame) -> DataFrame:
    """Text values longer than their declared limit, per listed column (0 included)."""
    frames = {STAGING: staging, DIM_EMPLOYEE: dim_employee, RETENTION_FACT: retention}
    by_table: dict[str, list[tuple[str, str, int]]] = {}
    for t, name, src, n in length_limits():
        by_table.setdefault(t, []).append((name, src, n))
    # One row per listed column, so the per-table scans run as concurrent jobs.
    return collect_summaries([string_length_violations(frames[t], t, lims) for t, lims in by_table.items()])


CHECK_STRING_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{name}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE length(rtrim({src}, ' ')) > {n}) AS BIGINT) AS violations FROM {t}"
    for t, name, src, n in length_limits()
)


# --------------------------------------------------------------------------
# Quarantine of the raw extract


def broken_rules(duplicate: Column) -> Column:
    """The names of the load rules that a staging row breaks, in rule order; ``duplicate`` tells of a repeated key."""
    limits = [(src, n) for t, _, src, n in length_limits() if t == STAGING]
    too_long = reduce(lambda a, b: a | b, [F.coalesce(text_length(src) > F.lit(n), F.lit(False)) for src, n in limits])
    rating = F.col("PerformanceRating")
    lo, hi = schemas.SCORE_RANGE
    rules = [
        ("null_key", F.col("EmployeeNumber").isNull()),
        ("duplicate_key", duplicate),
        ("missing_required", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in STAGING_REQUIRED_FOR_LOAD])),
        ("too_long", too_long),
        ("bad_rating", F.coalesce((rating < lo) | (rating > hi), F.lit(False))),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()).cast(T.ArrayType(T.StringType()))


def quarantine_staging_rows(staging: DataFrame) -> DataFrame:
    """Every staging row with ``reasons``: the rules it breaks, in rule order.

    An empty list means the row can be loaded. Duplicate keys are found with an
    aggregate joined back on the key (no window, so a hot key is not sorted in
    one task; AQE splits it in the join).
    """
    key = "EmployeeNumber"
    repeated = (
        staging.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") > 1)
        .select(key, F.lit(True).alias("_dup"))
    )
    reasons = broken_rules(F.col("_dup").isNotNull())
    return staging.join(many_rows(repeated), key, "left").select(*schemas.columns_of(STAGING), reasons.alias("reasons"))


# --------------------------------------------------------------------------
# All checks as one report


def quality_report(
    staging: DataFrame, dim_employee: DataFrame, dim_time: DataFrame, performance: DataFrame, retention: DataFrame
) -> DataFrame:
    """Every check over the five tables as one long-form report.

    Columns: check_name, table_name, column_name, violations. Zero rows are
    kept so that a clean run is visible; nothing here fails or blocks a load.
    """
    schema_cols = ["check_name", "table_name", "column_name", "violations"]

    def as_report(df: DataFrame, check: str, table: Column, column: Column, violations: Column) -> DataFrame:
        return df.select(
            F.lit(check).alias("check_name"),
            table.cast("string").alias("table_name"),
            column.cast("string").alias("column_name"),
            violations.cast("bigint").alias("violations"),
        )

    parts = [
        as_report(check_missing_hire_dates(dim_employee), "check_missing_hire_dates", F.lit(DIM_EMPLOYEE),
                  F.lit("hire_date"), F.col("missing_hire_dates")),
        as_report(check_missing_gender(dim_employee), "check_missing_gender", F.lit(DIM_EMPLOYEE), F.lit("gender"),
                  F.col("missing_gender")),
        as_report(
            dim_employee.agg(
                F.count_if(F.col("department").isNull() | (F.col("department") == F.lit(""))).alias("n")
            ),
            "check_invalid_departments", F.lit(DIM_EMPLOYEE), F.lit("department"), F.col("n"),
        ),
    ]
    pk = check_primary_key(staging, dim_employee, dim_time, performance, retention)
    pk_counts = pk.groupBy("table_name", "key_column").agg(F.sum("row_count").alias("n"))
    all_tables = dim_time.sparkSession.createDataFrame(
        [(t, schemas.SPECS[t].primary_key) for t in schemas.TABLE_NAMES], "table_name string, key_column string"
    )
    pk_counts = all_tables.join(pk_counts, ["table_name", "key_column"], "left")
    parts.append(
        as_report(pk_counts, "check_primary_key", F.col("table_name"), F.col("key_column"),
                  F.coalesce(F.col("n"), F.lit(0)))
    )
    parts.append(
        as_report(check_not_null(staging, dim_employee, dim_time, performance, retention), "check_not_null",
                  F.col("table_name"), F.col("column_name"), F.col("violations"))
    )
    fk = check_foreign_key(performance, retention, dim_employee, dim_time)
    fk_kinds = dim_time.sparkSession.createDataFrame(
        [(t, kind) for t in (PERFORMANCE_FACT, RETENTION_FACT) for kind in ("employee", "date")],
        "table_name string, missing string",
    )
    fk_counts = fk_kinds.join(
        fk.groupBy("table_name", "missing").agg(F.count(F.lit(1)).alias("n")), ["table_name", "missing"], "left"
    )
    parts.append(
        as_report(fk_counts, "check_foreign_key", F.col("table_name"), F.when(F.col("missing") == "employee", "employee_id").otherwise("date"), F.coalesce(F.col("n"), F.lit(0)))
    )
    parts.append(
        as_report(check_score_range(performance).agg(F.count(F.lit(1)).alias("n")), "check_score_range",
                  F.lit(PERFORMANCE_FACT), F.lit("performance_score"), F.col("n"))
    )
    parts.append(
        as_report(check_string_length(staging, dim_employee, retention), "check_string_length", F.col("table_name"),
                  F.col("column_name"), F.col("violations"))
    )
    return collect_summaries([p.select(*schema_cols) for p in parts])
