"""Upkeep of stored tables: purge former staff, undo repeated loads, follow department moves.

Every job writes new versions of the tables it changes into a folder of its own and
leaves the stored ones as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import schemas
from workforce.functions import DEFAULT_AS_OF, composed, date_lit, is_exit_event, is_leaver, plain_name
from workforce.operators.joins import many_rows
from workforce.plans.warehouse import write_table
from workforce.schemas import DEPARTMENT_HISTORY, PERFORMANCE_FACT, RETENTION_FACT, STAGING
from workforce.sources.records import read_records
from workforce.sources.tables import read_table, table_path

#: Days whose score load ran more than once.
RELOAD_DATES = (dt.date(2025, 3, 15),)
#: Employees who left before this day are purged.
LEFT_BEFORE = dt.date(2024, 1, 1)

REMOVED, CONFLICTS = "removed_rows", "department_conflicts"
_PURGE, _PURGE_SCHEMA = "purge", "table_name string, removed_rows bigint, remaining_rows bigint"


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_whole(df: DataFrame, table: str, target: str) -> None:
    """Write a whole table. A fact's rows of one day go to one task, so that a day is one file and not one for each task."""
    day = schemas.SPECS[table].date_column
    if day:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), day)
    write_table(df, table, table_path(target, table))


# --------------------------------------------------------------------------
# Former employees


def former_employees(retention: DataFrame, left_before=LEFT_BEFORE) -> DataFrame:
    """Employees whose last day with events lies before ``left_before`` and holds nothing but exits."""
    other = ~F.coalesce(is_exit_event(), F.lit(False))
    last = retention.groupBy("employee_id").agg(F.max(F.struct("event_date", other.alias("other"))).alias("last"))
    gone = (F.col("last.event_date") < date_lit(left_before)) & ~F.col("last.other")
    return last.where(gone & F.col("employee_id").isNotNull()).select("employee_id")


def purge_former_employees(spark: SparkSession, tables: Mapping[str, DataFrame], target: str, left_before=LEFT_BEFORE) -> DataFrame:
    """Write all tables without the rows of former employees, and return the rows removed and left of each.

    Rows without an employee stay. The counts are written last, as the record that
    the new tables are complete: ``purged_tables`` reads them only once it is there, so
    readers see all tables changed or none.
    """
    gone = _written(former_employees(tables[RETENTION_FACT], left_before), f"{target}/former_employees")
    counts = []
    for name, table in tables.items():
        key = F.col("EmployeeNumber" if name == STAGING else "employee_id")
        _write_whole(table.join(gone.withColumnRenamed("employee_id", "gone"), key == F.col("gone"), "left_anti"), name, target)
        remaining = read_table(spark, target, name).count()
        counts.append((name, table.count() - remaining, remaining))
    return _written(spark.createDataFrame(counts, _PURGE_SCHEMA).coalesce(1), table_path(target, _PURGE))


def purged_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables that a finished purge wrote under ``target``; none if it didn't finish."""
    done = read_records(spark, table_path(target, _PURGE), _PURGE_SCHEMA)
    return {row.table_name: read_table(spark, target, row.table_name) for row in done.collect()}


# --------------------------------------------------------------------------
# Repeated loads


def _repeats(fact: DataFrame, table: str, same: Sequence[str]) -> DataFrame:
    """The rows equal to one with a lower id in the columns ``same``, NULLs being equal."""
    spec = schemas.SPECS[table]
    first = fact.groupBy(*same).agg(F.min(spec.primary_key).alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    first = first.select("kept_id", *(F.col(c).alias(f"first_{c}") for c in same))
    match = [fact[c].eqNullSafe(first[f"first_{c}"]) for c in same]
    return fact.join(first, match).where(F.col(spec.primary_key) != F.col("kept_id")).select(
        F.lit(table).alias("table_name"), F.col(spec.primary_key).alias("row_id"), "kept_id", "employee_id", F.col(spec.date_column).alias("fact_date")
    )


def remove_repeated_loads(performance: DataFrame, retention: DataFrame, target: str, reload_dates: Sequence[dt.date] = RELOAD_DATES) -> DataFrame:
    """Write both facts without the rows that repeated loads added, and return the removed rows.

    On ``reload_dates`` an employee keeps one score, whatever the others say; scores of
    other days are genuine. Events of one employee, day and type are repeats on any day.
    Of each set of repeats, the row with the lowest id stays.
    """
    reloaded = performance.where(F.col("date_key").isin(*reload_dates))
    scores = _repeats(reloaded, PERFORMANCE_FACT, ["employee_id", "date_key"])
    events = _repeats(retention, RETENTION_FACT, ["employee_id", "event_date", "event_type"])
    removed = _written(scores.unionByName(events), table_path(target, REMOVED))
    for table, fact in ((PERFORMANCE_FACT, performance), (RETENTION_FACT, retention)):
        ids = removed.where(F.col("table_name") == table).select("row_id")
        _write_whole(fact.join(ids, F.col(schemas.SPECS[table].primary_key) == F.col("row_id"), "left_anti"), table, target)
    return removed


# --------------------------------------------------------------------------
# Department moves


def update_department_history(history: DataFrame, staging: DataFrame, target: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the department history with the moves that an extract shows, and return it.

    An employee on staff whose extract department differs from the current one, or who
    has none, gets an assignment from ``as_of`` on. Names count as equal whatever their
    case, outer spaces and Unicode form; blank ones are ignored. Employees whose rows name
    several departments get nothing, and these rows are written aside.

    New ids lie above all stored ones, in the order of the employees' numbers, so a
    repeated run gives the same ones.
    """
    extract = staging.where(F.col("EmployeeNumber").isNotNull() & ~F.coalesce(is_leaver(), F.lit(False)))
    extract = extract.withColumn("named", composed("Department")).where("named is not null")
    named = extract.groupBy("EmployeeNumber").agg(
        F.min("named").alias("new"), F.min(F.lower("named")).alias("low"), F.max(F.lower("named")).alias("high")
    )
    several = named.where("low != high").select("EmployeeNumber")
    extract.drop("named").join(several, "EmployeeNumber", "left_semi").write.parquet(table_path(target, CONFLICTS))

    past = history.where(F.col("start_date") <= date_lit(as_of)).select("employee_id", "start_date", "assignment_id", plain_name("department").alias("name"))
    current = past.where("name is not null").groupBy("employee_id").agg(F.max_by("name", F.struct("start_date", "assignment_id")).alias("name"))
    moved = named.where("low = high").join(many_rows(current), F.col("EmployeeNumber") == F.col("employee_id"), "left").where("name is null or name != low")
    last_id = history.agg(F.max("assignment_id")).first()[0] or 0
    lowest = staging.agg(F.min("EmployeeNumber")).first()[0] or 0
    added = moved.select(
        (F.col("EmployeeNumber") - lowest + last_id + 1).alias("assignment_id"),
        F.col("EmployeeNumber").alias("employee_id"), date_lit(as_of).alias("start_date"), F.col("new").alias("department"),
    )
    write_table(history.unionByName(added), DEPARTMENT_HISTORY, table_path(target, DEPARTMENT_HISTORY))
    return read_table(history.sparkSession, target, DEPARTMENT_HISTORY)
