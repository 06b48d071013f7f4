"""The steps of one warehouse load.

Dimensions skip keys they already hold, so re-running a step changes nothing;
facts have no such guard, so each load appends its rows again (with ids of
its own load). Every step is a pure function of DataFrames; writing is done
by ``workforce.plans.warehouse``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce import schemas
from workforce.functions import DEFAULT_AS_OF, as_date, date_lit, is_leaver, years_before
from workforce.functions.columns import EXIT_EVENT, HIRE_EVENT
from workforce.operators.joins import many_rows
from workforce.operators.keys import assign_fact_keys
from workforce.schemas import DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT, STAGING

# Calendar range loaded when none is given.
DEFAULT_CALENDAR_START = dt.date(2025, 1, 1)
DEFAULT_CALENDAR_END = dt.date(2025, 12, 31)


# --------------------------------------------------------------------------
# Schema conformance


def _lossless(c: Column, src: T.DataType, dst: T.DataType) -> tuple[Column, Column]:
    """(converted value, True when the value converts without loss)."""
    converted = c.try_cast(dst)
    if isinstance(dst, T.StringType):
        return c.cast(dst), F.lit(True)
    if isinstance(src, T.StringType):
        return converted, c.isNull() | converted.isNotNull()
    return converted, c.isNull() | (converted.isNotNull() & (converted.cast(src) == c))


def conform_schema(df: DataFrame, table: str = STAGING) -> DataFrame:
    """Rows coerced to the declared columns of ``table``, in declared order.

    Columns are matched by name; extra columns are dropped and missing ones
    become NULL. Values are carried unchanged. A value that its declared type
    cannot hold without loss fails the job when it is evaluated.
    """
    src = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in schemas.schema_of(table).fields:
        if f.name not in src:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if src[f.name] == f.dataType:
            out.append(c)
            continue
        converted, ok = _lossless(c, src[f.name], f.dataType)
        message = F.concat(
            F.lit(f"{table}.{f.name}: value cannot be held by {f.dataType.simpleString()}: "), c.cast("string")
        )
        out.append(F.when(ok, converted).otherwise(F.raise_error(message)).cast(f.dataType).alias(f.name))
    return df.select(*out)


# --------------------------------------------------------------------------
# Dimensions


def _new_employees(staging: DataFrame) -> DataFrame:
    """One candidate row per non-NULL employee number; repeated keys keep one row."""
    picked = (
        staging.where(F.col("EmployeeNumber").isNotNull())
        .groupBy(F.col("EmployeeNumber").alias("employee_id"))
        .agg(F.min(F.struct(F.col("Gender"), F.col("Department"), F.col("JobRole"))).alias("_v"))
    )
    return picked.select(
        "employee_id",
        F.lit(None).cast("string").alias("first_name"),
        F.lit(None).cast("string").alias("last_name"),
        F.col("_v.Gender").alias("gender"),
        F.lit(None).cast("date").alias("date_of_birth"),
        F.lit(None).cast("date").alias("hire_date"),
        F.col("_v.Department").alias("department"),
        F.col("_v.JobRole").alias("role"),
        F.lit(None).cast("string").alias("location"),
    )


def added_employees(staging: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Staging employees not yet in the dimension, as new dimension rows."""
    return _new_employees(staging).join(many_rows(dim_employee.select("employee_id")), "employee_id", "left_anti")


def load_dim_employee(staging: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """The dimension with unseen staging employees appended.

    Existing rows are kept unchanged even when staging shows other values.
    The candidate aggregate is hash-partitioned on the key, so the anti join
    only shuffles the dimension.
    """
    cols = schemas.columns_of(DIM_EMPLOYEE)
    return dim_employee.select(*cols).unionByName(added_employees(staging, dim_employee).select(*cols))


def calendar_days(spark, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (none if end < start)."""
    start, end = as_date(start), as_date(end)
    n = max((end - start).days + 1, 0)
    days = spark.range(0, n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_key"))
    d = F.col("date_key")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
    )


def added_days(dim_time: DataFrame, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END) -> DataFrame:
    """Days of the range that the calendar does not hold yet.

    Only the calendar's days within the range are broadcast, however long the calendar is. As
    numbers they take 1 MB; a table with keys of other types takes a whole memory page, up to 64 MB.
    """
    within = F.col("date_key").between(F.lit(as_date(start)), F.lit(as_date(end)))
    existing = F.broadcast(dim_time.where(within).select(F.unix_date("date_key").alias("_day")).distinct())
    return calendar_days(dim_time.sparkSession, start, end).join(existing, F.unix_date("date_key") == F.col("_day"), "left_anti")


def load_dim_time(dim_time: DataFrame, start=DEFAULT_CALENDAR_START, end=DEFAULT_CALENDAR_END) -> DataFrame:
    """The calendar with every missing day of [start, end] added (Sunday = 0)."""
    cols = schemas.columns_of(DIM_TIME)
    return dim_time.select(*cols).unionByName(added_days(dim_time, start, end).select(*cols))


def calendar_year_of(as_of) -> tuple[dt.date, dt.date]:
    d = as_date(as_of)
    return dt.date(d.year, 1, 1), dt.date(d.year, 12, 31)


def backfill_hire_date(dim_employee: DataFrame, staging: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Missing hire dates estimated as ``as_of`` minus the staging years at company.

    Known dates, employees without a staging row and NULL years stay as they
    are; repeated staging keys with different years use the smallest. Running
    it twice gives the same result as once.
    """
    years = (
        staging.where(F.col("EmployeeNumber").isNotNull() & F.col("YearsAtCompany").isNotNull())
        .groupBy(F.col("EmployeeNumber").alias("employee_id"))
        .agg(F.min("YearsAtCompany").alias("_years"))
    )
    joined = dim_employee.join(many_rows(years), "employee_id", "left")
    filled = F.coalesce(F.col("hire_date"), years_before(as_of, F.col("_years")))
    return joined.select(
        *[filled.alias(c) if c == "hire_date" else F.col(c) for c in schemas.columns_of(DIM_EMPLOYEE)]
    )


def replayed_employees(dim_employee: DataFrame, extracts: DataFrame) -> DataFrame:
    """The dimension after several loads, from the dimension before them and all that they loaded.

    ``extracts`` has the staging rows of the loads with each load's place in their order
    (``load_order``) and day (``as_of``). The result is the one that ``load_dim_employee``
    and ``backfill_hire_date`` give load by load: the first load to bring an employee names
    gender, department and role, and the first to bring the years at company the hire date.
    """
    known = F.col("YearsAtCompany").isNotNull()
    brought = extracts.where(F.col("EmployeeNumber").isNotNull()).groupBy(F.col("EmployeeNumber").alias("employee_id")).agg(
        F.min(F.struct("load_order", F.col("Gender").alias("gender"), F.col("Department").alias("department"), F.col("JobRole").alias("role"))).alias("_v"),
        F.min(F.when(known, F.struct("load_order", "YearsAtCompany", "as_of"))).alias("_h"),
    )
    estimate = F.add_months("_h.as_of", (F.col("_h.YearsAtCompany") * -12).cast("int"))
    brought = brought.select("employee_id", "_v.gender", "_v.department", "_v.role", estimate.alias("hire_date"))
    cols = schemas.columns_of(DIM_EMPLOYEE)
    dates = brought.select("employee_id", F.col("hire_date").alias("_estimate"))
    kept = dim_employee.join(many_rows(dates), "employee_id", "left").withColumn("hire_date", F.coalesce("hire_date", "_estimate"))
    added = brought.join(many_rows(dim_employee.select("employee_id")), "employee_id", "left_anti")
    return kept.select(*cols).unionByName(added, allowMissingColumns=True).select(*cols)


# --------------------------------------------------------------------------
# Facts


def performance_rows(staging: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One score row per staging row (repeats included), dated ``as_of``."""
    return staging.select(
        F.col("EmployeeNumber").alias("employee_id"),
        date_lit(as_of).alias("date_key"),
        F.col("PerformanceRating").alias("performance_score"),
    )


def retention_rows(staging: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One event per staging row: 'exit' when Attrition is exactly 'Yes', else 'hire'."""
    return staging.select(
        F.col("EmployeeNumber").alias("employee_id"),
        date_lit(as_of).alias("event_date"),
        F.when(is_leaver(), F.lit(EXIT_EVENT)).otherwise(F.lit(HIRE_EVENT)).alias("event_type"),
    )


def load_performance_fact(staging: DataFrame, as_of=DEFAULT_AS_OF, load_id: int = 1) -> DataFrame:
    """The rows one load appends to the performance fact, with this load's ids."""
    keyed = assign_fact_keys(performance_rows(staging, as_of), load_id, "perf_id")
    return keyed.select(*schemas.columns_of(PERFORMANCE_FACT))


def load_retention_fact(staging: DataFrame, as_of=DEFAULT_AS_OF, load_id: int = 1) -> DataFrame:
    """The rows one load appends to the retention fact, with this load's ids."""
    keyed = assign_fact_keys(retention_rows(staging, as_of), load_id, "event_id")
    return keyed.select(*schemas.columns_of(RETENTION_FACT))


def fact_rows_for_keys(staging: DataFrame, as_of=DEFAULT_AS_OF, load_id: int = 1) -> DataFrame:
    """The score rows of a load keyed with ``fact_id``."""
    return assign_fact_keys(performance_rows(staging, as_of), load_id, "fact_id")

