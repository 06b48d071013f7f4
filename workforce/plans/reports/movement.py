"""Workforce movement: headcount over time, department moves, tenure at exit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions import is_exit_event, is_leaver, month_start, percent2, plain_name
from workforce.functions.columns import EXIT_EVENT, HIRE_EVENT
from workforce.operators.aggregates import rate_by
from workforce.operators.joins import many_rows
from workforce.plans.reports.sql import exact_percent, rate_by_sql

# Event types that put an employee on staff.
JOIN_EVENTS = (HIRE_EVENT, "rehire")


def active_headcount_by_month(retention: DataFrame) -> DataFrame:
    """Joiners, leavers and staff on hand at the end of each month with events.

    Joiners are 'hire' and 'rehire' events, leavers 'exit' events, by exact
    type. Only events that change whether an employee is on staff count, so
    repeated loads of unchanged staff add nobody, and an exit of someone who isn't on
    staff takes nobody away. Of one employee's events on one
    day, a hire comes first, then an exit, then a rehire. Headcount is the running
    total of joiners minus leavers, over one row per month.
    """
    order = F.when(F.col("event_type") == HIRE_EVENT, 0).when(F.col("event_type") == EXIT_EVENT, 1).otherwise(2)
    events = (
        retention.where(F.col("event_type").isin(*JOIN_EVENTS, EXIT_EVENT) & F.col("event_date").isNotNull())
        .select("employee_id", "event_date", order.alias("step"), (F.col("event_type") != EXIT_EVENT).alias("joins"))
        .distinct()
    )
    before = F.lag("joins", 1, False).over(Window.partitionBy("employee_id").orderBy("event_date", "step"))
    changes = events.withColumn("before", before).where("joins != before")
    monthly = changes.groupBy(month_start("event_date").alias("month")).agg(
        F.count_if("joins").alias("joiners"), F.count_if(~F.col("joins")).alias("leavers")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn(
        "headcount", F.sum(F.col("joiners") - F.col("leavers")).over(running)
    ).orderBy("month")


ACTIVE_HEADCOUNT_BY_MONTH_SQL = """
WITH e AS (
  SELECT DISTINCT employee_id, event_date, event_type <> 'exit' AS joins,
         CASE event_type WHEN 'hire' THEN 0 WHEN 'exit' THEN 1 ELSE 2 END AS step
  FROM retention_fact WHERE event_type IN ('hire', 'rehire', 'exit') AND event_date IS NOT NULL
), c AS (
  SELECT *, lag(joins, 1, false) OVER (PARTITION BY employee_id ORDER BY event_date, step) AS before FROM e
), m AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month,
         count(*) FILTER (WHERE joins) AS joiners, count(*) FILTER (WHERE NOT joins) AS leavers
  FROM c WHERE joins <> before GROUP BY 1
)
SELECT month, CAST(joiners AS BIGINT) AS joiners, CAST(leavers AS BIGINT) AS leavers,
       CAST(sum(joiners - leavers) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS headcount
FROM m ORDER BY month
"""


def department_transfers(staging: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Employees whose extract department differs from the one the dimension keeps.

    The dimension keeps the department an employee was first loaded with, so
    a move shows up only in the extract. Departments are compared with case
    and surrounding blanks ignored, so spelling variants are not moves; neither are
    accents written as separate characters, nor blank names. One row per
    (from_department, to_department) in that normalised form, with the number of
    distinct employees.
    """
    extract = staging.where(F.col("EmployeeNumber").isNotNull() & F.col("Department").isNotNull()).select(
        F.col("EmployeeNumber").alias("employee_id"), plain_name("Department").alias("to_department")
    )
    kept = dim_employee.where(F.col("department").isNotNull()).select(
        "employee_id", plain_name("department").alias("from_department")
    )
    moves = kept.join(many_rows(extract), "employee_id").where("from_department != to_department and from_department != '' and to_department != ''")
    return (
        moves.groupBy("from_department", "to_department")
        .agg(F.count_distinct("employee_id").alias("employees"))
        .orderBy(F.col("employees").desc(), "from_department", "to_department")
    )


DEPARTMENT_TRANSFERS_SQL = """
WITH m AS (
  SELECT e.employee_id, nfc_normalize(lower(trim(e.department))) AS from_department,
         nfc_normalize(lower(trim(s.Department))) AS to_department
  FROM dim_employee e JOIN staging_hr_employee s ON s.EmployeeNumber = e.employee_id
)
SELECT from_department, to_department, CAST(count(DISTINCT employee_id) AS BIGINT) AS employees
FROM m WHERE from_department <> to_department AND from_department <> '' AND to_department <> ''
GROUP BY 1, 2 ORDER BY employees DESC, from_department, to_department
"""


def exit_tenure_distribution(staging: DataFrame) -> DataFrame:
    """Leavers and attrition rate per years-at-company value, shortest tenure first."""
    return rate_by(
        staging, "YearsAtCompany", is_leaver(), "total_employees", "leavers",
        order=[("YearsAtCompany", "asc")],
    )


EXIT_TENURE_DISTRIBUTION_SQL = rate_by_sql(
    "staging_hr_employee", "YearsAtCompany", "YearsAtCompany", "total_employees", "leavers",
    "Attrition = 'Yes'", order="YearsAtCompany ASC NULLS LAST",
)


def rehire_rate_by_department(retention: DataFrame, history: DataFrame) -> DataFrame:
    """Employees who left each department, and how many of them came back later.

    An exit counts for the department of the employee's latest assignment up to that
    day; on one day the highest ``assignment_id`` holds, and assignments without a
    department don't count. Exits without an assignment form the department NULL.
    Someone who left two departments counts in both.

    Assignments and events of an employee are put in one order, so that a single
    shuffle finds the department of every exit.
    """
    named = history.select("employee_id", F.col("start_date").alias("day"), "assignment_id", plain_name("department").alias("name"))
    assigned = (
        named.where("name is not null")
        .groupBy("employee_id", "day")
        .agg(F.max_by("name", "assignment_id").alias("name"))
        .select("employee_id", "day", F.lit(0).alias("step"), "name")
    )
    events = (
        retention.where(F.col("event_type").isin(EXIT_EVENT, "rehire"))
        .select("employee_id", F.col("event_date").alias("day"), F.when(is_exit_event(), 1).otherwise(2).alias("step"))
        .distinct()
        .withColumn("name", F.lit(None).cast("string"))
    )
    own = Window.partitionBy("employee_id")
    placed = assigned.unionByName(events).select(
        "employee_id", "day", "step",
        F.last("name", ignorenulls=True).over(own.orderBy("day", "step")).alias("department"),
        F.max(F.when(F.col("step") == 2, F.col("day"))).over(own).alias("last_rehire"),
    )
    left = placed.where("step = 1").groupBy("department", "employee_id").agg((F.min("day") < F.max("last_rehire")).alias("back"))
    return (
        left.groupBy("department")
        .agg(F.count("*").alias("leavers"), F.count_if("back").alias("returned"))
        .withColumn("rehire_rate_percent", percent2(F.col("returned"), F.col("leavers")))
        .orderBy(F.col("department").asc_nulls_last())
    )


REHIRE_RATE_BY_DEPARTMENT_SQL = f"""
WITH h AS (
  SELECT *, lower(trim(nfc_normalize(department))) AS name FROM department_history WHERE trim(department) <> ''
), x AS (
  SELECT DISTINCT employee_id, event_date FROM retention_fact WHERE event_type = 'exit'
), d AS (
  SELECT x.employee_id, x.event_date, arg_max(h.name, (h.start_date, h.assignment_id)) AS department
  FROM x LEFT JOIN h ON h.employee_id = x.employee_id AND h.start_date <= x.event_date GROUP BY 1, 2
), b AS (
  SELECT d.department, d.employee_id, EXISTS (
    SELECT 1 FROM retention_fact r
    WHERE r.event_type = 'rehire' AND r.employee_id = d.employee_id AND r.event_date > d.event_date) AS back
  FROM d
)
SELECT department, count(DISTINCT employee_id) AS leavers, count(DISTINCT employee_id) FILTER (WHERE back) AS returned,
       {exact_percent("count(DISTINCT employee_id) FILTER (WHERE back)", "count(DISTINCT employee_id)")} AS rehire_rate_percent
FROM b GROUP BY 1 ORDER BY department NULLS LAST
"""
