"""Who was on staff when, and in which department: the history behind models and trends.

An employee is on staff on a day if they have events up to it and those on the latest
such day aren't all exits. Repeated events thus change nothing, and an exit of someone
who isn't on staff doesn't count. All jobs put an employee's periods on staff,
assignments and scores on one line of time, which cuts the periods into spans. Months
are listed only after that, so no shuffle and no sort holds a row for each of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions import DEFAULT_AS_OF, as_date, date_lit, is_leaver, month_start, percent2, plain_name
from workforce.functions.columns import EXIT_EVENT, HIRE_EVENT
from workforce.plans.reports.sql import exact_percent

FIRST_MONTH, LAST_MONTH = dt.date(2023, 1, 1), dt.date(2025, 5, 1)
FIRST_TURNOVER_MONTH = dt.date(2023, 2, 1)
EVENTS = (HIRE_EVENT, "rehire", EXIT_EVENT)
#: Months after which staying or leaving is judged.
OUTLOOK = 6


def _event_days(retention: DataFrame) -> DataFrame:
    """One row for each employee and day with events: whether they are on staff from then on."""
    events = retention.where(F.col("event_type").isin(*EVENTS) & F.col("event_date").isNotNull())
    return events.groupBy("employee_id", F.col("event_date").alias("day")).agg(F.bool_or(F.col("event_type") != EXIT_EVENT).alias("on_staff"))


def staff_periods(retention: DataFrame) -> DataFrame:
    """The periods that employees were on staff: ``start`` and ``end``, the first day off staff (NULL if none)."""
    own = Window.partitionBy("employee_id").orderBy("day")
    changes = _event_days(retention).withColumn("before", F.lag("on_staff", 1, False).over(own)).where("on_staff != before")
    return changes.withColumn("end", F.lead("day").over(own)).where("on_staff").select("employee_id", F.col("day").alias("start"), "end")


def _known_spans(periods: DataFrame, history: DataFrame, *others: DataFrame) -> DataFrame:
    """``periods`` cut where something known about an employee changes.

    One row for each span: ``employee_id``, ``day`` and ``next``, its first day and the day
    after it (NULL if there is none), ``end`` of the period, and the ``department`` the
    employee belonged to. Of the assignments up to a day the latest counts, on one day the
    one with the highest id; those without a name are ignored. ``others`` are further dated
    facts about employees, whose latest values are added in the same way.
    """
    named = history.select("employee_id", F.col("start_date").alias("day"), "assignment_id", plain_name("department").alias("department"))
    assigned = named.where("department is not null").groupBy("employee_id", "day").agg(F.max_by("department", "assignment_id").alias("department"))
    line = periods.select("employee_id", F.col("start").alias("day"), F.struct("end").alias("period"))
    facts = (assigned, *others)
    for fact in facts:
        line = line.unionByName(fact, allowMissingColumns=True)
    own = Window.partitionBy("employee_id").orderBy("day")
    past = own.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    values = [c for c in line.columns if c not in ("employee_id", "day")]
    latest = [F.last(c, ignorenulls=True).over(past).alias(c) for c in values]
    spans = line.select("employee_id", "day", *latest, F.lead("day").over(own).alias("next"))
    # Facts of one day leave empty spans between them.
    spans = spans.where("period is not null and (next is null or day < next)").withColumn("end", F.col("period.end")).drop("period")
    return spans.where("end is null or day < end").withColumn("next", F.least("next", "end"))


def _month_ends(first: dt.date, last: dt.date) -> Column:
    """The months from ``first`` to ``last`` whose last day lies in a span; NULL if there are none."""
    low = F.greatest(month_start("day"), F.lit(first))
    high = F.least(F.add_months(month_start("next"), -1), F.lit(last))
    return F.when(low <= high, F.sequence(low, high, F.expr("interval 1 month")))


def employee_months(
    retention: DataFrame, history: DataFrame, performance: DataFrame, first_month=FIRST_MONTH, last_month=LAST_MONTH, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """One row per employee and month at whose end they were on staff, with what was known then.

    ``latest_score`` is the mean score of the last day with one. ``left_within_6_months``
    tells whether the employee was off staff on any day of the next six months; it is NULL
    if these aren't over by ``as_of``. Facts dated after a month change nothing else in it.
    """
    scores = performance.where("performance_score is not null").groupBy("employee_id", F.col("date_key").alias("day")).agg(F.avg("performance_score").alias("latest_score"))
    spans = _known_spans(staff_periods(retention), history, scores)
    months = spans.select("*", F.explode(_month_ends(as_date(first_month), as_date(last_month))).alias("month"))
    until = F.last_day(F.add_months("month", OUTLOOK))
    left = F.when(until <= date_lit(as_of), F.coalesce(F.col("end") <= until, F.lit(False)))
    return months.select("employee_id", "month", "department", "latest_score", left.alias("left_within_6_months"))


_ON_STAFF_SQL = """
d AS (
  SELECT employee_id, event_date AS day, bool_or(event_type <> 'exit') AS on_staff
  FROM retention_fact WHERE event_type IN ('hire', 'rehire', 'exit') GROUP BY 1, 2
), h AS (
  SELECT *, lower(trim(nfc_normalize(department))) AS name FROM department_history WHERE trim(department) <> ''
)"""


def _asked_days_sql(days: str) -> str:
    """Employees on staff on each of the days of a query, with their department."""
    return f"""s AS (
  SELECT d.employee_id, m.day, m.month, arg_max(d.on_staff, d.day) AS on_staff
  FROM ({days}) m JOIN d ON d.day <= m.day GROUP BY 1, 2, 3
), p AS (
  SELECT s.employee_id, s.day, s.month, arg_max(h.name, (h.start_date, h.assignment_id)) AS department
  FROM s LEFT JOIN h ON h.employee_id = s.employee_id AND h.start_date <= s.day WHERE s.on_staff GROUP BY 1, 2, 3
)"""


def _months_sql(first: dt.date, last: dt.date) -> str:
    return f"SELECT CAST(m AS DATE) AS month, last_day(CAST(m AS DATE)) AS day FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH) t(m)"


EMPLOYEE_MONTHS_SQL = f"""
WITH {_ON_STAFF_SQL}, {_asked_days_sql(_months_sql(FIRST_MONTH, LAST_MONTH))}, f AS (
  SELECT employee_id, date_key, avg(performance_score) AS score FROM performance_fact WHERE performance_score IS NOT NULL GROUP BY 1, 2
), g AS (
  SELECT p.employee_id, p.month, arg_max(f.score, f.date_key) AS latest_score
  FROM p JOIN f ON f.employee_id = p.employee_id AND f.date_key <= p.day GROUP BY 1, 2
)
SELECT p.employee_id, p.month, p.department, g.latest_score,
       CASE WHEN last_day(p.month + INTERVAL {OUTLOOK} MONTH) <= DATE '{DEFAULT_AS_OF}' THEN EXISTS (
         SELECT 1 FROM d WHERE d.employee_id = p.employee_id AND NOT d.on_staff AND d.day > p.day
           AND d.day <= last_day(p.month + INTERVAL {OUTLOOK} MONTH)) END AS left_within_6_months
FROM p LEFT JOIN g ON g.employee_id = p.employee_id AND g.month = p.month
"""


def turnover_by_department(retention: DataFrame, history: DataFrame, first_month=FIRST_TURNOVER_MONTH, last_month=LAST_MONTH) -> DataFrame:
    """Leavers of each department and month against the mean of its staff before and after the month.

    A leaver counts for the department of the day before, and once for each department
    left in a month. Employees without a known department form the department NULL.
    """
    first, last = as_date(first_month), as_date(last_month)
    before_first = (first - dt.timedelta(days=1)).replace(day=1)
    spans = _known_spans(staff_periods(retention), history)
    # An employee is in one span at a month's end, so spans of the same months are counted before these are listed.
    alike = spans.groupBy("department", _month_ends(before_first, last).alias("months")).agg(F.count("employee_id").alias("n"))
    staff = alike.select(F.explode("months").alias("month"), "department", F.lit(False).alias("leaves"), "n")
    leaving = spans.where("next = end").groupBy(month_start("end").alias("month"), "department").agg(F.count_distinct("employee_id").alias("n"))
    counts = staff.unionByName(leaving.withColumn("leaves", F.lit(True)))
    # The staff at a month's end is the staff after it and the staff before the next one.
    roles = F.when(F.col("leaves"), F.array(F.lit("leavers"))).otherwise(F.array(F.lit("staff_after"), F.lit("staff_before")))
    spread = counts.select("month", "department", "n", F.explode(roles).alias("role"))
    spread = spread.withColumn("month", F.when(F.col("role") == "staff_before", F.add_months("month", 1)).otherwise(F.col("month")))

    def total(role: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("role") == role, F.col("n"))), F.lit(0)).alias(role)

    found = spread.where(F.col("month").between(first, last)).groupBy("month", "department").agg(*map(total, ("staff_before", "staff_after", "leavers")))
    return found.withColumn("turnover_percent", percent2(2 * F.col("leavers"), F.col("staff_before") + F.col("staff_after"))).orderBy("month", F.asc_nulls_last("department"))


TURNOVER_BY_DEPARTMENT_SQL = f"""
WITH {_ON_STAFF_SQL}, x AS (
  SELECT employee_id, day, on_staff, lag(on_staff) OVER (PARTITION BY employee_id ORDER BY day) AS before FROM d
), {_asked_days_sql(_months_sql(FIRST_MONTH, LAST_MONTH))}, l AS (
  SELECT x.employee_id, x.day, arg_max(h.name, (h.start_date, h.assignment_id)) AS department
  FROM x LEFT JOIN h ON h.employee_id = x.employee_id AND h.start_date < x.day WHERE x.before AND NOT x.on_staff GROUP BY 1, 2
), c AS (
  SELECT month, department, 0 AS b, count(*) AS a, 0 AS n FROM p GROUP BY 1, 2
  UNION ALL SELECT CAST(month + INTERVAL 1 MONTH AS DATE), department, count(*), 0, 0 FROM p GROUP BY 1, 2
  UNION ALL SELECT CAST(date_trunc('month', day) AS DATE), department, 0, 0, count(DISTINCT employee_id) FROM l GROUP BY 1, 2
)
SELECT month, department, CAST(sum(b) AS BIGINT) AS staff_before, CAST(sum(a) AS BIGINT) AS staff_after,
       CAST(sum(n) AS BIGINT) AS leavers, {exact_percent("2 * sum(n)", "sum(a) + sum(b)")} AS turnover_percent
FROM c WHERE month BETWEEN DATE '{FIRST_TURNOVER_MONTH}' AND DATE '{LAST_MONTH}' GROUP BY 1, 2
ORDER BY month, department NULLS LAST
"""


def reconcile_attrition_records(staging: DataFrame, retention: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Employees on whom the extract and the events disagree about whether they have left.

    The extract says 'left' or 'staff' if all its rows of an employee do, 'unclear' if they
    say different or other things, and 'missing' if there are none. As it drops former
    staff, 'missing' agrees with events that say 'left'.
    """
    stays = F.coalesce(F.col("Attrition") == "No", F.lit(False))
    leaves = F.coalesce(is_leaver(), F.lit(False))
    said = staging.where("EmployeeNumber is not null").groupBy(F.col("EmployeeNumber").alias("employee_id")).agg(
        F.when(F.bool_and(leaves), "left").when(F.bool_and(stays), "staff").otherwise("unclear").alias("extract_status")
    )
    last = _event_days(retention.where(F.col("event_date") <= date_lit(as_of))).groupBy("employee_id").agg(F.max_by("on_staff", "day").alias("on_staff"))
    events = last.select("employee_id", F.when(F.col("on_staff"), "staff").otherwise("left").alias("event_status"))
    both = said.join(events, "employee_id", "full").fillna("missing", ["extract_status", "event_status"])
    return both.where("extract_status != event_status and not (extract_status = 'missing' and event_status = 'left')")


RECONCILE_ATTRITION_RECORDS_SQL = f"""
WITH {_ON_STAFF_SQL}, e AS (
  SELECT employee_id, CASE WHEN arg_max(on_staff, day) THEN 'staff' ELSE 'left' END AS status
  FROM d WHERE day <= DATE '{DEFAULT_AS_OF}' GROUP BY 1
), x AS (
  SELECT EmployeeNumber AS employee_id, CASE
    WHEN count(*) FILTER (WHERE Attrition = 'Yes') = count(*) THEN 'left'
    WHEN count(*) FILTER (WHERE Attrition = 'No') = count(*) THEN 'staff' ELSE 'unclear' END AS status
  FROM staging_hr_employee WHERE EmployeeNumber IS NOT NULL GROUP BY 1
)
SELECT employee_id, coalesce(x.status, 'missing') AS extract_status, coalesce(e.status, 'missing') AS event_status
FROM x FULL JOIN e USING (employee_id)
WHERE coalesce(x.status, 'missing') <> coalesce(e.status, 'missing') AND NOT (x.status IS NULL AND e.status = 'left')
"""
