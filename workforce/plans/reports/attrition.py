"""Attrition reports: exit trends, cohort retention, rates and churn scores.

Two definitions of leaving are used, as the tables carry them:

* in the staging extract an employee has left when ``Attrition`` is exactly
  'Yes' (``is_leaver``); any other value counts in totals only;
* in the retention fact an exit is a row whose ``event_type`` is exactly
  'exit' (``is_exit_event``); repeated exit rows each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workforce.functions import (
    DEFAULT_AS_OF,
    date_lit,
    is_exit_event,
    is_leaver,
    leaver_flag,
    percent2,
    plain_name,
    role_tenure_bucket,
)
from workforce.operators.aggregates import count_by, rate_by, sort_result
from workforce.operators.joins import many_rows
from workforce.operators.windows import monthly_counts, trailing_mean, trailing_sum
from workforce.plans.reports.sql import count_by_sql, exact_percent, exact_ratio, rate_by_sql
from workforce.schemas import STAGING_COLUMNS

_STG = "staging_hr_employee"
_LEAVER = "Attrition = 'Yes'"

# Length of the trailing frames, in rows (months that had exits).
ROLLING_TOTAL_ROWS = 12
ROLLING_MEAN_ROWS = 3

# Weights of the rule-based churn score, and the thresholds they apply below.
RISK_LOW_SCORE_WEIGHT = 50
RISK_LOW_SCORE_BELOW = 3
RISK_SHORT_TENURE_WEIGHT = 30
RISK_SHORT_TENURE_BELOW = 2
RISK_LEAVER_WEIGHT = 20


def exits(retention: DataFrame) -> DataFrame:
    """The retention rows that are exits."""
    return retention.where(is_exit_event())


# --------------------------------------------------------------------------
# Exit trends


def rolling_attrition(retention: DataFrame, rows: int = ROLLING_TOTAL_ROWS) -> DataFrame:
    """Exits per month with a running total over this and the previous rows.

    The frame counts rows, so a month without exits is skipped, and the first
    rows have shorter frames.
    """
    monthly = monthly_counts(exits(retention), "event_date", "attrition_count")
    return monthly.withColumn(
        "rolling_12_month_attrition", trailing_sum("attrition_count", "month", rows - 1)
    ).orderBy(F.col("month").asc_nulls_last())


ROLLING_ATTRITION_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS attrition_count
  FROM retention_fact WHERE event_type = 'exit' GROUP BY 1
)
SELECT month, CAST(attrition_count AS BIGINT) AS attrition_count,
       CAST(sum(attrition_count) OVER (ORDER BY month ROWS BETWEEN {ROLLING_TOTAL_ROWS - 1} PRECEDING AND CURRENT ROW)
            AS BIGINT) AS rolling_12_month_attrition
FROM m ORDER BY month
"""


def rolling_avg_exits(retention: DataFrame, rows: int = ROLLING_MEAN_ROWS) -> DataFrame:
    """Exits per month with a trailing mean over this and the previous rows."""
    monthly = monthly_counts(exits(retention), "event_date", "exits")
    return monthly.withColumn("rolling_3m_avg_exits", trailing_mean("exits", "month", rows - 1)).orderBy(
        F.col("month").asc_nulls_last()
    )


ROLLING_AVG_EXITS_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, count(*) AS exits
  FROM retention_fact WHERE event_type = 'exit' GROUP BY 1
), w AS (
  SELECT month, exits,
         sum(exits) OVER (ORDER BY month ROWS BETWEEN {ROLLING_MEAN_ROWS - 1} PRECEDING AND CURRENT ROW) AS s,
         count(*) OVER (ORDER BY month ROWS BETWEEN {ROLLING_MEAN_ROWS - 1} PRECEDING AND CURRENT ROW) AS n
  FROM m
)
SELECT month, CAST(exits AS BIGINT) AS exits, {exact_ratio('s', 'n')} AS rolling_3m_avg_exits
FROM w ORDER BY month
"""


# --------------------------------------------------------------------------
# Cohorts


def cohort_retention(dim_employee: DataFrame, retention: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per hire year: employees hired, those who left in that same year, and the share kept.

    A NULL hire date counts as ``as_of``'s year. Distinct counts are computed
    without ``Expand``: (employee, year) pairs are deduplicated on both sides,
    then joined on both columns, so each cohort pair matches at most once.
    Both distincts hash-partition on the join keys, so the join adds no
    further exchange.
    """
    cohort = dim_employee.select(
        "employee_id", F.year(F.coalesce(F.col("hire_date"), date_lit(as_of))).alias("hire_year")
    ).distinct()
    left_in_year = (
        exits(retention)
        .select("employee_id", F.year("event_date").alias("hire_year"))
        .where(F.col("employee_id").isNotNull() & F.col("hire_year").isNotNull())
        .distinct()
        .withColumn("left_in_year", F.lit(True))
    )
    per_year = (
        cohort.join(many_rows(left_in_year), ["employee_id", "hire_year"], "left")
        .groupBy("hire_year")
        .agg(
            F.count("employee_id").alias("total_hired"),
            F.count_if(F.col("left_in_year").isNotNull()).alias("exited_in_hire_year"),
        )
    )
    return per_year.withColumn(
        "retention_rate_percent",
        percent2(F.col("total_hired") - F.col("exited_in_hire_year"), F.col("total_hired")),
    ).orderBy(F.col("hire_year").asc_nulls_last())


COHORT_RETENTION_SQL = f"""
WITH c AS (
  SELECT employee_id, CAST(year(coalesce(hire_date, DATE '{DEFAULT_AS_OF.isoformat()}')) AS INT) AS hire_year
  FROM dim_employee
), x AS (
  SELECT employee_id, CAST(year(event_date) AS INT) AS y FROM retention_fact WHERE event_type = 'exit'
), g AS (
  SELECT c.hire_year,
         count(DISTINCT c.employee_id) AS t,
         count(DISTINCT CASE WHEN x.employee_id IS NOT NULL THEN c.employee_id END) AS e
  FROM c LEFT JOIN x ON c.employee_id = x.employee_id AND c.hire_year = x.y
  GROUP BY 1
)
SELECT hire_year, CAST(t AS BIGINT) AS total_hired, CAST(e AS BIGINT) AS exited_in_hire_year,
       {exact_percent('t - e', 't')} AS retention_rate_percent
FROM g ORDER BY hire_year
"""


# --------------------------------------------------------------------------
# Rule-based churn score


def attrition_risk_score(
    dim_employee: DataFrame, performance: DataFrame, staging: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Churn score of every employee scored on ``as_of``.

    50 points for a score below 3, 30 for under two years at the company, 20
    for a recorded leaver. Missing staging values add nothing; employees
    without a score that day do not appear. The date filter is a literal, so
    it prunes fact partitions and row groups at the scan.
    """
    scored = performance.where(
        (F.col("date_key") == date_lit(as_of)) & F.col("performance_score").isNotNull()
    ).select("employee_id", "performance_score")
    extract = staging.select(F.col("EmployeeNumber").alias("employee_id"), "YearsAtCompany", "Attrition")
    joined = dim_employee.select("employee_id").join(many_rows(scored), "employee_id").join(many_rows(extract), "employee_id", "left")
    score = (
        F.when(F.col("performance_score") < RISK_LOW_SCORE_BELOW, RISK_LOW_SCORE_WEIGHT).otherwise(0)
        + F.when(F.col("YearsAtCompany") < RISK_SHORT_TENURE_BELOW, RISK_SHORT_TENURE_WEIGHT).otherwise(0)
        + F.when(is_leaver(), RISK_LEAVER_WEIGHT).otherwise(0)
    )
    return joined.select("employee_id", score.cast("int").alias("churn_risk_score"))


ATTRITION_RISK_SCORE_SQL = f"""
SELECT e.employee_id,
       CAST((CASE WHEN p.performance_score < {RISK_LOW_SCORE_BELOW} THEN {RISK_LOW_SCORE_WEIGHT} ELSE 0 END)
          + (CASE WHEN s.YearsAtCompany < {RISK_SHORT_TENURE_BELOW} THEN {RISK_SHORT_TENURE_WEIGHT} ELSE 0 END)
          + (CASE WHEN s.Attrition = 'Yes' THEN {RISK_LEAVER_WEIGHT} ELSE 0 END) AS INT) AS churn_risk_score
FROM dim_employee e
JOIN performance_fact p ON p.employee_id = e.employee_id
 AND p.date_key = DATE '{DEFAULT_AS_OF.isoformat()}' AND p.performance_score IS NOT NULL
LEFT JOIN staging_hr_employee s ON s.EmployeeNumber = e.employee_id
"""


# --------------------------------------------------------------------------
# Rates


def attrition_by_dept_gender(dim_employee: DataFrame, retention: DataFrame) -> DataFrame:
    """Exit rate per department and gender, counted from retention events.

    Every dimension row pairs with each of its exit rows, or stands once with
    none. Exits are first counted per employee (partial aggregation absorbs a
    hot employee), so the join sees one row per employee on the event side.
    """
    per_employee = exits(retention).groupBy("employee_id").agg(F.count(F.lit(1)).alias("n_exits"))
    paired = dim_employee.select("employee_id", "department", "gender").join(many_rows(per_employee), "employee_id", "left")
    k = F.coalesce(F.col("n_exits"), F.lit(0).cast("bigint"))
    out = paired.groupBy("department", "gender").agg(
        F.sum(F.greatest(k, F.lit(1).cast("bigint"))).alias("total_employees"),
        F.sum(k).alias("total_exits"),
    )
    out = out.withColumn("attrition_rate_percent", percent2(F.col("total_exits"), F.col("total_employees")))
    return sort_result(out, [("department", "asc"), ("gender", "asc")])


ATTRITION_BY_DEPT_GENDER_SQL = f"""
WITH x AS (SELECT employee_id FROM retention_fact WHERE event_type = 'exit'),
p AS (
  SELECT e.department, e.gender, x.employee_id AS exit_id
  FROM dim_employee e LEFT JOIN x ON x.employee_id = e.employee_id
)
SELECT department, gender, CAST(count(*) AS BIGINT) AS total_employees,
       CAST(count(exit_id) AS BIGINT) AS total_exits,
       {exact_percent('count(exit_id)', 'count(*)')} AS attrition_rate_percent
FROM p GROUP BY 1, 2
ORDER BY department ASC NULLS LAST, gender ASC NULLS LAST
"""


def attrition_by_overtime(staging: DataFrame) -> DataFrame:
    """Attrition rate by overtime status."""
    return rate_by(staging, "OverTime", is_leaver(), "total_employees", "attrition_count")


ATTRITION_BY_OVERTIME_SQL = rate_by_sql(_STG, "OverTime", "OverTime", "total_employees", "attrition_count", _LEAVER)


def attrition_by_marital(staging: DataFrame) -> DataFrame:
    """Attrition rate by marital status."""
    return rate_by(staging, "MaritalStatus", is_leaver(), "total_employees", "attritions")


ATTRITION_BY_MARITAL_SQL = rate_by_sql(
    _STG, "MaritalStatus", "MaritalStatus", "total_employees", "attritions", _LEAVER
)


def attrition_by_field(staging: DataFrame) -> DataFrame:
    """Attrition rate by education field."""
    return rate_by(staging, "EducationField", is_leaver(), "total_employees", "attrited_employees")


ATTRITION_BY_FIELD_SQL = rate_by_sql(
    _STG, "EducationField", "EducationField", "total_employees", "attrited_employees", _LEAVER
)


def attrition_by_role_tenure(staging: DataFrame) -> DataFrame:
    """Attrition rate by years in the current role, in four buckets, by label."""
    bucketed = staging.select(role_tenure_bucket().alias("role_tenure_bucket"), "Attrition")
    return rate_by(
        bucketed,
        "role_tenure_bucket",
        is_leaver(),
        "total_employees",
        "total_exits",
        order=[("role_tenure_bucket", "asc")],
    )


ATTRITION_BY_ROLE_TENURE_SQL = rate_by_sql(
    _STG,
    "CASE WHEN YearsInCurrentRole < 1 THEN '< 1 year' WHEN YearsInCurrentRole BETWEEN 1 AND 3 THEN '1-3 years' "
    "WHEN YearsInCurrentRole BETWEEN 4 AND 6 THEN '4-6 years' ELSE '7+ years' END",
    "role_tenure_bucket",
    "total_employees",
    "total_exits",
    _LEAVER,
    order="role_tenure_bucket ASC",
)


# --------------------------------------------------------------------------
# Headcounts split by attrition value


def count_by_marital_attrition(staging: DataFrame) -> DataFrame:
    """Headcount by marital status and attrition value."""
    return count_by(staging, ["MaritalStatus", "Attrition"], [("MaritalStatus", "asc"), ("Attrition", "asc")])


COUNT_BY_MARITAL_ATTRITION_SQL = count_by_sql(
    _STG, ["MaritalStatus", "Attrition"], [("MaritalStatus", "asc"), ("Attrition", "asc")]
)


def count_by_education_attrition(staging: DataFrame) -> DataFrame:
    """Headcount by education level and attrition value."""
    return count_by(staging, ["Education", "Attrition"], [("Education", "asc"), ("Attrition", "asc")])


COUNT_BY_EDUCATION_ATTRITION_SQL = count_by_sql(
    _STG, ["Education", "Attrition"], [("Education", "asc"), ("Attrition", "asc")]
)


def count_by_stock_attrition(staging: DataFrame) -> DataFrame:
    """Headcount by stock option level and attrition value."""
    return count_by(
        staging, ["StockOptionLevel", "Attrition"], [("StockOptionLevel", "asc"), ("Attrition", "asc")]
    )


COUNT_BY_STOCK_ATTRITION_SQL = count_by_sql(
    _STG, ["StockOptionLevel", "Attrition"], [("StockOptionLevel", "asc"), ("Attrition", "asc")]
)


def count_by_travel_attrition(staging: DataFrame) -> DataFrame:
    """Headcount by business travel frequency and attrition value."""
    return count_by(staging, ["BusinessTravel", "Attrition"], [("BusinessTravel", "asc"), ("Attrition", "asc")])


COUNT_BY_TRAVEL_ATTRITION_SQL = count_by_sql(
    _STG, ["BusinessTravel", "Attrition"], [("BusinessTravel", "asc"), ("Attrition", "asc")]
)


# --------------------------------------------------------------------------
# Distance and leaving


def distance_attrition_corr(staging: DataFrame) -> DataFrame:
    """Correlation-style statistic of distance from home with the leaver flag.

    cov(d, f) / (sd(d) * sd(f)), where rows with a NULL distance drop out of
    the covariance and of sd(d) but stay in sd(f). This is not the ordinary
    correlation and may leave [-1, 1]. NULL when the denominator is 0 or
    undefined. One global aggregate: a single pass with partial aggregation.
    """
    d = F.col("DistanceFromHome").cast("double")
    f = leaver_flag().cast("double")
    stats = staging.agg(
        F.covar_pop(d, f).alias("cov"),
        F.stddev_pop(d).alias("sd_d"),
        F.stddev_pop(f).alias("sd_f"),
    )
    return stats.select(
        F.round(F.try_divide(F.col("cov"), F.col("sd_d") * F.col("sd_f")), 2).alias("corr_distance_attrition")
    )


DISTANCE_ATTRITION_CORR_SQL = f"""
WITH r AS (
  SELECT CAST(DistanceFromHome AS DOUBLE) AS d, CASE WHEN Attrition = 'Yes' THEN 1.0 ELSE 0.0 END AS f
  FROM {_STG}
), s AS (
  SELECT count(d) AS nd, sum(d) AS sd, sum(d * d) AS sdd, sum(CASE WHEN d IS NOT NULL THEN f END) AS sfd,
         sum(d * f) AS sdf, count(*) AS n, sum(f) AS sf
  FROM r
)
SELECT CASE WHEN nd = 0 OR n = 0 OR (nd * sdd - sd * sd) <= 0 OR (n * sf - sf * sf) <= 0 THEN NULL
            ELSE round((nd * sdf - sd * sfd) * n / (nd * sqrt((nd * sdd - sd * sd) * (n * sf - sf * sf))), 2)
       END AS corr_distance_attrition
FROM s
"""


# What may drive attrition: every column of the extract but the employee's number and the outcome.
_DRIVERS = {name: kind.typeName() == "string" for name, kind in STAGING_COLUMNS if name not in ("EmployeeNumber", "Attrition")}


def attrition_drivers(staging: DataFrame) -> DataFrame:
    """How many bits each employee attribute tells about who leaves, the most telling first.

    This is the mutual information between leaving and the attribute's groups. Text is
    grouped by value, whatever its case, outer spaces and Unicode form, numbers by tenths
    of their rank; missing values are a group of their own. An empty extract has no rows.

    One scan counts leavers per attribute and value, so all later steps see distinct
    values only.
    """
    cells = [
        F.struct(
            F.lit(name).alias("attribute"),
            (F.col(name) if text else F.lit(None)).cast("string").alias("text"),
            (F.lit(None) if text else F.col(name)).cast("bigint").alias("number"),
        )
        for name, text in _DRIVERS.items()
    ]
    values = (
        staging.select(leaver_flag().alias("leaver"), F.explode(F.array(*cells)).alias("cell"))
        .groupBy("cell.attribute", "cell.text", "cell.number")
        .agg(F.count("*").alias("n"), F.sum("leaver").alias("leavers"))
    )
    filled = F.when(F.col("number").isNotNull(), F.col("n"))
    own = Window.partitionBy("attribute")
    smaller = F.coalesce(F.sum(filled).over(own.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tenth = F.when(F.col("number").isNotNull(), F.floor(10 * smaller / F.sum(filled).over(own)))
    groups = (
        values.select("attribute", plain_name("text").alias("name"), tenth.alias("tenth"), "n", "leavers")
        .groupBy("attribute", "name", "tenth")
        .agg(F.sum("n").alias("n"), F.sum("leavers").alias("leavers"))
    )

    def spread(n: Column, leavers: Column) -> Column:
        """The entropy of leaving among ``n`` employees, times ``n``."""
        parts = [F.when(x > 0, x * F.log2(n / x)).otherwise(0.0) for x in (leavers, n - leavers)]
        return parts[0] + parts[1]

    within = F.sum(spread(F.col("n"), F.col("leavers")))
    bits = (spread(F.sum("n"), F.sum("leavers")) - within) / F.sum("n")
    return groups.groupBy("attribute").agg(F.round(bits, 6).alias("information_bits")).orderBy(F.desc("information_bits"), "attribute")


def _driver_sql(name: str, text: bool) -> str:
    if text:
        group = f"coalesce(lower(trim(nfc_normalize({name}))), '')"
    else:
        rank = f"rank() OVER (PARTITION BY {name} IS NULL ORDER BY {name}) - 1"
        group = f"CASE WHEN {name} IS NOT NULL THEN CAST(10 * ({rank}) // count({name}) OVER () AS VARCHAR) END"
    return f"SELECT '{name}' AS attribute, {group} AS g, coalesce(Attrition = 'Yes', false) AS y FROM {_STG}"


ATTRITION_DRIVERS_SQL = f"""
WITH c AS ({" UNION ALL ".join(_driver_sql(*driver) for driver in _DRIVERS.items())}
), j AS (
  SELECT attribute, g, y, count(*) AS n FROM c GROUP BY ALL
), p AS (
  SELECT attribute, n / sum(n) OVER a AS gy, sum(n) OVER (PARTITION BY attribute, g) / sum(n) OVER a AS pg,
         sum(n) OVER (PARTITION BY attribute, y) / sum(n) OVER a AS py
  FROM j WINDOW a AS (PARTITION BY attribute)
)
SELECT attribute, round(abs(sum(gy * log2(gy / (pg * py)))), 6) AS information_bits
FROM p GROUP BY 1 ORDER BY 2 DESC, 1
"""
