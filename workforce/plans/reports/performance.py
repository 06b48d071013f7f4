"""Performance reports: rankings, trends and mean scores by group.

Reports that average fact rows over all dates weigh an employee by the number
of scores they received, repeated rows included. Joins to a dimension are
preceded by a per-employee aggregate of the fact, so a hot employee is
absorbed by partial aggregation and the join sees one row per employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions import DEFAULT_AS_OF, as_date, date_lit, tenure_bucket, years_before
from workforce.operators.aggregates import count_by, mean_by, sort_result
from workforce.operators.joins import many_rows
from workforce.operators.ranking import lag_within, rank_desc_nulls_first
from workforce.plans.reports.sql import count_by_sql, exact_mean, mean_by_sql

_STG = "staging_hr_employee"

# Months of score history kept by the trend report.
TREND_MONTHS = 6
# Rows kept by the top-departments report.
TOP_DEPARTMENTS = 5
# Precision of the distinct-count sketch (2^14 buckets, about 0.8% error).
HEADCOUNT_SKETCH_LG_K = 14


def _scores_per_employee(performance: DataFrame) -> DataFrame:
    """Sum and count of non-NULL scores per employee, over all dates."""
    return performance.groupBy("employee_id").agg(
        F.sum(F.col("performance_score").cast("bigint")).alias("_score_sum"),
        F.count("performance_score").alias("_score_n"),
    )


def _rounded_mean(sum_col: str, n_col: str):
    return F.round(F.try_divide(F.sum(sum_col), F.sum(n_col)), 2)


def role_performance_rank(performance: DataFrame, dim_employee: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rank the scores given on ``as_of`` within each role, best first.

    Equal scores share a rank and the next rank leaves a gap; a NULL score
    sorts before every number. One row per scored fact row with an employee.
    """
    day = performance.where(F.col("date_key") == date_lit(as_of)).select("employee_id", "performance_score")
    rows = day.join(many_rows(dim_employee.select("employee_id", "role")), "employee_id")
    ranked = rank_desc_nulls_first(rows, "role", "performance_score", "role_performance_rank")
    return ranked.select("employee_id", "role", "performance_score", "role_performance_rank")


ROLE_PERFORMANCE_RANK_SQL = f"""
SELECT p.employee_id, e.role, p.performance_score,
       CAST(rank() OVER (PARTITION BY e.role ORDER BY p.performance_score DESC NULLS FIRST) AS BIGINT)
         AS role_performance_rank
FROM performance_fact p JOIN dim_employee e ON e.employee_id = p.employee_id
WHERE p.date_key = DATE '{DEFAULT_AS_OF.isoformat()}'
"""


def performance_trend(
    performance: DataFrame, as_of=DEFAULT_AS_OF, months: int = TREND_MONTHS
) -> DataFrame:
    """Each score since ``as_of`` minus six months with the employee's previous one.

    There is no upper date bound. Rows of one employee on one date are ordered
    by score, then by id.
    """
    cutoff = F.add_months(date_lit(as_of), -months)
    kept = performance.where(F.col("date_key") >= cutoff).select(
        "perf_id", "employee_id", "date_key", "performance_score"
    )
    lagged = lag_within(
        kept, "employee_id", "date_key", "performance_score", "perf_id", "prev_month_score"
    )
    return lagged.select(
        "employee_id",
        "date_key",
        "performance_score",
        "prev_month_score",
        (F.col("performance_score") - F.col("prev_month_score")).alias("month_score_diff"),
    ).orderBy(F.col("employee_id").asc_nulls_last(), F.col("date_key").asc_nulls_last())


PERFORMANCE_TREND_SQL = f"""
WITH k AS (
  SELECT perf_id, employee_id, date_key, performance_score FROM performance_fact
  WHERE date_key >= CAST(DATE '{DEFAULT_AS_OF.isoformat()}' - INTERVAL {TREND_MONTHS} MONTH AS DATE)
), l AS (
  SELECT employee_id, date_key, performance_score,
         lag(performance_score) OVER (PARTITION BY employee_id
             ORDER BY date_key, performance_score ASC NULLS FIRST, perf_id) AS prev_month_score
  FROM k
)
SELECT employee_id, date_key, performance_score, prev_month_score,
       performance_score - prev_month_score AS month_score_diff
FROM l ORDER BY employee_id, date_key
"""


def performance_by_dept_role(performance: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Mean score and number of scored employees per department and role."""
    joined = _scores_per_employee(performance).join(
        many_rows(dim_employee.select("employee_id", "department", "role")), "employee_id"
    )
    out = joined.groupBy("department", "role").agg(
        _rounded_mean("_score_sum", "_score_n").alias("avg_performance_score"),
        F.count_distinct("employee_id").alias("employee_count"),
    )
    return sort_result(
        out, [("avg_performance_score", "desc"), ("employee_count", "desc")], ["department", "role"]
    )


PERFORMANCE_BY_DEPT_ROLE_SQL = f"""
SELECT e.department, e.role, {exact_mean('p.performance_score')} AS avg_performance_score,
       CAST(count(DISTINCT p.employee_id) AS BIGINT) AS employee_count
FROM performance_fact p JOIN dim_employee e ON e.employee_id = p.employee_id
GROUP BY 1, 2
ORDER BY avg_performance_score DESC NULLS FIRST, employee_count DESC NULLS FIRST,
         department ASC NULLS LAST, role ASC NULLS LAST
"""


def top_departments(performance: DataFrame, dim_employee: DataFrame, limit: int = TOP_DEPARTMENTS) -> DataFrame:
    """The departments with the best mean score (a NULL mean counts as best)."""
    joined = _scores_per_employee(performance).join(
        many_rows(dim_employee.select("employee_id", "department")), "employee_id"
    )
    out = joined.groupBy("department").agg(_rounded_mean("_score_sum", "_score_n").alias("avg_performance_score"))
    return sort_result(out, [("avg_performance_score", "desc")], ["department"], limit)


TOP_DEPARTMENTS_SQL = f"""
SELECT e.department, {exact_mean('p.performance_score')} AS avg_performance_score
FROM performance_fact p JOIN dim_employee e ON e.employee_id = p.employee_id
GROUP BY 1
ORDER BY avg_performance_score DESC NULLS FIRST, department ASC NULLS LAST
LIMIT {TOP_DEPARTMENTS}
"""


def performance_by_tenure(performance: DataFrame, staging: DataFrame) -> DataFrame:
    """Mean score by years-at-company bucket of the employee's staging rows.

    Each fact row pairs with each staging row of its employee. Staging rows are
    counted per (employee, bucket), so the join multiplies per-employee sums
    by that count instead of replicating fact rows.
    """
    per_emp = _scores_per_employee(performance)
    buckets = staging.groupBy(
        F.col("EmployeeNumber").alias("employee_id"), tenure_bucket().alias("tenure_bucket")
    ).agg(F.count(F.lit(1)).alias("_m"))
    joined = per_emp.join(many_rows(buckets), "employee_id")
    out = joined.groupBy("tenure_bucket").agg(
        F.round(
            F.try_divide(F.sum(F.col("_score_sum") * F.col("_m")), F.sum(F.col("_score_n") * F.col("_m"))), 2
        ).alias("avg_performance_score")
    )
    return sort_result(out, [("tenure_bucket", "asc")])


PERFORMANCE_BY_TENURE_SQL = f"""
SELECT CASE WHEN s.YearsAtCompany < 1 THEN '< 1 year'
            WHEN s.YearsAtCompany BETWEEN 1 AND 3 THEN '1-3 years'
            WHEN s.YearsAtCompany BETWEEN 4 AND 6 THEN '4-6 years'
            WHEN s.YearsAtCompany BETWEEN 7 AND 10 THEN '7-10 years'
            ELSE '10+ years' END AS tenure_bucket,
       {exact_mean('p.performance_score')} AS avg_performance_score
FROM performance_fact p JOIN {_STG} s ON s.EmployeeNumber = p.employee_id
GROUP BY 1 ORDER BY 1
"""


def score_distribution(performance: DataFrame) -> DataFrame:
    """Fact rows per score value over all dates, highest score first."""
    return count_by(performance, "performance_score", [("performance_score", "desc")])


SCORE_DISTRIBUTION_SQL = count_by_sql("performance_fact", ["performance_score"], [("performance_score", "desc")])


def rating_by_dept(staging: DataFrame) -> DataFrame:
    """Mean staging performance rating per department, out-of-range ratings included."""
    return mean_by(staging, "Department", "PerformanceRating", "avg_performance_rating")


RATING_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "PerformanceRating", "avg_performance_rating")


def approx_headcount_by_dept_role(
    performance: DataFrame, dim_employee: DataFrame, lg_k: int = HEADCOUNT_SKETCH_LG_K
) -> DataFrame:
    """Approximate distinct scored employees per department and role.

    Fact ids are deduplicated per employee (the distinct's exchange is the one
    the join needs anyway), joined to the dimension, and counted with an HLL
    sketch: partial sketches merge across tasks, so the final step ships one
    small sketch per group instead of every employee id.
    """
    scored = performance.select("employee_id").where(F.col("employee_id").isNotNull()).distinct()
    joined = scored.join(many_rows(dim_employee.select("employee_id", "department", "role")), "employee_id")
    out = joined.groupBy("department", "role").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", lg_k)).alias("approx_employee_count")
    )
    return sort_result(out, [("department", "asc"), ("role", "asc")])


def _month_number(day):
    return 12 * F.year(day) + F.month(day)


def score_trend_around_promotion(performance: DataFrame, staging: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean score by months since the employee's last promotion; negative months came before it.

    The promotion is ``as_of`` less the fewest years since one on the employee's staging
    rows. Employees without such a number drop out, and so do their scores. Scores are
    added up per employee and month before the join. As few share both, they are first dealt
    out by employee: a task then holds the sums of its share of employees, not of a whole file split.
    """
    promoted = (
        staging.where(F.col("EmployeeNumber").isNotNull() & F.col("YearsSinceLastPromotion").isNotNull())
        .groupBy(F.col("EmployeeNumber").alias("employee_id"))
        .agg(F.min("YearsSinceLastPromotion").alias("years"))
        .select("employee_id", _month_number(years_before(as_of, "years")).alias("promoted"))
    )
    shares = int(performance.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = (
        performance.where(F.col("performance_score").isNotNull() & F.col("date_key").isNotNull())
        .select("employee_id", _month_number("date_key").alias("month"), "performance_score")
        .repartition(shares, "employee_id")
        .groupBy("employee_id", "month")
        .agg(F.sum("performance_score").alias("total"), F.count("*").alias("n"))
    )
    return (
        scored.join(many_rows(promoted), "employee_id")
        .groupBy((F.col("month") - F.col("promoted")).cast("int").alias("months_from_promotion"))
        .agg(_rounded_mean("total", "n").alias("avg_performance_score"), F.count("*").alias("employee_count"))
        .orderBy("months_from_promotion")
    )


SCORE_TREND_AROUND_PROMOTION_SQL = f"""
WITH s AS (
  SELECT EmployeeNumber AS employee_id,
         CAST(DATE '{as_date(DEFAULT_AS_OF)}' - to_years(min(YearsSinceLastPromotion)) AS DATE) AS promoted
  FROM {_STG} WHERE YearsSinceLastPromotion IS NOT NULL GROUP BY 1
)
SELECT CAST(datediff('month', s.promoted, p.date_key) AS INTEGER) AS months_from_promotion,
       {exact_mean("p.performance_score")} AS avg_performance_score,
       count(DISTINCT p.employee_id) AS employee_count
FROM performance_fact p JOIN s USING (employee_id) WHERE p.performance_score IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
