"""Pay reports: income, rates, salary hikes and stock options."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions import percent2, plain_name
from workforce.operators.aggregates import mean_by, sum_by
from workforce.plans.reports.sql import exact_percent, mean_by_sql, sum_by_sql

_STG = "staging_hr_employee"

# Row limits of the two top-k pay reports.
TOP_DEPT_ROLE_PAIRS = 15
TOP_ROLES = 15


def income_by_dept_role(staging: DataFrame, limit: int = TOP_DEPT_ROLE_PAIRS) -> DataFrame:
    """The department and role pairs with the highest mean monthly income."""
    return mean_by(
        staging, ["Department", "JobRole"], "MonthlyIncome", "avg_monthly_income", ["department", "JobRole"], limit
    )


INCOME_BY_DEPT_ROLE_SQL = mean_by_sql(
    _STG, ["Department", "JobRole"], "MonthlyIncome", "avg_monthly_income", ["department", "JobRole"],
    TOP_DEPT_ROLE_PAIRS,
)


def income_by_marital(staging: DataFrame) -> DataFrame:
    """Mean monthly income per marital status."""
    return mean_by(staging, "MaritalStatus", "MonthlyIncome", "avg_monthly_income")


INCOME_BY_MARITAL_SQL = mean_by_sql(_STG, ["MaritalStatus"], "MonthlyIncome", "avg_monthly_income")


def hourly_rate_by_role(staging: DataFrame, limit: int = TOP_ROLES) -> DataFrame:
    """The job roles with the highest mean hourly rate."""
    return mean_by(staging, "JobRole", "HourlyRate", "avg_hourly_rate", limit=limit)


HOURLY_RATE_BY_ROLE_SQL = mean_by_sql(_STG, ["JobRole"], "HourlyRate", "avg_hourly_rate", limit=TOP_ROLES)


def stock_options_by_dept(staging: DataFrame) -> DataFrame:
    """Total stock option level per department."""
    return sum_by(staging, "Department", "StockOptionLevel", "total_stock_options")


STOCK_OPTIONS_BY_DEPT_SQL = sum_by_sql(_STG, ["Department"], "StockOptionLevel", "total_stock_options")


def salary_hike_by_dept(staging: DataFrame) -> DataFrame:
    """Mean percent salary hike per department."""
    return mean_by(staging, "Department", "PercentSalaryHike", "avg_salary_hike_percent")


SALARY_HIKE_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "PercentSalaryHike", "avg_salary_hike_percent")


def daily_rate_by_dept(staging: DataFrame) -> DataFrame:
    """Mean daily rate per department."""
    return mean_by(staging, "Department", "DailyRate", "avg_daily_rate")


DAILY_RATE_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "DailyRate", "avg_daily_rate")


def hourly_rate_by_marital(staging: DataFrame) -> DataFrame:
    """Mean hourly rate per marital status."""
    return mean_by(staging, "MaritalStatus", "HourlyRate", "avg_hourly_rate")


HOURLY_RATE_BY_MARITAL_SQL = mean_by_sql(_STG, ["MaritalStatus"], "HourlyRate", "avg_hourly_rate")


def salary_hike_by_field(staging: DataFrame) -> DataFrame:
    """Mean percent salary hike per education field."""
    return mean_by(staging, "EducationField", "PercentSalaryHike", "avg_salary_hike")


SALARY_HIKE_BY_FIELD_SQL = mean_by_sql(_STG, ["EducationField"], "PercentSalaryHike", "avg_salary_hike")


def gender_pay_gap(staging: DataFrame) -> DataFrame:
    """Median monthly income of women and men in the same role and job level, and the gap in percent.

    The gap is a share of the men's median, negative where women earn more. Names of
    genders and roles count as equal whatever their case, outer spaces and Unicode form;
    other genders and rows without an income are left out. Only pairs of role and level
    with both women and men appear. Medians are exact: Spark counts each distinct income,
    so a large role costs no more memory than its distinct incomes.
    """
    paid = staging.where("MonthlyIncome is not null").select(
        plain_name("JobRole").alias("role"), F.col("JobLevel").alias("job_level"), plain_name("Gender").alias("gender"), "MonthlyIncome"
    )
    paid = paid.where(F.col("gender").isin("female", "male"))
    woman, man = F.col("gender") == "female", F.col("gender") == "male"
    medians = paid.groupBy("role", "job_level").agg(
        F.count_if(woman).alias("women"),
        F.count_if(man).alias("men"),
        F.median(F.when(woman, F.col("MonthlyIncome"))).alias("median_income_women"),
        F.median(F.when(man, F.col("MonthlyIncome"))).alias("median_income_men"),
    )
    gap = percent2(F.col("median_income_men") - F.col("median_income_women"), F.col("median_income_men"))
    return medians.where("women > 0 and men > 0").withColumn("gap_percent", gap).orderBy(
        F.col("role").asc_nulls_last(), F.col("job_level").asc_nulls_last()
    )


GENDER_PAY_GAP_SQL = f"""
WITH p AS (
  SELECT nullif(lower(trim(nfc_normalize(JobRole))), '') AS role, JobLevel AS job_level,
         lower(trim(nfc_normalize(Gender))) AS gender, MonthlyIncome AS income
  FROM {_STG} WHERE MonthlyIncome IS NOT NULL
), m AS (
  SELECT role, job_level, count(*) FILTER (WHERE gender = 'female') AS women, count(*) FILTER (WHERE gender = 'male') AS men,
         CAST(median(income) FILTER (WHERE gender = 'female') AS DOUBLE) AS median_income_women,
         CAST(median(income) FILTER (WHERE gender = 'male') AS DOUBLE) AS median_income_men
  FROM p GROUP BY 1, 2
)
SELECT *, {exact_percent("CAST(2 * (median_income_men - median_income_women) AS BIGINT)", "CAST(2 * median_income_men AS BIGINT)")} AS gap_percent
FROM m WHERE women > 0 AND men > 0 ORDER BY role NULLS LAST, job_level NULLS LAST
"""
