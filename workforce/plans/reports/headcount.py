"""Headcount and tenure reports over the staging extract.

Headcounts are in long form: one row per combination that occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions import DEFAULT_AS_OF, month_start, years_before
from workforce.operators.aggregates import count_by, mean_by
from workforce.plans.reports.sql import count_by_sql, mean_by_sql

_STG = "staging_hr_employee"

# Rows kept by the longest-tenure report.
LONGEST_TENURE_ROWS = 10


def count_by_field(staging: DataFrame) -> DataFrame:
    """Headcount by education field, largest first."""
    return count_by(staging, "EducationField", [("employee_count", "desc")])


COUNT_BY_FIELD_SQL = count_by_sql(_STG, ["EducationField"], [("employee_count", "desc")])


def count_by_dept_level(staging: DataFrame) -> DataFrame:
    """Headcount by department and job level."""
    return count_by(staging, ["Department", "JobLevel"], [("Department", "asc"), ("JobLevel", "asc")])


COUNT_BY_DEPT_LEVEL_SQL = count_by_sql(
    _STG, ["Department", "JobLevel"], [("Department", "asc"), ("JobLevel", "asc")]
)


def count_by_travel(staging: DataFrame) -> DataFrame:
    """Headcount by business travel frequency, largest first."""
    return count_by(staging, "BusinessTravel", [("employee_count", "desc")])


COUNT_BY_TRAVEL_SQL = count_by_sql(_STG, ["BusinessTravel"], [("employee_count", "desc")])


def count_by_stock_level(staging: DataFrame) -> DataFrame:
    """Headcount by stock option level, highest level first."""
    return count_by(staging, "StockOptionLevel", [("StockOptionLevel", "desc")])


COUNT_BY_STOCK_LEVEL_SQL = count_by_sql(_STG, ["StockOptionLevel"], [("StockOptionLevel", "desc")])


def count_by_gender_role(staging: DataFrame) -> DataFrame:
    """Headcount by gender and job role; per gender, largest role first."""
    return count_by(staging, ["Gender", "JobRole"], [("Gender", "asc"), ("employee_count", "desc")])


COUNT_BY_GENDER_ROLE_SQL = count_by_sql(
    _STG, ["Gender", "JobRole"], [("Gender", "asc"), ("employee_count", "desc")]
)


def promotion_gap_by_dept(staging: DataFrame) -> DataFrame:
    """Mean years since last promotion per department."""
    return mean_by(staging, "Department", "YearsSinceLastPromotion", "avg_years_since_promotion")


PROMOTION_GAP_BY_DEPT_SQL = mean_by_sql(
    _STG, ["Department"], "YearsSinceLastPromotion", "avg_years_since_promotion"
)


def experience_by_dept(staging: DataFrame) -> DataFrame:
    """Mean total working years per department."""
    return mean_by(staging, "Department", "TotalWorkingYears", "avg_total_working_years")


EXPERIENCE_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "TotalWorkingYears", "avg_total_working_years")


def role_years_by_dept(staging: DataFrame) -> DataFrame:
    """Mean years in the current role per department."""
    return mean_by(staging, "Department", "YearsInCurrentRole", "avg_years_in_current_role")


ROLE_YEARS_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "YearsInCurrentRole", "avg_years_in_current_role")


def manager_years_by_dept(staging: DataFrame) -> DataFrame:
    """Mean years with the current manager per department."""
    return mean_by(staging, "Department", "YearsWithCurrManager", "avg_years_with_manager")


MANAGER_YEARS_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "YearsWithCurrManager", "avg_years_with_manager")


def longest_tenure(staging: DataFrame, limit: int = LONGEST_TENURE_ROWS) -> DataFrame:
    """The staging rows with the longest years at company, leavers included.

    NULL tenure counts as longest. Ties at the cut are broken by employee
    number, so the result is deterministic. ``orderBy`` + ``limit`` plans a
    top-k: each task keeps its own ten best rows and only those are merged.
    """
    return (
        staging.select(
            F.col("EmployeeNumber").alias("employee_id"),
            F.col("Department").alias("department"),
            F.col("JobRole").alias("role"),
            "YearsAtCompany",
        )
        .orderBy(
            F.col("YearsAtCompany").desc_nulls_first(),
            F.col("employee_id").asc_nulls_last(),
            F.col("department").asc_nulls_last(),
            F.col("role").asc_nulls_last(),
        )
        .limit(limit)
    )


LONGEST_TENURE_SQL = f"""
SELECT EmployeeNumber AS employee_id, Department AS department, JobRole AS role, YearsAtCompany
FROM {_STG}
ORDER BY YearsAtCompany DESC NULLS FIRST, EmployeeNumber ASC NULLS LAST,
         Department ASC NULLS LAST, JobRole ASC NULLS LAST
LIMIT {LONGEST_TENURE_ROWS}
"""


def monthly_new_hires(staging: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hires per month, estimating each hire date as ``as_of`` minus years at company.

    Rows with NULL years are skipped; the employee dimension's hire date is not
    used.
    """
    return (
        staging.where(F.col("YearsAtCompany").isNotNull())
        .groupBy(month_start(years_before(as_of, "YearsAtCompany")).alias("month"))
        .agg(F.count(F.lit(1)).alias("new_hires"))
        .orderBy(F.col("month").asc_nulls_last())
    )


MONTHLY_NEW_HIRES_SQL = f"""
SELECT CAST(date_trunc('month', DATE '{DEFAULT_AS_OF.isoformat()}' - to_years(CAST(YearsAtCompany AS INT))) AS DATE)
         AS month,
       CAST(count(*) AS BIGINT) AS new_hires
FROM {_STG}
WHERE YearsAtCompany IS NOT NULL
GROUP BY 1
ORDER BY 1
"""
