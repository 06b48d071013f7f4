"""Engagement reports: satisfaction, involvement, work-life balance, commute.

All read the staging extract as given: repeated rows and repeated keys each
count, and groups are the exact stored values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from workforce.operators.aggregates import count_by, mean_by
from workforce.plans.reports.sql import count_by_sql, mean_by_sql

_STG = "staging_hr_employee"


def worklife_by_dept(staging: DataFrame) -> DataFrame:
    """Mean work-life balance score per department."""
    return mean_by(staging, "Department", "WorkLifeBalance", "avg_worklife_balance", ["department"])


WORKLIFE_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "WorkLifeBalance", "avg_worklife_balance", ["department"])


def distance_by_dept(staging: DataFrame) -> DataFrame:
    """Mean distance from home per department."""
    return mean_by(staging, "Department", "DistanceFromHome", "avg_distance_from_home", ["department"])


DISTANCE_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "DistanceFromHome", "avg_distance_from_home", ["department"])


def involvement_by_dept(staging: DataFrame) -> DataFrame:
    """Mean job involvement per department."""
    return mean_by(staging, "Department", "JobInvolvement", "avg_job_involvement")


INVOLVEMENT_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "JobInvolvement", "avg_job_involvement")


def training_by_dept(staging: DataFrame) -> DataFrame:
    """Mean trainings attended last year per department."""
    return mean_by(staging, "Department", "TrainingTimesLastYear", "avg_training_times")


TRAINING_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "TrainingTimesLastYear", "avg_training_times")


def relationship_by_dept(staging: DataFrame) -> DataFrame:
    """Mean relationship satisfaction per department."""
    return mean_by(staging, "Department", "RelationshipSatisfaction", "avg_relationship_satisfaction")


RELATIONSHIP_BY_DEPT_SQL = mean_by_sql(
    _STG, ["Department"], "RelationshipSatisfaction", "avg_relationship_satisfaction"
)


def distance_by_overtime(staging: DataFrame) -> DataFrame:
    """Mean distance from home by overtime status."""
    return mean_by(staging, "OverTime", "DistanceFromHome", "avg_distance_from_home")


DISTANCE_BY_OVERTIME_SQL = mean_by_sql(_STG, ["OverTime"], "DistanceFromHome", "avg_distance_from_home")


def training_by_attrition(staging: DataFrame) -> DataFrame:
    """Mean trainings attended last year by attrition value."""
    return mean_by(staging, "Attrition", "TrainingTimesLastYear", "avg_training_times")


TRAINING_BY_ATTRITION_SQL = mean_by_sql(_STG, ["Attrition"], "TrainingTimesLastYear", "avg_training_times")


def job_satisfaction_by_dept(staging: DataFrame) -> DataFrame:
    """Mean job satisfaction per department."""
    return mean_by(staging, "Department", "JobSatisfaction", "avg_job_satisfaction")


JOB_SATISFACTION_BY_DEPT_SQL = mean_by_sql(_STG, ["Department"], "JobSatisfaction", "avg_job_satisfaction")


def count_by_job_satisfaction(staging: DataFrame) -> DataFrame:
    """Headcount by job satisfaction score, highest score first."""
    return count_by(staging, "JobSatisfaction", [("satisfaction_score", "desc")], key_names=["satisfaction_score"])


COUNT_BY_JOB_SATISFACTION_SQL = count_by_sql(
    _STG, ["JobSatisfaction"], [("satisfaction_score", "desc")], names=["satisfaction_score"]
)


def count_by_environment(staging: DataFrame) -> DataFrame:
    """Headcount by environment satisfaction score, highest score first."""
    return count_by(staging, "EnvironmentSatisfaction", [("EnvironmentSatisfaction", "desc")])


COUNT_BY_ENVIRONMENT_SQL = count_by_sql(
    _STG, ["EnvironmentSatisfaction"], [("EnvironmentSatisfaction", "desc")]
)
