"""Scheduled runs: every report, every quality check, and the quarantine split.

Each run writes its results as tables under a target folder and returns what
it wrote, read back from storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce import schemas
from workforce.functions import DEFAULT_AS_OF
from workforce.plans import quality
from workforce.plans.reports import attrition, compensation, engagement, headcount, performance
from workforce.plans.warehouse import REJECTS
from workforce.session import checkpoint_root
from workforce.schemas import DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT, STAGING
from workforce.sources.records import add_record, read_records
from workforce.sources.tables import table_path

_RUNS, _RUN_SCHEMA = "_runs.parquet", "run_number bigint, folder string"


def report_catalog(as_of=DEFAULT_AS_OF) -> dict[str, Callable[[dict[str, DataFrame]], DataFrame]]:
    """The fifty analyses by result table name, each a function of the five tables."""
    s, e, t, p, r = STAGING, DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT
    del t
    return {
        "rolling_attrition": lambda x: attrition.rolling_attrition(x[r]),
        "role_performance_rank": lambda x: performance.role_performance_rank(x[p], x[e], as_of),
        "cohort_retention": lambda x: attrition.cohort_retention(x[e], x[r], as_of),
        "attrition_risk_score": lambda x: attrition.attrition_risk_score(x[e], x[p], x[s], as_of),
        "performance_trend": lambda x: performance.performance_trend(x[p], as_of),
        "performance_by_dept_role": lambda x: performance.performance_by_dept_role(x[p], x[e]),
        "attrition_by_dept_gender": lambda x: attrition.attrition_by_dept_gender(x[e], x[r]),
        "top_departments": lambda x: performance.top_departments(x[p], x[e]),
        "longest_tenure": lambda x: headcount.longest_tenure(x[s]),
        "monthly_new_hires": lambda x: headcount.monthly_new_hires(x[s], as_of),
        "performance_by_tenure": lambda x: performance.performance_by_tenure(x[p], x[s]),
        "attrition_by_overtime": lambda x: attrition.attrition_by_overtime(x[s]),
        "income_by_dept_role": lambda x: compensation.income_by_dept_role(x[s]),
        "score_distribution": lambda x: performance.score_distribution(x[p]),
        "attrition_by_marital": lambda x: attrition.attrition_by_marital(x[s]),
        "worklife_by_dept": lambda x: engagement.worklife_by_dept(x[s]),
        "count_by_field": lambda x: headcount.count_by_field(x[s]),
        "distance_by_dept": lambda x: engagement.distance_by_dept(x[s]),
        "count_by_job_satisfaction": lambda x: engagement.count_by_job_satisfaction(x[s]),
        "income_by_marital": lambda x: compensation.income_by_marital(x[s]),
        "count_by_dept_level": lambda x: headcount.count_by_dept_level(x[s]),
        "involvement_by_dept": lambda x: engagement.involvement_by_dept(x[s]),
        "attrition_by_field": lambda x: attrition.attrition_by_field(x[s]),
        "hourly_rate_by_role": lambda x: compensation.hourly_rate_by_role(x[s]),
        "stock_options_by_dept": lambda x: compensation.stock_options_by_dept(x[s]),
        "training_by_dept": lambda x: engagement.training_by_dept(x[s]),
        "salary_hike_by_dept": lambda x: compensation.salary_hike_by_dept(x[s]),
        "count_by_travel": lambda x: headcount.count_by_travel(x[s]),
        "relationship_by_dept": lambda x: engagement.relationship_by_dept(x[s]),
        "count_by_environment": lambda x: engagement.count_by_environment(x[s]),
        "distance_by_overtime": lambda x: engagement.distance_by_overtime(x[s]),
        "promotion_gap_by_dept": lambda x: headcount.promotion_gap_by_dept(x[s]),
        "count_by_marital_attrition": lambda x: attrition.count_by_marital_attrition(x[s]),
        "experience_by_dept": lambda x: headcount.experience_by_dept(x[s]),
        "role_years_by_dept": lambda x: headcount.role_years_by_dept(x[s]),
        "count_by_stock_level": lambda x: headcount.count_by_stock_level(x[s]),
        "manager_years_by_dept": lambda x: headcount.manager_years_by_dept(x[s]),
        "training_by_attrition": lambda x: engagement.training_by_attrition(x[s]),
        "count_by_gender_role": lambda x: headcount.count_by_gender_role(x[s]),
        "daily_rate_by_dept": lambda x: compensation.daily_rate_by_dept(x[s]),
        "hourly_rate_by_marital": lambda x: compensation.hourly_rate_by_marital(x[s]),
        "count_by_education_attrition": lambda x: attrition.count_by_education_attrition(x[s]),
        "job_satisfaction_by_dept": lambda x: engagement.job_satisfaction_by_dept(x[s]),
        "count_by_stock_attrition": lambda x: attrition.count_by_stock_attrition(x[s]),
        "salary_hike_by_field": lambda x: compensation.salary_hike_by_field(x[s]),
        "count_by_travel_attrition": lambda x: attrition.count_by_travel_attrition(x[s]),
        "rating_by_dept": lambda x: performance.rating_by_dept(x[s]),
        "attrition_by_role_tenure": lambda x: attrition.attrition_by_role_tenure(x[s]),
        "distance_attrition_corr": lambda x: attrition.distance_attrition_corr(x[s]),
        "rolling_avg_exits": lambda x: attrition.rolling_avg_exits(x[r]),
    }


def run_all_reports(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    target: str,
    as_of=DEFAULT_AS_OF,
    parallel: int = 8,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Compute every analysis and write each as a table of its own.

    A run writes ``<target>/run=<n>/<report>.parquet`` and is recorded when all
    tables are complete; ``latest_report`` then reads its results in place of the
    earlier ones. ``names`` renames the reports, in the order of ``report_catalog``.

    The reports are independent, so up to ``parallel`` of them are submitted
    at once from driver threads; Spark schedules their tasks side by side,
    which keeps the cluster busy while small reports finish their last
    stages. Returns report_name, row_count per report, read back from storage.
    """
    catalog = report_catalog(as_of)
    if names is not None:
        catalog = dict(zip(names, catalog.values(), strict=True))
    folder = f"{target.rstrip('/')}/run={uuid.uuid4().hex[:12]}"

    def write(item: tuple[str, Callable[[dict[str, DataFrame]], DataFrame]]) -> tuple[str, str]:
        name, fn = item
        path = table_path(folder, name)
        fn(tables).write.mode("errorifexists").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(write, catalog.items()))
    runs = read_records(spark, f"{target.rstrip('/')}/{_RUNS}", _RUN_SCHEMA)
    number = (runs.agg(F.max("run_number")).first()[0] or 0) + 1
    add_record(spark, f"{target.rstrip('/')}/{_RUNS}", _RUN_SCHEMA, (number, folder))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report_name"), "row_count"
        )
        for name, path in written
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def latest_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """One report as the last complete run wrote it."""
    last = read_records(spark, f"{target.rstrip('/')}/{_RUNS}", _RUN_SCHEMA).orderBy(F.desc("run_number")).first()
    if last is None:
        raise ValueError(f"no complete run of the reports under {target}")
    return spark.read.parquet(table_path(last.folder, name))


def run_quality_report(tables: dict[str, DataFrame], target: str | None = None) -> DataFrame:
    """All data-quality checks as one report; optionally persisted under ``target``."""
    report = quality.quality_report(*[tables[t] for t in schemas.TABLE_NAMES])
    if target is None:
        return report
    path = table_path(target, "quality_report")
    report.write.mode("errorifexists").parquet(path)
    return report.sparkSession.read.parquet(path)


def quarantine_and_split(staging: DataFrame, target: str) -> DataFrame:
    """Split the extract: accepted rows become the load's staging input, rejects keep their reasons.

    The tagged rows are checkpointed to the shared checkpoint folder once, so
    the two writes read them instead of re-running the duplicate-key
    aggregate. Returns every row with its reasons, read back from both
    tables, so accepted plus rejected can be checked against the input.
    """
    checkpoint_root(staging.sparkSession)
    tagged = quality.quarantine_staging_rows(staging).checkpoint(eager=True)
    accepted_path = table_path(target, STAGING)
    rejected_path = table_path(target, REJECTS)
    tagged.where(F.size("reasons") == 0).drop("reasons").write.mode("errorifexists").parquet(accepted_path)
    tagged.where(F.size("reasons") > 0).write.mode("errorifexists").parquet(rejected_path)
    spark = staging.sparkSession
    accepted = spark.read.schema(schemas.schema_of(STAGING)).parquet(accepted_path).withColumn(
        "reasons", F.array().cast("array<string>")
    )
    rejected = spark.read.parquet(rejected_path)
    return accepted.unionByName(rejected.select(*accepted.columns))
