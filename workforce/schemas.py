"""The declared tables of the warehouse and their constraints.

Parquet stores no keys, checks or length limits, so the constraints live here
as data and are enforced by the jobs in ``workforce.plans.quality``.
Staging keeps the extract's CamelCase names; warehouse tables use snake_case.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STAGING = "staging_hr_employee"
DIM_EMPLOYEE = "dim_employee"
DIM_TIME = "dim_time"
PERFORMANCE_FACT = "performance_fact"
RETENTION_FACT = "retention_fact"
DEPARTMENT_HISTORY = "department_history"

# The tables that every load writes. The department history is kept by a job of its own.
TABLE_NAMES = (STAGING, DIM_EMPLOYEE, DIM_TIME, PERFORMANCE_FACT, RETENTION_FACT)

_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_D = T.DateType()

# Staging columns in extract (CSV) order, with their declared types.
STAGING_COLUMNS = [
    ("Age", _I),
    ("Attrition", _S),
    ("BusinessTravel", _S),
    ("DailyRate", _I),
    ("Department", _S),
    ("DistanceFromHome", _I),
    ("Education", _I),
    ("EducationField", _S),
    ("EmployeeCount", _I),
    ("EmployeeNumber", _L),
    ("EnvironmentSatisfaction", _I),
    ("Gender", _S),
    ("HourlyRate", _I),
    ("JobInvolvement", _I),
    ("JobLevel", _I),
    ("JobRole", _S),
    ("JobSatisfaction", _I),
    ("MaritalStatus", _S),
    ("MonthlyIncome", _I),
    ("MonthlyRate", _I),
    ("NumCompaniesWorked", _I),
    ("Over18", _S),
    ("OverTime", _S),
    ("PercentSalaryHike", _I),
    ("PerformanceRating", _I),
    ("RelationshipSatisfaction", _I),
    ("StandardHours", _I),
    ("StockOptionLevel", _I),
    ("TotalWorkingYears", _I),
    ("TrainingTimesLastYear", _I),
    ("WorkLifeBalance", _I),
    ("YearsAtCompany", _I),
    ("YearsInCurrentRole", _I),
    ("YearsSinceLastPromotion", _I),
    ("YearsWithCurrManager", _I),
]

DIM_EMPLOYEE_COLUMNS = [
    ("employee_id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("gender", _S),
    ("date_of_birth", _D),
    ("hire_date", _D),
    ("department", _S),
    ("role", _S),
    ("location", _S),
]

DIM_TIME_COLUMNS = [
    ("date_key", _D),
    ("year", _I),
    ("quarter", _I),
    ("month", _I),
    ("day", _I),
    ("day_of_week", _I),
]

PERFORMANCE_FACT_COLUMNS = [
    ("perf_id", _L),
    ("employee_id", _L),
    ("date_key", _D),
    ("performance_score", _I),
]

RETENTION_FACT_COLUMNS = [
    ("event_id", _L),
    ("employee_id", _L),
    ("event_date", _D),
    ("event_type", _S),
]

DEPARTMENT_HISTORY_COLUMNS = [
    ("assignment_id", _L),
    ("employee_id", _L),
    ("start_date", _D),
    ("department", _S),
]


def _struct(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


@dataclass(frozen=True)
class ForeignKey:
    column: str
    ref_table: str
    ref_column: str


@dataclass(frozen=True)
class TableSpec:
    """A declared table: columns, key, required columns and text limits."""

    name: str
    schema: T.StructType
    primary_key: str
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    date_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


SPECS: dict[str, TableSpec] = {
    STAGING: TableSpec(
        name=STAGING,
        schema=_struct(STAGING_COLUMNS),
        primary_key="EmployeeNumber",
        required=("EmployeeNumber",),
        # Declared text lengths of the extract.
        max_length={
            "Attrition": 10,
            "BusinessTravel": 50,
            "Department": 50,
            "EducationField": 50,
            "Gender": 10,
            "JobRole": 100,
            "MaritalStatus": 50,
            "Over18": 10,
            "OverTime": 10,
        },
    ),
    DIM_EMPLOYEE: TableSpec(
        name=DIM_EMPLOYEE,
        schema=_struct(DIM_EMPLOYEE_COLUMNS),
        primary_key="employee_id",
        required=("employee_id", "gender", "department", "role"),
        max_length={
            "first_name": 50,
            "last_name": 50,
            "gender": 10,
            "department": 50,
            "role": 50,
            "location": 50,
        },
    ),
    DIM_TIME: TableSpec(
        name=DIM_TIME,
        schema=_struct(DIM_TIME_COLUMNS),
        primary_key="date_key",
        required=("date_key", "year", "quarter", "month", "day", "day_of_week"),
    ),
    PERFORMANCE_FACT: TableSpec(
        name=PERFORMANCE_FACT,
        schema=_struct(PERFORMANCE_FACT_COLUMNS),
        primary_key="perf_id",
        required=("perf_id", "employee_id", "date_key", "performance_score"),
        foreign_keys=(
            ForeignKey("employee_id", DIM_EMPLOYEE, "employee_id"),
            ForeignKey("date_key", DIM_TIME, "date_key"),
        ),
        date_column="date_key",
    ),
    RETENTION_FACT: TableSpec(
        name=RETENTION_FACT,
        schema=_struct(RETENTION_FACT_COLUMNS),
        primary_key="event_id",
        required=("event_id", "employee_id", "event_date", "event_type"),
        max_length={"event_type": 10},
        foreign_keys=(
            ForeignKey("employee_id", DIM_EMPLOYEE, "employee_id"),
            ForeignKey("event_date", DIM_TIME, "date_key"),
        ),
        date_column="event_date",
    ),
    DEPARTMENT_HISTORY: TableSpec(
        name=DEPARTMENT_HISTORY,
        schema=_struct(DEPARTMENT_HISTORY_COLUMNS),
        primary_key="assignment_id",
        required=("assignment_id", "employee_id", "start_date"),
    ),
}

# Staging JobRole feeds dim_employee.role, whose limit is tighter.
ROLE_LIMIT = SPECS[DIM_EMPLOYEE].max_length["role"]

# Allowed range of a performance score, both ends included.
SCORE_RANGE = (1, 5)


def schema_of(table: str) -> T.StructType:
    return SPECS[table].schema


def columns_of(table: str) -> list[str]:
    return SPECS[table].columns
