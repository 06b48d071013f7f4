"""Column expressions shared by the jobs. All are native Spark expressions."""

from workforce.functions.columns import (
    DEFAULT_AS_OF,
    as_date,
    composed,
    date_lit,
    is_exit_event,
    is_leaver,
    leaver_flag,
    mean2,
    month_start,
    percent2,
    plain_name,
    role_tenure_bucket,
    tenure_bucket,
    years_before,
)

__all__ = [
    "DEFAULT_AS_OF",
    "as_date",
    "composed",
    "date_lit",
    "is_exit_event",
    "is_leaver",
    "leaver_flag",
    "mean2",
    "month_start",
    "percent2",
    "plain_name",
    "role_tenure_bucket",
    "tenure_bucket",
    "years_before",
]
