"""Column-level building blocks.

Every helper returns a native ``Column`` so that the jobs stay inside
whole-stage code generation; nothing here evaluates Python per row.

Rounding: a mean or a rate is one double division followed by ``F.round``,
which rounds the decimal form of the double half away from zero. That matches
exact half-away-from-zero rounding of the underlying ratio of integers for any
realistic count. Multiply by 100 before dividing, never after.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The load day used when none is given: the extract date of the sample data.
DEFAULT_AS_OF = _dt.date(2025, 6, 15)

# Labels of the years-at-company buckets, with their inclusive upper bounds;
# the last label takes everything else, NULL included.
TENURE_BUCKETS = (("< 1 year", 0), ("1-3 years", 3), ("4-6 years", 6), ("7-10 years", 10))
TENURE_OTHER = "10+ years"

# Labels of the years-in-current-role buckets, as above.
ROLE_TENURE_BUCKETS = (("< 1 year", 0), ("1-3 years", 3), ("4-6 years", 6))
ROLE_TENURE_OTHER = "7+ years"

# Attrition value that marks a leaver, and event types of the retention fact.
LEAVER_VALUE = "Yes"
EXIT_EVENT = "exit"
HIRE_EVENT = "hire"


def as_date(value: _dt.date | str | None) -> _dt.date:
    """Normalise a date parameter given as a date or an ISO string."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def date_lit(value: _dt.date | str | None) -> Column:
    """A DATE literal, so that Catalyst can fold and push it down."""
    return F.lit(as_date(value))


def mean2(col: str | Column) -> Column:
    """Mean of the non-NULL values, rounded to two decimals (NULL if none)."""
    return F.round(F.avg(col), 2)


def percent2(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to two decimals; NULL when whole is 0."""
    return F.round(F.try_divide(F.lit(100) * part, whole), 2)


def is_leaver(attrition: str | Column = "Attrition") -> Column:
    """True exactly when Attrition is 'Yes'.

    Any other value is False and NULL stays NULL, which ``where``, ``count_if``
    and ``when`` all treat as not a leaver. Kept a plain comparison so that
    filters on it are pushed into the Parquet scan.
    """
    c = F.col(attrition) if isinstance(attrition, str) else attrition
    return c == F.lit(LEAVER_VALUE)


def leaver_flag(attrition: str | Column = "Attrition") -> Column:
    """1 for a leaver, else 0 (NULL included), as an integer."""
    return F.coalesce(is_leaver(attrition), F.lit(False)).cast("int")


def is_exit_event(event_type: str | Column = "event_type") -> Column:
    """True exactly when event_type is 'exit'; variants are False, NULL stays NULL.

    A plain comparison, so the filter reaches the Parquet scan.
    """
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return c == F.lit(EXIT_EVENT)


def composed(text: str | Column) -> Column:
    """The text in Unicode NFC without leading and trailing spaces; NULL if nothing is left.

    The same name arrives with accents as part of a letter or as characters of their own.
    Give the result a column before joining on it: Spark takes no method call in a join.
    """
    c = F.col(text) if isinstance(text, str) else text
    nfc = F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(c, F.lit("")), F.lit(False))
    return F.nullif(F.trim(nfc), F.lit(""))


def plain_name(text: str | Column) -> Column:
    """``composed`` in lower case, to compare names that differ only in how they were typed."""
    return F.lower(composed(text))


def years_before(as_of: _dt.date | str | None, years: str | Column) -> Column:
    """The date ``years`` whole years before ``as_of``.

    Keeps month and day; 29 February becomes 28 February in a common year, and
    a negative count moves forward. NULL years give NULL.
    """
    y = F.col(years) if isinstance(years, str) else years
    return F.add_months(date_lit(as_of), (y * F.lit(-12)).cast("int"))


def month_start(d: str | Column) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def _bucket(years: Column, edges, other: str) -> Column:
    expr = None
    for label, upper in edges:
        cond = years <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def tenure_bucket(years: str | Column = "YearsAtCompany") -> Column:
    """'< 1 year', '1-3 years', '4-6 years', '7-10 years' or '10+ years'.

    Below 1 (negatives included) is '< 1 year'; NULL falls to '10+ years'.
    """
    y = F.col(years) if isinstance(years, str) else years
    return _bucket(y, TENURE_BUCKETS, TENURE_OTHER)


def role_tenure_bucket(years: str | Column = "YearsInCurrentRole") -> Column:
    """'< 1 year', '1-3 years', '4-6 years' or '7+ years'; NULL is '7+ years'."""
    y = F.col(years) if isinstance(years, str) else years
    return _bucket(y, ROLE_TENURE_BUCKETS, ROLE_TENURE_OTHER)
