"""Property tests on generated inputs against brute-force Python versions.

All inputs are generated for the test.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from workforce.operators.aggregates import mean_by, rate_by
from workforce.operators.keys import assign_fact_keys
from workforce.operators.ranking import lag_within, rank_desc_nulls_first

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _exact(q: Fraction) -> float:
    scaled = abs(q) * 100
    whole = scaled.numerator // scaled.denominator
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (-1 if q < 0 else 1) * whole / 100


groups = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "", None]), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(rows=groups)
def test_mean_by_rounds_the_exact_mean(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: r.m for r in mean_by(df, "k", "v", "m").collect()}
    for key in {k for k, _ in rows}:
        values = [v for k, v in rows if k == key and v is not None]
        want = _exact(Fraction(sum(values), len(values))) if values else None
        assert got[key] == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["x", "y"]), st.one_of(st.none(), st.booleans())), min_size=1, max_size=80))
def test_rate_by_rounds_the_exact_rate(spark, rows):
    df = spark.createDataFrame(rows, "k string, f boolean")
    got = {r.k: (r.n, r.hits, r.attrition_rate_percent) for r in rate_by(df, "k", F.col("f"), "n", "hits").collect()}
    for key in {k for k, _ in rows}:
        flags = [f for k, f in rows if k == key]
        hits = sum(1 for f in flags if f)
        assert got[key] == (len(flags), hits, _exact(Fraction(100 * hits, len(flags))))


events = st.lists(
    st.tuples(
        st.integers(1, 3),
        st.integers(0, 4),
        st.one_of(st.none(), st.integers(1, 5)),
    ),
    min_size=1,
    max_size=40,
)


def _brute_lag(rows):
    """Previous score per employee, rows ordered by (day, score NULLs first, id)."""
    out = {}
    by_emp = {}
    for rid, (emp, day, score) in enumerate(rows):
        by_emp.setdefault(emp, []).append((day, score, rid))
    for emp, items in by_emp.items():
        items.sort(key=lambda t: (t[0], t[1] is not None, t[1] if t[1] is not None else 0, t[2]))
        prev = None
        for day, score, rid in items:
            out[rid] = prev
            prev = score
    return out


@SETTINGS
@given(rows=events)
def test_lag_matches_brute_force_(spark, rows):
    base = dt.date(2025, 1, 1)
    data = [(rid, emp, base + dt.timedelta(days=day), score) for rid, (emp, day, score) in enumerate(rows)]
    df = spark.createDataFrame(data, "rid bigint, emp bigint, day date, score int")
    got = {r.rid: r.prev for r in lag_within(df, "emp", "day", "score", "rid", "prev").collect()}
    assert got == _brute_lag(rows)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["r1", "r2", None]), st.one_of(st.none(), st.integers(1, 5))), min_size=1, max_size=50))
def test_rank_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(i, r, s) for i, (r, s) in enumerate(rows)], "id bigint, role string, score int")
    got = {r.id: r.rk for r in rank_desc_nulls_first(df, "role", "score", "rk").collect()}

    def before(a, b):
        # a sorts strictly before b: NULL first, then higher scores first.
        if a is None:
            return b is not None
        return b is not None and a > b

    for i, (role, score) in enumerate(rows):
        want = 1 + sum(1 for r2, s2 in rows if r2 == role and before(s2, score))
        assert got[i] == want


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 3))), min_size=1, max_size=60),
    parts=st.integers(1, 5),
)
def test_fact_keys_unique_and_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "employee_id bigint, score int")
    a = sorted(map(tuple, assign_fact_keys(df, 2, buckets=3, chunk=2).collect()))
    b = sorted(map(tuple, assign_fact_keys(df.repartition(parts), 2, buckets=3, chunk=2).collect()))
    assert a == b
    assert len({r[0] for r in a}) == len(rows)
    assert sorted((r[1:] for r in a), key=str) == sorted(rows, key=str)
