"""Cleaned and shared extracts, hotspots and hazard ratios against plain computations over the same rows."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from workforce import jobs, schemas
from workforce.operators.ranking import rank_desc_nulls_first
from workforce.plans.reports.drivers import COVARIATES, GROUPING
from workforce.session import scratch_path
from workforce.sources.tables import read_table

NAMES = schemas.columns_of("staging_hr_employee")


def composed(value):
    return (unicodedata.normalize("NFC", value).strip(" ") or None) if isinstance(value, str) else value


def plain(value):
    value = composed(value)
    return value.lower() if isinstance(value, str) else value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def extract(request, spark):
    from tests.conftest import data_dir

    root = data_dir(request.param)
    return root, [r.asDict() for r in read_table(spark, root, "staging_hr_employee").collect()]


def test_cleaned_extract(spark, extract):
    root, rows = extract
    rows = [{c: composed(v) for c, v in r.items()} for r in rows]
    for c in NAMES:
        if any(isinstance(r[c], str) for r in rows):
            spellings = Counter(r[c] for r in rows if r[c] is not None)
            best: dict = {}
            for value, _ in sorted(spellings.items(), key=lambda x: (-x[1], x[0])):
                best.setdefault(value.lower(), value)
            for r in rows:
                r[c] = r[c] and best[r[c].lower()]
    left = {tuple(r[c] for c in NAMES) for r in rows}
    key = NAMES.index("EmployeeNumber")
    numbers = Counter(r[key] for r in left if r[key] is not None)
    target = scratch_path(spark, "cleaned")
    got = jobs.clean_staging_extract(spark, root, target)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((*r, numbers[r[key]] > 1) for r in left), key=str)
    again = jobs.clean_staging_extract(spark, target)
    assert again.exceptAll(got).count() == 0 and again.count() == len(left)
    assert jobs.attrition_by_overtime(spark, target).count() > 0


def test_anonymous_extract(spark, extract):
    root, rows = extract
    hidden = ("MaritalStatus", "Education", "Age", "Gender", "JobRole", "Department")
    left = [
        ([plain(r[c]) if c != "Age" else r[c] and r[c] // 10 * 10 for c in hidden], r) for r in rows if r["EmployeeNumber"] is not None
    ]
    want = []
    for n in range(7):
        if n:
            for group, _ in left:
                group[n - 1] = None
        members = defaultdict(set)
        for group, r in left:
            members[tuple(group)].add(r["EmployeeNumber"])
        want += [(*g, r["Attrition"], r["OverTime"], r["JobSatisfaction"], r["PerformanceRating"]) for g, r in left if len(members[tuple(g)]) >= 10]
        left = [(g, r) for g, r in left if len(members[tuple(g)]) < 10]
    got = jobs.publish_anonymous_extract(spark, root)
    assert "EmployeeNumber" not in got.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_hotspots(spark, extract):
    root, rows = extract
    groups: dict = defaultdict(lambda: [0, 0])
    for r in rows:
        values = [plain(r[c]) for c in GROUPING.values()]
        for size in range(4):
            for fixed in combinations(range(8), size):
                if all(values[i] is not None for i in fixed):
                    cell = groups[tuple(values[i] if i in fixed else None for i in range(8))]
                    cell[0] += 1
                    cell[1] += r["Attrition"] == "Yes"
    scores = {}
    for group, (n, x) in groups.items():
        around = [groups[(*group[:i], None, *group[i + 1 :])] for i in range(8) if group[i] is not None]
        p = max((b / a for a, b in around), default=0)
        if n >= 50 and 0 < p < 1:
            scores[group] = (n, x, (x - n * p) / math.sqrt(n * p * (1 - p)))
    got = jobs.attrition_hotspots(spark, root).collect()
    last = sorted((s[2] for s in scores.values()), reverse=True)[:20][-1]
    assert {tuple(r[:8]) for r in got} == {g for g, s in scores.items() if round(s[2], 4) >= round(last, 4)}
    for r in got:
        n, x, z = scores[tuple(r[:8])]
        assert (r.employees, r.leavers) == (n, x) and abs(r.z_score - z) < 1e-4


def test_hazard_ratios_maximise_the_likelihood(spark, extract):
    """At the estimate, moving any coefficient lowers the partial likelihood, computed row by row."""
    root, rows = extract
    kept = []
    for r in rows:
        values = [{"Yes": 1, "No": 0}.get(r[c]) if c == "OverTime" else r[c] for c in COVARIATES]
        if r["YearsAtCompany"] is not None and None not in values:
            kept.append((*values, r["YearsAtCompany"], r["Attrition"] == "Yes"))
    table = np.array(kept, float)
    x, years, leaves = table[:, :-2], table[:, -2], table[:, -1] == 1
    x = (x - x.mean(0)) / x.std(0)

    def likelihood(beta):
        weight = np.exp(x @ beta)
        return sum(x[i] @ beta - math.log(weight[years >= years[i]].sum()) for i in np.flatnonzero(leaves))

    ratios = {r.attribute: r.hazard_ratio for r in jobs.attrition_hazard_ratios(spark, root).collect()}
    beta = np.log([ratios[c] for c in COVARIATES])
    best = likelihood(beta)
    for i in range(len(beta)):
        for step in (-0.01, 0.01):
            assert likelihood(beta + step * np.eye(len(beta))[i]) < best


def test_a_hot_role_is_ranked_by_many_tasks(spark):
    """Nine of ten rows share role and score; without broadcasts and adaptive splitting, salts must spread them."""
    rows = spark.range(4000).select("id", F.when(F.col("id") % 10 > 0, "hot").otherwise("cold").alias("role"), F.lit(3).alias("score"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ranked = rank_desc_nulls_first(rows, "role", "score", "rank")
        shares = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(shares) == 4000 and max(shares) < 1600
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
