"""What makes people leave: groups that leave more than others, and the weight of each attribute."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions import is_leaver, leaver_flag, plain_name
from workforce.session import checkpoint_root

#: Attributes that form groups, by the name of their result column.
GROUPING = {
    "department": "Department", "gender": "Gender", "over_time": "OverTime", "marital_status": "MaritalStatus",
    "education_field": "EducationField", "education": "Education", "stock_option_level": "StockOptionLevel", "business_travel": "BusinessTravel",
}
NUMBERS = ("education", "stock_option_level")
MOST_FIXED = 3


def attrition_hotspots(staging: DataFrame, min_employees: int = 50, top: int = 20) -> DataFrame:
    """Groups of one to three attributes that leave more often than the groups around them.

    A group is compared with the larger groups in which one of its attributes is free, by
    the highest share of leavers among these. ``z_score`` says by how many standard
    deviations its leavers exceed that share. The ``top`` groups are returned, with all
    that tie with the last.

    Rows are first counted per combination of all eight attributes, so the 93 groupings
    work on that small table.
    """
    names = list(GROUPING)
    values = [F.col(c).alias(n) if n in NUMBERS else plain_name(c).alias(n) for n, c in GROUPING.items()]
    cells = staging.select(*values, leaver_flag().alias("leaves")).groupBy(*names).agg(F.count("*").alias("n"), F.sum("leaves").alias("x"))
    sets = [list(fixed) for size in range(MOST_FIXED + 1) for fixed in combinations(names, size)]
    checkpoint_root(staging.sparkSession)
    groups = cells.groupingSets([[F.col(c) for c in fixed] for fixed in sets], *names).agg(
        F.sum("n").alias("employees"), F.sum("x").alias("leavers"), F.grouping_id(*names).alias("free")
    )
    # A blank attribute forms no group.
    bits = {n: 1 << (len(names) - 1 - i) for i, n in enumerate(names)}
    blank = F.lit(False)
    for n in names:
        blank = blank | (F.col(n).isNull() & (F.col("free").bitwiseAND(bits[n]) == 0))
    groups = groups.where(~blank).withColumn("key", F.struct(*names)).checkpoint()

    without = [F.when(F.col(n).isNotNull(), F.struct(*(F.lit(None).cast(groups.schema[m].dataType).alias(m) if m == n else F.col(m) for m in names))) for n in names]
    wider = groups.select("key", F.explode(F.array_compact(F.array(*without))).alias("around"))
    shares = groups.select(F.col("key").alias("around"), (F.col("leavers") / F.col("employees")).alias("share"))
    expected = wider.join(shares, "around").groupBy("key").agg(F.max("share").alias("p"))
    n, p = F.col("employees"), F.col("p")
    z = F.round((F.col("leavers") - n * p) / F.sqrt(n * p * (1 - p)), 4)
    scored = groups.where(n >= min_employees).join(expected.where("p > 0 and p < 1"), "key").select(*names, "employees", "leavers", z.alias("z_score")).checkpoint()
    last = scored.orderBy(F.desc("z_score")).limit(top).agg(F.min("z_score")).first()[0]
    return scored.where(F.col("z_score") >= F.lit(last)).orderBy(F.desc("z_score"), *names)


#: Attributes whose weight is estimated; overtime counts as 1 and its absence as 0.
COVARIATES = ("DistanceFromHome", "Education", "JobSatisfaction", "MonthlyIncome", "StockOptionLevel", "TrainingTimesLastYear", "OverTime")
#: Newton steps at most, and the gradient per row at which they end.
STEPS, TOLERANCE = 50, 1e-10


def _likelihood(sums: np.ndarray, events: np.ndarray, total: np.ndarray, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, gradient and information, from the sums of each year, the longest service first.

    A row of ``sums`` has, over the staff with that length of service, the sums of the
    weights, of the weighted attributes and of their weighted products.
    """
    d = len(beta)
    at_risk = np.cumsum(sums, axis=0)
    weight, first = at_risk[:, 0], at_risk[:, 1 : d + 1] / at_risk[:, :1]
    second = np.zeros((len(sums), d, d))
    second[:, *np.triu_indices(d)] = at_risk[:, d + 1 :] / at_risk[:, :1]
    second = second + np.triu(second, 1).transpose(0, 2, 1) if d else second
    value = total @ beta - events @ np.log(weight)
    information = np.einsum("t,tij->ij", events, second - first[:, :, None] * first[:, None, :])
    return value, total - events @ first, information


def attrition_hazard_ratios(staging: DataFrame) -> DataFrame:
    """How one standard deviation more of each attribute changes the rate of leaving, all others being equal.

    A proportional hazards model over the years at company, with Breslow's treatment of
    ties. Rows that lack an attribute or the years drop out. An attribute with a single
    value gets NULL.

    Each Newton step is one aggregation over all rows. Its result has a row for each length
    of service in years, and only these sums reach the driver.
    """
    spark = staging.sparkSession
    over_time = F.when(F.col("OverTime") == "Yes", 1.0).when(F.col("OverTime") == "No", 0.0)
    columns = [over_time.alias(c) if c == "OverTime" else F.col(c).cast("double").alias(c) for c in COVARIATES]
    rows = staging.select(*columns, F.col("YearsAtCompany").alias("years"), F.coalesce(is_leaver(), F.lit(False)).alias("leaves")).dropna()
    stats = rows.agg(*(f(c) for c in COVARIATES for f in (F.avg, F.stddev_pop, F.min, F.max))).first()
    scale = {c: stats[4 * i : 4 * i + 4] for i, c in enumerate(COVARIATES)}
    used = [c for c in COVARIATES if scale[c][2] != scale[c][3]]
    ratios = dict.fromkeys(COVARIATES)
    if used:
        checkpoint_root(spark)
        scaled = rows.select("years", "leaves", *(((F.col(c) - scale[c][0]) / scale[c][1]).alias(c) for c in used)).checkpoint()
        left = scaled.groupBy("years").agg(F.count_if("leaves").alias("events"), *(F.sum(F.when(F.col("leaves"), F.col(c))).alias(c) for c in used))
        left = {r.years: r for r in left.collect()}  # one row for each year of service
        years = sorted(left, reverse=True)
        events = np.array([left[y].events for y in years], float)
        total = np.array([sum(left[y][c] or 0.0 for y in years) for c in used])
        products = [F.col(a) * F.col(b) for i, a in enumerate(used) for b in used[i:]]

        def at(beta: np.ndarray):
            weight = F.exp(sum((F.col(c) * float(b) for c, b in zip(used, beta, strict=True)), F.lit(0.0)))
            terms = [F.lit(1.0), *map(F.col, used), *products]
            weighted = scaled.withColumn("_w", weight).groupBy("years").agg(*(F.sum(F.col("_w") * t).alias(f"s{i}") for i, t in enumerate(terms)))
            sums = {r.years: list(r[1:]) for r in weighted.collect()}
            return _likelihood(np.array([sums[y] for y in years]), events, total, beta)

        beta = np.zeros(len(used))
        value, gradient, information = at(beta)
        for _ in range(STEPS):
            if np.abs(gradient).max() <= TOLERANCE * max(events.sum(), 1):
                break
            step = np.linalg.lstsq(information, gradient, rcond=None)[0]
            while np.abs(step).max() > 1e-12:
                new = at(beta + step)
                if new[0] >= value - 1e-9 * abs(value):
                    break
                step = step / 2
            else:
                break
            beta, (value, gradient, information) = beta + step, new
        ratios |= {c: float(np.exp(b)) for c, b in zip(used, beta, strict=True)}
    return spark.createDataFrame(list(ratios.items()), "attribute string, hazard_ratio double")
