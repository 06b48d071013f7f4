"""A learned attrition model: who is likely to leave.

Trains a logistic regression on the staging extract, with leaving (Attrition
reading 'yes' once blanks and case are ignored) as the label, and scores every
employee who has not left. Everything runs in Spark ML, so fitting is a
distributed gradient computation over the extract's partitions and scoring is
a plain projection.

Text attributes are normalised (trimmed, lower-cased) before encoding, so the
extract's case and blank variants of one value share one category. Values are
hashed, so one unseen in training has no weight, bar a rare collision. Missing numbers are imputed
with the training mean (one aggregate pass).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Numeric staging attributes used as features.
NUMERIC_FEATURES = (
    "Age",
    "DailyRate",
    "DistanceFromHome",
    "Education",
    "EnvironmentSatisfaction",
    "HourlyRate",
    "JobInvolvement",
    "JobLevel",
    "JobSatisfaction",
    "MonthlyIncome",
    "NumCompaniesWorked",
    "PercentSalaryHike",
    "PerformanceRating",
    "RelationshipSatisfaction",
    "StockOptionLevel",
    "TotalWorkingYears",
    "TrainingTimesLastYear",
    "WorkLifeBalance",
    "YearsAtCompany",
    "YearsInCurrentRole",
    "YearsSinceLastPromotion",
    "YearsWithCurrManager",
)

# Text staging attributes used as hashed one-hot features.
CATEGORICAL_FEATURES = (
    "BusinessTravel",
    "Department",
    "EducationField",
    "Gender",
    "JobRole",
    "MaritalStatus",
    "OverTime",
)

LABEL = "left_company"

# Places that the text values are hashed to. Fitting needs no list of the values, so
# free text with any number of them leaves the driver's memory alone.
HASHED_CATEGORIES = 1 << 12

# Category standing for a missing or empty text value.
MISSING_CATEGORY = "(missing)"


def _normalised(col: str):
    return F.lower(F.trim(F.col(col)))


def labelled(staging: DataFrame) -> DataFrame:
    """Staging rows with normalised text features and the 0/1 label (NULL when unknown)."""
    attrition = _normalised("Attrition")
    label = F.when(attrition == "yes", 1.0).when(attrition == "no", 0.0)
    return staging.select(
        F.col("EmployeeNumber").alias("employee_id"),
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[
            F.when(F.coalesce(_normalised(c), F.lit("")) == "", F.lit(MISSING_CATEGORY))
            .otherwise(_normalised(c))
            .alias(c)
            for c in CATEGORICAL_FEATURES
        ],
        label.alias(LABEL),
    )


def _feature_pipeline() -> Pipeline:
    imputed = [f"{c}_imp" for c in NUMERIC_FEATURES]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(NUMERIC_FEATURES), outputCols=imputed, strategy="mean"),
            FeatureHasher(inputCols=list(CATEGORICAL_FEATURES), outputCol="categories", numFeatures=HASHED_CATEGORIES),
            VectorAssembler(inputCols=[*imputed, "categories"], outputCol="features"),
        ]
    )


def _fit(rows: DataFrame, reg_param: float, max_iter: int, tol: float) -> PipelineModel:
    """Fit the features, then the regression on the persisted feature vectors.

    Every optimiser iteration is a pass over the training rows, so the
    assembled vectors are persisted (memory, spilling to disk) for the fit
    instead of re-deriving them from the extract on each pass.
    """
    features = _feature_pipeline().fit(rows)
    train = features.transform(rows).select("features", LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LogisticRegression(
            featuresCol="features", labelCol=LABEL, regParam=reg_param, maxIter=max_iter, tol=tol,
            standardization=True,
        ).fit(train)
    finally:
        train.unpersist()
    return PipelineModel(stages=[*features.stages, lr])


@dataclass
class AttritionModel:
    model: PipelineModel
    holdout_auc: float | None


def train_attrition_model(
    staging: DataFrame,
    reg_param: float = 0.01,
    max_iter: int = 50,
    tol: float = 1e-4,
    holdout: float = 0.2,
    seed: int = 7,
) -> AttritionModel:
    """Fit on rows with a known label; report the area under ROC on a held-out share."""
    rows = labelled(staging).where(F.col(LABEL).isNotNull())
    auc = None
    if holdout > 0:
        train, test = rows.randomSplit([1 - holdout, holdout], seed=seed)
        model = _fit(train, reg_param, max_iter, tol)
        evaluator = BinaryClassificationEvaluator(labelCol=LABEL, rawPredictionCol="rawPrediction")
        auc = evaluator.evaluate(model.transform(test))
    model = _fit(rows, reg_param, max_iter, tol)
    return AttritionModel(model, auc)


def score_current_employees(model: AttritionModel, staging: DataFrame) -> DataFrame:
    """employee_id, attrition_probability for every employee who has not left.

    An employee with several rows gets their mean, and one who left by any of
    them gets none. Rows without an employee number are not scored.
    """
    rows = labelled(staging).where(F.col("employee_id").isNotNull())
    scored = model.model.transform(rows).select("employee_id", LABEL, vector_to_array("probability")[1].alias("p"))
    people = scored.groupBy("employee_id").agg(F.avg("p").alias("p"), F.max(LABEL).alias("left"))
    return people.where("left is null or left = 0").select("employee_id", F.round("p", 6).alias("attrition_probability"))


def attrition_risk_model(staging: DataFrame) -> DataFrame:
    """Train on the extract and score each current employee's probability of leaving."""
    return score_current_employees(train_attrition_model(staging, holdout=0.0), staging)
