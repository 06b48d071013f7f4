"""The attrition model learns something a held-out share can confirm."""

from __future__ import annotations

from pyspark.sql import functions as F

from workforce.plans import model
from workforce.sources.tables import read_table


def test_held_out_auc_beats_chance(spark, sf001):
    stg = read_table(spark, sf001, "staging_hr_employee")
    fitted = model.train_attrition_model(stg, holdout=0.25)
    assert fitted.holdout_auc is not None and fitted.holdout_auc > 0.55


def test_scores_every_current_employee(spark, sf001):
    stg = read_table(spark, sf001, "staging_hr_employee")
    out = model.attrition_risk_model(stg)
    people = model.labelled(stg).where("employee_id is not null").groupBy("employee_id").agg(F.max(model.LABEL).alias("left"))
    assert out.count() == people.where("left is null or left = 0").count()
    bounds = out.agg(F.min("attrition_probability"), F.max("attrition_probability")).collect()[0]
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
