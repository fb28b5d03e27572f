"""Features and network in one pipeline, fitted, saved and loaded."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from wearline.models.estimators import FeatureEstimator, RulEstimator
from wearline.operators.features import RecipeSpec


def rows(spark, n=600):
    """Made-up readings whose life falls with wear and differs by model."""
    u = [F.rand(seed) for seed in (1, 2)]
    return spark.range(n).select("id", F.when(F.col("id") % 50 != 0, 100 * u[0]).alias("wear"), F.element_at(
        F.array(F.lit("old"), F.lit(None), F.lit("new")), (F.col("id") % 3 + 1).cast("int")).alias("model"), F.when(
            u[1] < 0.6, "train").when(u[1] < 0.8, "validation").otherwise("test").alias("split")).withColumn(
        "RUL", 200 - F.coalesce("wear", F.lit(50.0)) - 30 * (F.col("id") % 3))


def test_pipeline_survives_saving(spark, tmp_path):
    data = rows(spark)
    pipeline = Pipeline(stages=[
        FeatureEstimator(recipe=RecipeSpec(["wear"], ["model"]), keep=["id", "split", "RUL"]),
        RulEstimator(ids=["id"], hidden=[16], epochs=25, rate=0.05, patience=5)])
    pipeline.write().save(str(tmp_path / "pipeline"))
    fitted = Pipeline.load(str(tmp_path / "pipeline")).fit(data)
    fitted.write().save(str(tmp_path / "fitted"))
    loaded = PipelineModel.load(str(tmp_path / "fitted"))
    for name in fitted.stages[0].fitted.codes.values():
        assert name["path"] not in loaded.stages[0].fitted.to_json()
    want = {r["id"]: r["prediction"] for r in fitted.transform(data).collect()}
    scored = loaded.transform(data)
    assert {r["id"]: r["prediction"] for r in scored.collect()} == want and len(want) == 600
    error, spread = scored.where("split = 'test'").agg(F.avg(F.abs(F.col("prediction") - F.col("RUL"))), F.stddev("RUL")).first()
    assert error < 0.5 * spread


def test_training_needs_rows(spark):
    with pytest.raises(ValueError, match="no training rows"):
        RulEstimator(ids=["id"]).fit(spark.createDataFrame([], "id long, RUL double, split string, features array<float>"))
