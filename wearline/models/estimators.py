"""Feature preparation and RUL prediction as stages of a ``pyspark.ml`` pipeline.

A fitted pipeline can be saved and loaded elsewhere: category codes and weights are
written next to the stages' parameters, so it doesn't depend on the folder it was fitted in.
"""

from __future__ import annotations

import json
from dataclasses import asdict, replace

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable,
                             MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.models import networks as N
from wearline.models.scoring import predict_rul
from wearline.models.store import load_model, save_model
from wearline.models.training import TrainConfig, train
from wearline.operators.features import FittedFeatures, RecipeSpec, apply_features, fit_features


class _Writer(MLWriter):
    """Saves a stage's parameters, and what ``stage.write_parts`` adds in the same folder."""

    def __init__(self, stage: Model):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, SparkSession.active())
        self.stage.write_parts(SparkSession.active(), path)


class _Reader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> Model:
        spark = SparkSession.active()
        stage = self.kind(self.kind.read_parts(spark, path))
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class _Saved(MLWritable, MLReadable):
    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)


class _FeatureParams(Params):
    keep = Param(Params._dummy(), "keep", "columns that stay beside the features", TypeConverters.toListString)


class FeatureModel(Model, _FeatureParams, _Saved):
    """Adds the fitted features to the columns ``keep``."""

    def __init__(self, fitted: FittedFeatures | None = None):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return apply_features(dataset, self.fitted, self.getOrDefault(self.keep))

    def write_parts(self, spark: SparkSession, path: str) -> None:
        codes = {}
        for i, (name, table) in enumerate(self.fitted.codes.items()):
            codes[name] = table | {"path": f"codes/{i}"}
            if table["n"]:
                spark.read.schema("value string, code int").parquet(table["path"]).write.parquet(f"{path}/codes/{i}")
        state = replace(self.fitted, codes=codes).to_json()
        spark.createDataFrame([(state,)], "value string").coalesce(1).write.text(f"{path}/state")

    @staticmethod
    def read_parts(spark: SparkSession, path: str) -> FittedFeatures:
        fitted = FittedFeatures.from_json(spark.read.text(f"{path}/state").first()["value"])
        fitted.codes = {c: table | {"path": f"{path}/{table['path']}"} for c, table in fitted.codes.items()}
        return fitted


class FeatureEstimator(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits fill values, category codes and scaling by a recipe (see ``RecipeSpec``)."""

    recipe = Param(Params._dummy(), "recipe", "the recipe's fields as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, recipe: RecipeSpec | None = None, keep: list[str] | None = None):
        super().__init__()
        if recipe is not None:
            self._set(recipe=json.dumps(asdict(recipe)), keep=keep)

    def _fit(self, dataset: DataFrame) -> FeatureModel:
        fitted = fit_features(dataset, RecipeSpec(**json.loads(self.getOrDefault(self.recipe))))
        return self._copyValues(FeatureModel(fitted))


class RulModel(Model, _Saved):
    """Adds ``prediction`` to the columns beside ``features``."""

    def __init__(self, network: N.Model | None = None):
        super().__init__()
        self.network = network

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict_rul(dataset, self.network, [c for c in dataset.columns if c != "features"])

    def write_parts(self, spark: SparkSession, path: str) -> None:
        save_model(spark, self.network, f"{path}/network")

    @staticmethod
    def read_parts(spark: SparkSession, path: str) -> N.Model:
        return load_model(spark, f"{path}/network")


class RulEstimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Trains a dense network on rows whose ``split`` is train, and stops by those of validation."""

    ids = Param(Params._dummy(), "ids", "columns that identify a row", TypeConverters.toListString)
    label = Param(Params._dummy(), "label", "column to predict", TypeConverters.toString)
    hidden = Param(Params._dummy(), "hidden", "widths of the hidden layers", TypeConverters.toListInt)
    epochs = Param(Params._dummy(), "epochs", "most passes over the rows", TypeConverters.toInt)
    rate = Param(Params._dummy(), "rate", "learning rate", TypeConverters.toFloat)
    patience = Param(Params._dummy(), "patience", "epochs without improvement before it stops", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of weights and batches", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, ids: list[str] | None = None, label: str = "RUL", hidden: tuple[int, ...] = (128, 64, 32),
                 epochs: int = 50, rate: float = 1e-4, patience: int = 3, seed: int = 42):
        super().__init__()
        self._setDefault(label="RUL", hidden=[128, 64, 32], epochs=50, rate=1e-4, patience=3, seed=42)
        if ids is not None:
            self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RulModel:
        settings = {p.name: self.getOrDefault(p) for p in self.params}
        label, part = settings["label"], {s: dataset.where(F.col("split") == s) for s in ("train", "validation")}
        mean, width = part["train"].agg(F.avg(label), F.max(F.size("features"))).first()
        if mean is None:
            raise ValueError("no training rows")
        network = N.build("mlp", width, seed=settings["seed"], hidden=settings["hidden"])
        network.stacks["net"][-1].b[:] = mean  # a fresh network predicts the mean
        config = TrainConfig(settings["epochs"], settings["rate"], settings["patience"], seed=settings["seed"])
        return self._copyValues(RulModel(train(network, part["train"], part["validation"], config, settings["ids"], label)[0]))
