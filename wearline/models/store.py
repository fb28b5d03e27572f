"""Saving and loading trained networks as one-row Parquet tables (any Hadoop file system)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from wearline.models.networks import Model


def save_model(spark: SparkSession, model: Model, path: str) -> str:
    blob = bytearray(model.flat().astype(np.float64).tobytes())
    spark.createDataFrame([(model.to_json(), blob)], "config string, params binary") \
        .coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def load_model(spark: SparkSession, path: str) -> Model:
    row = spark.read.parquet(path).first()
    return Model.from_json(row["config"], np.frombuffer(bytes(row["params"]), dtype=np.float64).copy())
