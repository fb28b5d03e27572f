"""Scoring with a trained network: latent vectors and RUL predictions per row.

The network is broadcast once; ``mapInArrow`` tasks run the forward pass on
Arrow batches (1,024 rows per step) and never see other partitions. Sampled
latents are seeded by each row's own identity, so results do not depend on
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.models import networks as N
from wearline.session import ship_package


def _matrix(col: pa.Array, width: int) -> np.ndarray:
    return col.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _score(df: DataFrame, model: N.Model, keep: Sequence[str], out_field: T.StructField, fn) -> DataFrame:
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((model.to_json(), model.flat()))
    width = int(model.config["n_in"])
    schema = T.StructType([f for f in df.select(*keep).schema.fields] + [out_field])
    seed_col = F.xxhash64(*[F.col(c) for c in keep])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cfg, vec = bc.value
        m = N.Model.from_json(cfg, vec)
        for b in batches:
            if b.num_rows == 0:
                continue
            x = _matrix(b.column("features"), width)
            seeds = b.column("_seed").to_numpy(zero_copy_only=False)
            outs = [fn(m, x[s:s + 1024], seeds[s:s + 1024]) for s in range(0, len(x), 1024)]
            res = np.concatenate(outs) if outs else np.zeros((0,))
            cols = {k: b.column(k) for k in keep}
            if res.ndim == 2:
                cols[out_field.name] = pa.array(list(res.astype(np.float32)), pa.list_(pa.float32()))
            else:
                cols[out_field.name] = pa.array(res.astype(np.float64), pa.float64())
            yield pa.RecordBatch.from_pydict(cols)

    ship_package(df.sparkSession)
    return df.select(*keep, "features", seed_col.alias("_seed")).mapInArrow(run, schema)


def encode_latent(df: DataFrame, model: N.Model, keep: Sequence[str], sample: bool = False,
                  seed: int = 0) -> DataFrame:
    """``keep`` columns plus ``latent`` (the mean, or a sampled z with ``sample``)."""
    def fn(m, x, seeds):
        return N.encode(m, x, N.row_noise(seeds, int(m.config["latent"]), seed) if sample else None)

    return _score(df, model, keep, T.StructField("latent", T.ArrayType(T.FloatType())), fn)


def predict_rul(df: DataFrame, model: N.Model, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``prediction`` (dropout off)."""
    return _score(df, model, keep, T.StructField("prediction", T.DoubleType()),
                  lambda m, x, seeds: N.predict(m, x))


def row_loss(df: DataFrame, model: N.Model, keep: Sequence[str], seed: int = 0) -> DataFrame:
    """``keep`` columns plus ``loss``: the per-row reconstruction error averaged over elements,
    plus the row's divergence for variational encoders (input clipped to [0, 1] when the
    network clips)."""
    def fn(m, x, seeds):
        return N.row_losses(m, x, noise=N.row_noise(seeds, int(m.config["latent"]), seed))

    return _score(df, model, keep, T.StructField("loss", T.DoubleType()), fn)
