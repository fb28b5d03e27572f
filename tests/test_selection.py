"""Exact order statistics and density curves against direct computation."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from wearline.operators.profile import density_curve, describe
from wearline.operators.selection import exact_quantiles, values_at

RNG = random.Random(3)
COLUMNS = {
    "continuous": [RNG.gauss(0, 1) * 10 ** RNG.randint(-200, 200) for _ in range(3000)],
    "two values": [0.0] * 1500 + [1.0] * 1500,
    "one hot value": [-1.0] * 2000 + [RNG.random() for _ in range(900)],
    "infinite": [math.inf] * 30 + [-math.inf] * 30 + [RNG.random() for _ in range(100)],
    "one row": [4.5],
}


@pytest.mark.parametrize("name", COLUMNS)
def test_values_at_every_tested_rank(spark, name):
    values = COLUMNS[name]
    df = spark.createDataFrame([(v,) for v in RNG.sample(values, len(values))] + [(None,)], "v double").repartition(3).cache()
    n, order = len(values), sorted(values)
    ranks = sorted({0, n - 1, n // 2, n // 4, *RNG.sample(range(n), min(n, 5))})
    # A coarse sketch and small gaps make it narrow several times.
    assert values_at(df, "v", ranks, n, accuracy=20, few=3) == {r: order[r] for r in ranks}
    df.unpersist()


def test_quartiles_interpolate_and_nan_comes_last(spark):
    df = spark.createDataFrame([(v,) for v in (10.0, 1.0, 3.0, 2.0)], "v double")
    assert exact_quantiles(df, "v", [0.25, 0.5, 0.75], 4) == [1.75, 2.5, 4.75]
    assert exact_quantiles(df, "v", [0.5], 0) == [None]
    with_nan = spark.createDataFrame([(float("nan"),), (2.0,), (1.0,)], "v double")
    assert exact_quantiles(with_nan, "v", [0.5], 3) == [2.0]
    assert math.isnan(exact_quantiles(with_nan, "v", [1.0], 3)[0])


def test_description_of_an_empty_and_a_whole_number_column(spark):
    empty = describe(spark.createDataFrame([(None,)], "v int"), "v").first()
    assert tuple(empty) == (0, None, None, None, None, None, None, None)
    row = describe(spark.range(1, 6), "id").first()
    assert (row["n"], row["min"], row["q25"], row["q50"], row["q75"], row["max"]) == (5, 1.0, 2.0, 3.0, 4.0, 5.0)


@pytest.mark.parametrize("far", [0.0, 1e4])
def test_density_equals_the_direct_sum(spark, far):
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=700), rng.normal(6, 0.1, size=300), [far] * 3])
    curve = density_curve(spark.createDataFrame([(float(v),) for v in x], "x double"), "x").toPandas()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 200)
    direct = np.exp(-0.5 * ((grid[:, None] - x) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert np.allclose(curve["x"], grid) and np.abs(curve["density"] - direct).max() < 1e-12
    assert np.allclose(curve["scaled"], direct * len(x) * (x.max() - x.min()) / 30, atol=1e-9)
