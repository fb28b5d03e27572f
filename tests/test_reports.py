"""Reports on the trained models and their inputs, with results worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearline.models import networks as N
from wearline.operators import features as FE
from wearline.operators.profile import unseen_values
from wearline.plans import alarm, learning


def test_unseen_values_of_numbers_and_categories(spark):
    rows = spark.createDataFrame(
        [(2.0, None, "a", True), (5.0, None, "b", True), (1.0, 1.0, None, False), (None, 2.0, "a", False),
         (3.0, None, "A", None), (float("nan"), None, "A ", False)], "x double, y double, c string, t boolean")
    found = {r["feature"]: tuple(r)[1:] for r in unseen_values(rows, ["x", "y"], ["c"], F.col("t")).collect()}
    assert found == {"x": (6, 2, 1), "y": (6, 4, 2), "c": (6, 1, 3)}


def test_newest_readout_of_each_waiting_vehicle(spark):
    rows = spark.createDataFrame(
        [(1, 1, 7, 5.0, 0), (2, 1, 7, 9.0, 0), (3, 1, 7, 9.0, 0), (4, 1, 7, 2.0, 0), (3, 2, 7, 9.0, 0),
         (5, 1, 8, 1.0, 1), (6, 1, 9, 3.0, None)],
        "readout_id long, spec_rank int, vehicle_id long, time_step double, in_study_repair int")
    newest = {tuple(r)[:4] for r in learning.newest_readouts(rows).collect()}
    assert newest == {(3, 1, 7, 9.0), (6, 1, 9, 3.0)}


def test_episode_log_of_active_steps_four_to_eight(spark):
    """The first two active readings come before the start; a repeated reading counts again."""
    rows = [(i, "m", f"2025-03-01 00:{i:02d}:00", 1.0 if 4 <= i <= 8 else 0.0, 2.0 if i == 5 else 0.0)
            for i in range(1, 11)]
    raw = spark.createDataFrame(rows, "record_id long, machine_id string, event_time string, "
                                      "alwa_a1_duration double, alwa_b2_duration double")
    (r,) = alarm.episode_log(raw).collect()
    assert (r["start_step"], r["end_step"], r["n_readings"], r["active_alarms"]) == (6, 8, 3, ["alwa_a1_duration"])
    assert (r["start_time"].minute, r["end_time"].minute) == (6, 8)


def test_codes_follow_string_order_for_any_number_of_values(spark):
    rows = spark.range(12_000).select(F.concat(F.lit("unit-"), F.col("id").cast("string")).alias("unit"), "id")
    spec = FE.RecipeSpec(numeric=[], categorical=["unit"], fill=None)
    codes = FE.fit_codes(rows, spec)
    assert codes["unit"]["n"] == 12_000
    base, cols = FE.prepared_columns(rows, spec, {}, codes)
    got = {r[0]: r[1] for r in base.select("unit", cols["unit"].alias("code")).collect()}
    assert got == {name: float(i) for i, name in enumerate(sorted(got))}
    other = spark.createDataFrame([("unit-x",)], "unit string")
    base, cols = FE.prepared_columns(other, spec, {}, codes)
    with pytest.raises(Exception, match="unseen category in unit: unit-x"):
        base.select(cols["unit"].alias("code")).collect()


def test_latent_map_is_centred_and_uncorrelated(spark):
    rng = np.random.default_rng(1)
    rows = spark.createDataFrame([(i, [float(v) for v in r], float(i % 3 - 1)) for i, r in enumerate(rng.random((90, 4)))],
                                 "id int, features array<float>, RUL double")
    encoders = {"autoencoder": N.build("autoencoder", 4, seed=1, latent=3), "variational": N.build("variational", 4, latent=3)}
    placed = learning.latent_map(encoders, dict.fromkeys(encoders, rows), ["id"]).toPandas()
    assert len(placed) == 180 and set(placed["is_labeled"]) == {0, 1}
    for _, one in placed.groupby("encoder"):
        assert np.allclose(one[["pc1", "pc2"]].mean(), 0, atol=1e-6)
        assert abs(one["pc1"].cov(one["pc2"])) < 1e-6 and one["pc1"].var() >= one["pc2"].var()


@pytest.mark.parametrize("kind", ["variational", "contrastive"])
def test_tuned_weights_reach_the_encoder(kind):
    encoder = N.build(kind, 4, seed=1, latent=3)
    tuned, x = N.with_head(encoder, seed=2), np.random.default_rng(0).random((5, 4))
    assert np.allclose(N.encode(N.take_weights(encoder, tuned), x), N.encode(encoder, x))
    tuned.stacks["enc"][-1].b += 1.0
    before = N.encode(encoder, x)
    assert np.allclose(N.encode(N.take_weights(encoder, tuned), x), before + 1) and np.allclose(N.encode(encoder, x), before)
