"""The three studies end to end, on small tables with one epoch."""

from __future__ import annotations

import pytest

from wearline.plans import learning


def test_presets_change_every_stage():
    short = learning.ALARM_PRESETS.changed(latent=4, epochs=2)
    assert (short.latent, short.mlp.epochs, short.head.epochs, short.variational) == (4, 2, 2, None)
    assert short.head.frozen == ("enc",) and learning.ALARM_PRESETS.head.epochs == 30
    assert learning.FLEET_PRESETS.changed() == learning.FLEET_PRESETS


@pytest.mark.parametrize("study,presets,encoders", [
    (learning.cycle_study, learning.FLEET_PRESETS, {"contrastive", "autoencoder", "variational"}),
    (learning.fleet_study, learning.FLEET_PRESETS, {"contrastive", "autoencoder", "variational"}),
    (learning.alarm_study, learning.ALARM_PRESETS, {"contrastive", "autoencoder", "noisy_autoencoder"}),
], ids=["cycle", "fleet", "alarm"])
def test_study_compares_its_predictors_on_the_same_rows(spark, small_dir, study, presets, encoders):
    rows = study(spark, small_dir, presets.changed(latent=4, epochs=1)).collect()
    assert {r["model"] for r in rows} == encoders | {"plain_mlp", "mean_predictor"}
    assert len({r["n_test"] for r in rows}) == 1 and all(r["test_mae"] > 0 for r in rows)
