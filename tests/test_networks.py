"""Gradient checks of the hand-written backward passes, by central differences."""

from __future__ import annotations

import numpy as np
import pytest

from wearline.models import networks as N


def numeric_grad(m, x, y, loss, seed):
    vec = m.flat()
    g = np.zeros_like(vec)
    idx = np.random.default_rng(1).choice(len(vec), size=min(60, len(vec)), replace=False)
    for i in idx:
        for sign in (1, -1):
            v = vec.copy()
            v[i] += sign * 1e-5
            m.set_flat(v)
            val, _ = N.loss_and_grads(m, x, y, np.random.default_rng(seed), loss, train=False)
            g[i] += sign * val / 2e-5
    m.set_flat(vec)
    return idx, g


@pytest.mark.parametrize("kind,loss", [("mlp", "mse"), ("mlp", "huber"), ("autoencoder", "mse"),
                                       ("variational", "mse"), ("noisy_autoencoder", "mse"),
                                       ("contrastive", "mse")])
def test_gradients_match_differences(kind, loss):
    rng = np.random.default_rng(0)
    x = rng.random((12, 5))
    y = rng.random(12) * 3
    m = N.build(kind, 5, seed=3, latent=4, hidden=(6, 5, 4), dropout=0.0)
    _, g = N.loss_and_grads(m, x, y, np.random.default_rng(7), loss, train=False)
    idx, num = numeric_grad(m, x, y, loss, 7)
    assert np.allclose(g[idx], num[idx], rtol=1e-3, atol=1e-6)


def test_finetuned_gradients_and_frozen_encoder():
    rng = np.random.default_rng(0)
    x, y = rng.random((10, 5)), rng.random(10)
    enc = N.build("autoencoder", 5, seed=1, latent=3)
    m = N.with_head(enc, seed=2, hidden=(4, 4, 3))
    _, g = N.loss_and_grads(m, x, y, np.random.default_rng(0), "mse", train=False)
    idx, num = numeric_grad(m, x, y, "mse", 0)
    assert np.allclose(g[idx], num[idx], rtol=1e-3, atol=1e-6)
    mask = N.trainable_mask(m, ("enc",))
    before = m.flat()
    new, _, _ = N.adam(before, g, np.zeros_like(g), np.zeros_like(g), 1, 1e-2, mask)
    n_enc = sum(L.w.size + L.b.size for L in m.stacks["enc"])
    assert np.array_equal(new[:n_enc], before[:n_enc])
    assert not np.array_equal(new[n_enc:], before[n_enc:])


def test_json_round_trip():
    m = N.build("variational", 6, seed=0, latent=3)
    back = N.Model.from_json(m.to_json(), m.flat())
    x = np.random.default_rng(0).random((4, 6))
    assert np.allclose(N.encode(m, x), N.encode(back, x))
