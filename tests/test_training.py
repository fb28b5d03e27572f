"""Training gives the same schedule for one shard and for many, and leaves frozen weights alone."""

from __future__ import annotations

import numpy as np
import pytest

from wearline.models import networks as N
from wearline.models.scoring import encode_latent, predict_rul, row_loss
from wearline.models.training import Schedule, TrainConfig, batch_edges, prepare_slices, shard_count, train


def rows(spark, n, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 4))
    data = [(i, [float(v) for v in r], float(10 * r[0] + 5 * r[1])) for i, r in enumerate(x)]
    return spark.createDataFrame(data, "id long, features array<float>, RUL double")


def test_last_batch_is_never_dropped():
    assert batch_edges(9, 4, 2) == [0, 4, 9]
    assert batch_edges(10, 4, 2) == [0, 4, 8, 10]
    assert batch_edges(1, 4, 2) == [0, 1] and batch_edges(8, 4, 2) == [0, 4, 8]


def test_no_more_shards_than_cores(spark):
    cfg, cores = TrainConfig(epochs=1, lr=1.0, rows_per_shard=10), spark.sparkContext.defaultParallelism
    assert [shard_count(spark, n, cfg) for n in (0, 10, 11, 10 ** 9)] == [1, 1, 2, cores]
    assert shard_count(spark, 10 ** 9, TrainConfig(epochs=1, lr=1.0, max_shards=20)) == 20


@pytest.mark.parametrize("sorts", [1, 3])
def test_rows_are_read_once_for_all_slices(spark, sorts):
    """Every row lands in one slice, with its own values, in blocks that keep to their size."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    data = rows(spark, 200)
    slices = prepare_slices(data.mapInArrow(count, data.schema), ["id"], "RUL", n_shards=2, rounds=4, size=8, sorts=sorts)
    blocks = [[(np.frombuffer(b["x"], "f4").reshape(-1, 4), np.frombuffer(b["y"], "f4")) for b in part.collect()] for part in slices]
    assert read.value == 200 and all(blocks) and max(len(y) for part in blocks for _, y in part) == 8
    assert {part.rdd.getNumPartitions() for part in slices} == {2}
    got = [(*map(float, x), float(t)) for part in blocks for xs, ys in part for x, t in zip(xs, ys)]
    want = [(*r["features"], float(np.float32(r["RUL"]))) for r in data.collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("kind", ["mlp", "autoencoder", "variational", "noisy_autoencoder", "contrastive"])
def test_steps_stay_in_single_precision(kind):
    """Gradients and weights keep the precision of the network, and agree with those in doubles."""
    x, grads = np.random.default_rng(0).random((16, 5)), []
    model = N.build(kind, 5, seed=3, latent=4, **({"dropout": 0.0} if kind == "variational" else {}))
    for precision in (np.float64, np.float32):
        model.set_flat(model.flat().astype(precision))
        y = x[:, 0].astype(precision) if kind == "mlp" else None
        _, g = N.loss_and_grads(model, x.astype(precision), y, np.random.default_rng(1))
        stepped = N.adam(model.flat(), g, np.zeros_like(g), np.zeros_like(g), 1, 1e-3)
        assert g.dtype == precision and all(a.dtype == precision for a in stepped)
        grads.append(g)
    assert np.allclose(*grads, rtol=1e-3, atol=1e-5)


@pytest.mark.parametrize("per_shard", [1000, 60])
def test_rate_halves_on_a_plateau(spark, per_shard):
    """With a rate too small to learn, every third epoch without gain halves it."""
    cfg = TrainConfig(epochs=9, lr=1e-12, patience=None, halve_after=3, rows_per_shard=per_shard, batch=16)
    _, history = train(N.build("mlp", 4, seed=1, hidden=(4,)), rows(spark, 200), rows(spark, 50, 1), cfg, ["id"], "RUL")
    assert [h["lr"] / 1e-12 for h in history] == [1, 1, 1, 1, 0.5, 0.5, 0.5, 0.25, 0.25]


@pytest.mark.parametrize("per_shard", [1000, 60])
def test_head_learns_over_a_frozen_encoder(spark, per_shard):
    model = N.with_head(N.build("autoencoder", 4, seed=1, latent=3), seed=2, hidden=(8,))
    before, mask = model.flat().copy(), N.trainable_mask(model, ("enc",))
    cfg = TrainConfig(epochs=40, lr=1e-2, frozen=("enc",), rows_per_shard=per_shard, batch=16)
    data = rows(spark, 210)
    model, history = train(model, data, rows(spark, 50, 1), cfg, ["id"], "RUL")
    after = model.flat()
    assert np.array_equal(after[mask == 0], before[mask == 0]) and not np.array_equal(after, before)
    assert min(h["val_loss"] for h in history) < 0.5 * history[0]["val_loss"]
    scored = predict_rul(data, model, ["id", "RUL"]).toPandas()
    assert np.abs(scored["prediction"] - scored["RUL"]).mean() < np.abs(scored["RUL"] - scored["RUL"].mean()).mean()


def test_many_shards_learn_as_fast_as_one(spark):
    """Twenty shards come close to the validation loss of one in as many epochs."""
    data, held, best = rows(spark, 16_000), rows(spark, 500, 1), {}
    for per_shard in (16_000, 800):
        cfg = TrainConfig(epochs=8, lr=2e-3, patience=None, rows_per_shard=per_shard, batch=16, max_shards=20)
        _, history = train(N.build("mlp", 4, seed=1, hidden=(16, 8)), data, held, cfg, ["id"], "RUL")
        best[per_shard] = min(h["val_loss"] for h in history)
    variance = held.selectExpr("var_pop(RUL)").first()[0]
    assert best[800] - best[16_000] < 0.05 * variance, best


@pytest.mark.parametrize("per_shard", [1000, 60])
def test_interrupted_training_goes_on(spark, tmp_path, per_shard):
    cfg = TrainConfig(epochs=30, lr=3e-2, patience=2, halve_after=1, rows_per_shard=per_shard, batch=16, rounds=2)
    data, held = rows(spark, 200), rows(spark, 50, 1)

    def run(**resume):
        return train(N.build("mlp", 4, seed=1, hidden=(8,)), data, held, cfg, ["id"], "RUL", **resume)

    whole, history = run()
    path = str(tmp_path / "state")
    assert len(run(state_path=path, stop_after=3)[1]) == 3
    for _ in range(2):  # the second call finds a training that has ended
        model, resumed = run(state_path=path)
        assert len(resumed) == len(history) and np.allclose(model.flat(), whole.flat())
        assert np.allclose([list(h.values()) for h in resumed], [list(h.values()) for h in history])


def test_schedule_keeps_the_best_weights():
    s, state = Schedule(TrainConfig(epochs=9, lr=1.0, patience=2)), {"lr": 1.0, "vec": np.zeros(1)}
    for epoch, (score, stop) in enumerate([(3.0, False), (2.0, False), (2.5, False), (2.1, True)]):
        state["vec"] = np.full(1, float(epoch))
        assert s.step(score, state) is stop
    assert s.best_vec[0] == 1.0


@pytest.mark.parametrize("kind", ["autoencoder", "variational", "noisy_autoencoder"])
def test_row_losses_average_to_the_batch_loss(kind):
    model, x = N.build(kind, 5, seed=3, latent=4), np.random.default_rng(0).random((6, 5))

    class Fixed:
        def standard_normal(self, shape):
            return N.row_noise(np.arange(6), shape[1])

    batch, _ = N.loss_and_grads(model, x, None, Fixed(), train=False)
    assert np.isclose(N.row_losses(model, x, noise=N.row_noise(np.arange(6), 4)).mean(), batch)


def test_draws_belong_to_rows(spark):
    noise = N.row_noise(np.arange(20_000), 6, seed=5)
    assert abs(noise.mean()) < 0.01 and abs(noise.std() - 1) < 0.01
    assert np.array_equal(noise[7:9], N.row_noise(np.arange(7, 9), 6, seed=5))
    assert not np.allclose(noise[:3], N.row_noise(np.arange(3), 6, seed=6))
    data, model = rows(spark, 40), N.build("variational", 4, seed=1, latent=3)
    for score in (lambda d: encode_latent(d, model, ["id"], sample=True), lambda d: row_loss(d, model, ["id"])):
        one = sorted(map(tuple, score(data.coalesce(1)).collect()))
        assert one == sorted(map(tuple, score(data.repartition(5)).collect()))
