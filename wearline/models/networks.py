"""The networks trained by the estimators: dense stacks with hand-written gradients.

Only what the models need is here: dense layers with ReLU or linear
activation, inverted dropout, a sampled latent, and the losses (squared error,
Huber, the variational divergence and the NT-Xent contrastive loss of Chen et
al., 2020). Parameters travel as one flat vector so that Spark tasks can average
them. A network computes in the precision of its parameters and input.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np

ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.999
ADAM_EPS = 1e-7


@dataclass
class Layer:
    w: np.ndarray
    b: np.ndarray
    relu: bool
    dropout: float = 0.0


def glorot(rng: np.random.Generator, n_in: int, n_out: int) -> np.ndarray:
    limit = np.sqrt(6.0 / (n_in + n_out))
    return rng.uniform(-limit, limit, size=(n_in, n_out))


def make_stack(rng, sizes, relu_last=False, dropout=None) -> list[Layer]:
    """Dense layers between consecutive ``sizes``; hidden layers ReLU, the last linear."""
    layers = []
    for i in range(len(sizes) - 1):
        last = i == len(sizes) - 2
        drop = (dropout or {}).get(i, 0.0)
        layers.append(Layer(glorot(rng, sizes[i], sizes[i + 1]), np.zeros(sizes[i + 1]),
                            relu=(relu_last or not last), dropout=drop))
    return layers


def stack_forward(layers, x, train=False, rng=None):
    cache = []
    h = x
    for L in layers:
        a = h @ L.w
        a += L.b
        if L.relu:
            np.maximum(a, 0.0, out=a)
        active, mask = a, None
        if train and L.dropout > 0:
            keep = 1.0 - L.dropout
            mask = (rng.random(a.shape, dtype=a.dtype) < keep).astype(a.dtype)
            mask /= keep
            a = a * mask
        cache.append((h, active, mask))
        h = a
    return h, cache


def stack_backward(layers, cache, dy, to_input=True):
    """Gradients of each layer, and that of the stack's input if ``to_input`` asks for it."""
    grads, own = [], None  # own: the gradient, once it is an array of this function that may be overwritten
    for i, (L, (h, active, mask)) in reversed(list(enumerate(zip(layers, cache)))):
        if mask is not None:
            dy = own = np.multiply(dy, mask, out=own)
        if L.relu:
            dy = own = np.multiply(dy, active > 0, out=own)
        grads.append((h.T @ dy, dy.sum(axis=0)))
        dy = own = dy @ L.w.T if i or to_input else None
    return list(reversed(grads)), dy


@dataclass
class Model:
    """A network: named dense stacks plus the options of its kind."""
    kind: str
    config: dict
    stacks: dict = field(default_factory=dict)

    def names(self) -> list[str]:
        return list(self.stacks)

    def flat(self) -> np.ndarray:
        """All parameters as one vector; layers then hold views into it."""
        parts = []
        for name in self.names():
            for L in self.stacks[name]:
                parts += [L.w.ravel(), L.b.ravel()]
        vec = np.concatenate(parts) if parts else np.zeros(0)
        self.bind(vec)
        return vec

    def bind(self, vec: np.ndarray) -> None:
        """Make every layer a view into ``vec`` (updates to ``vec`` reach the layers)."""
        pos = 0
        for name in self.names():
            for L in self.stacks[name]:
                n = L.w.size
                L.w = vec[pos:pos + n].reshape(L.w.shape)
                pos += n
                n = L.b.size
                L.b = vec[pos:pos + n]
                pos += n

    def set_flat(self, vec: np.ndarray) -> None:
        self.bind(np.array(vec, copy=True))

    def flat_grads(self, grads: dict) -> np.ndarray:
        parts = []
        for name in self.names():
            g = grads.get(name)
            for i, L in enumerate(self.stacks[name]):
                if g is None:
                    parts += [np.zeros(L.w.size, L.w.dtype), np.zeros(L.b.size, L.b.dtype)]
                else:
                    parts += [g[i][0].ravel(), g[i][1].ravel()]
        return np.concatenate(parts)

    def shapes(self) -> dict:
        return {n: [[list(L.w.shape), L.relu, L.dropout] for L in s] for n, s in self.stacks.items()}

    def to_json(self) -> str:
        return json.dumps({"kind": self.kind, "config": self.config, "shapes": self.shapes()})

    @staticmethod
    def from_json(text: str, vec: np.ndarray) -> Model:
        d = json.loads(text)
        m = Model(d["kind"], d["config"])
        for name, layers in d["shapes"].items():
            m.stacks[name] = [Layer(np.zeros(tuple(s)), np.zeros(s[1]), relu, drop) for s, relu, drop in layers]
        m.set_flat(vec)
        return m


def build(kind: str, n_in: int, seed: int = 0, latent: int = 50, hidden=(128, 64, 32),
          head_dropout: float = 0.0, **options) -> Model:
    """A freshly initialized network (Glorot-uniform weights, zero biases)."""
    rng = np.random.default_rng(seed)
    cfg = {"n_in": n_in, "latent": latent, **options}
    m = Model(kind, cfg)
    if kind == "mlp":
        drop = {0: head_dropout, 1: head_dropout} if head_dropout else None
        m.stacks["net"] = make_stack(rng, [n_in, *hidden, 1], dropout=drop)
    elif kind == "autoencoder":
        m.stacks["enc"] = make_stack(rng, [n_in, 256, 128, latent])
        m.stacks["dec"] = make_stack(rng, [latent, 128, 256, n_in])
    elif kind == "variational":
        drop = options.get("dropout", 0.2)
        m.stacks["enc"] = make_stack(rng, [n_in, 256, 128, 64], relu_last=True, dropout={0: drop, 1: drop})
        m.stacks["mu"] = make_stack(rng, [64, latent])
        m.stacks["logvar"] = make_stack(rng, [64, latent])
        m.stacks["dec"] = make_stack(rng, [latent, 64, 128, 256, n_in], dropout={0: drop, 1: drop})
        cfg.setdefault("clip", True)
        cfg.setdefault("kl_weight", 1.0)
    elif kind == "noisy_autoencoder":
        m.stacks["enc"] = make_stack(rng, [n_in, 256, 128], relu_last=True)
        m.stacks["mu"] = make_stack(rng, [128, latent])
        m.stacks["logvar"] = make_stack(rng, [128, latent])
        m.stacks["dec"] = make_stack(rng, [latent, 128, 256, n_in])
        cfg["clip"] = False
        cfg["kl_weight"] = 0.0
    elif kind == "contrastive":
        m.stacks["enc"] = make_stack(rng, [n_in, 256, 128, latent])
        m.stacks["proj"] = make_stack(rng, [latent, 128, 64])
        cfg.setdefault("temperature", 0.1)
        cfg.setdefault("noise", 0.05)
    else:
        raise ValueError(f"unknown network {kind!r}")
    return m


def encoder_stacks(m: Model) -> list[list[Layer]]:
    """The layers mapping input to latent (the mean for sampled latents)."""
    if m.kind in ("variational", "noisy_autoencoder"):
        return [m.stacks["enc"], m.stacks["mu"]]
    if m.kind == "finetuned":
        return [m.stacks["enc"]]
    return [m.stacks["enc"]]


def with_head(encoder: Model, seed: int, hidden=(128, 64, 32), head_dropout: float = 0.0) -> Model:
    """Encoder layers (copied) followed by a fresh regression head: the fine-tuned network."""
    rng = np.random.default_rng(seed)
    layers = [Layer(L.w.copy(), L.b.copy(), L.relu, 0.0) for s in encoder_stacks(encoder) for L in s]
    drop = {0: head_dropout, 1: head_dropout} if head_dropout else None
    m = Model("finetuned", {"n_in": encoder.config["n_in"], "latent": encoder.config["latent"],
                            "encoder_kind": encoder.kind})
    m.stacks["enc"] = layers
    m.stacks["head"] = make_stack(rng, [encoder.config["latent"], *hidden, 1], dropout=drop)
    return m


def take_weights(encoder: Model, tuned: Model) -> Model:
    """``encoder`` with the encoder weights of ``tuned``, the network that ``with_head`` made from it."""
    out = Model.from_json(encoder.to_json(), encoder.flat())
    for own, new in zip([L for s in encoder_stacks(out) for L in s], tuned.stacks["enc"]):
        own.w[:], own.b[:] = new.w, new.b
    return out


def _sample(mu, logvar, rng):
    eps = rng.standard_normal(mu.shape).astype(mu.dtype, copy=False)
    return mu + np.exp(0.5 * logvar) * eps, eps


def _clip01(x):
    return np.clip(x, 0.0, 1.0)


def encode(m: Model, x: np.ndarray, noise: np.ndarray | None = None) -> np.ndarray:
    """Latent vectors (dropout off). For sampled latents, ``noise`` (standard normal draws,
    one row each) gives a draw instead of the mean."""
    if m.kind in ("variational", "noisy_autoencoder"):
        if noise is not None:
            mu, lv, _ = _latent_law(m, x)
            return mu + np.exp(0.5 * lv) * noise
        h, _ = stack_forward(m.stacks["enc"], x)
        return stack_forward(m.stacks["mu"], h)[0]
    h, _ = stack_forward(m.stacks["enc"], x)
    return h


def _latent_law(m: Model, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean and log variance of the sampled latent, and the input as the network sees it."""
    xin = _clip01(x) if m.config.get("clip") else x
    h, _ = stack_forward(m.stacks["enc"], xin)
    return stack_forward(m.stacks["mu"], h)[0], stack_forward(m.stacks["logvar"], h)[0], xin


def predict(m: Model, x: np.ndarray) -> np.ndarray:
    """Regression output per row (dropout off)."""
    if m.kind == "mlp":
        return stack_forward(m.stacks["net"], x)[0][:, 0]
    if m.kind == "finetuned":
        h, _ = stack_forward(m.stacks["enc"], x)
        return stack_forward(m.stacks["head"], h)[0][:, 0]
    raise ValueError(f"{m.kind} does not predict RUL")


def regression_loss(pred, y, loss: str):
    e = pred - y
    if loss == "huber":
        a = np.abs(e)
        val = np.where(a <= 1.0, 0.5 * e * e, a - 0.5)
        grad = np.where(a <= 1.0, e, np.sign(e))
        return float(val.mean()), grad / len(y)
    return float((e * e).mean()), 2.0 * e / len(y)


def nt_xent(h: np.ndarray, temperature: float):
    """NT-Xent loss of 2N projections (rows i and i + N are twins) and its gradient."""
    n2 = h.shape[0]
    half = n2 // 2
    norm = np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12)
    z = h / norm
    p = z @ z.T.copy()  # a product of two arrays is faster than one of an array with itself
    p /= temperature
    np.fill_diagonal(p, -np.inf)
    p -= p.max(axis=1, keepdims=True)
    twin = np.concatenate([np.arange(half, n2), np.arange(0, half)])
    of_twin = p[np.arange(n2), twin]
    np.exp(p, out=p)
    total = p.sum(axis=1, keepdims=True)
    loss = float((np.log(total[:, 0]) - of_twin).mean())
    p /= total
    dz = (p @ z + p.T @ z - 2.0 * z[twin]) / (n2 * temperature)
    dh = (dz - z * (z * dz).sum(axis=1, keepdims=True)) / norm
    return loss, dh


def loss_and_grads(m: Model, x: np.ndarray, y: np.ndarray | None, rng, loss: str = "mse",
                   train: bool = True, frozen: tuple = ()):
    """Mean loss of a batch and the gradient of every parameter (flat)."""
    grads: dict = {}
    if m.kind in ("mlp", "finetuned"):
        if m.kind == "mlp":
            out, cache = stack_forward(m.stacks["net"], x, train, rng)
            val, dy = regression_loss(out[:, 0], y, loss)
            grads["net"], _ = stack_backward(m.stacks["net"], cache, dy[:, None], to_input=False)
        else:
            h, c1 = stack_forward(m.stacks["enc"], x, train, rng)
            out, c2 = stack_forward(m.stacks["head"], h, train, rng)
            val, dy = regression_loss(out[:, 0], y, loss)
            grads["head"], dh = stack_backward(m.stacks["head"], c2, dy[:, None])
            if "enc" not in frozen:
                grads["enc"], _ = stack_backward(m.stacks["enc"], c1, dh, to_input=False)
        return val, m.flat_grads(grads)
    if m.kind == "autoencoder":
        h, c1 = stack_forward(m.stacks["enc"], x, train, rng)
        out, c2 = stack_forward(m.stacks["dec"], h, train, rng)
        diff = out - x
        val = float((diff * diff).mean())
        grads["dec"], dh = stack_backward(m.stacks["dec"], c2, 2.0 * diff / diff.size)
        grads["enc"], _ = stack_backward(m.stacks["enc"], c1, dh, to_input=False)
        return val, m.flat_grads(grads)
    if m.kind in ("variational", "noisy_autoencoder"):
        xin = _clip01(x) if m.config.get("clip") else x
        h, c1 = stack_forward(m.stacks["enc"], xin, train, rng)
        mu, c_mu = stack_forward(m.stacks["mu"], h)
        lv, c_lv = stack_forward(m.stacks["logvar"], h)
        z, eps = _sample(mu, lv, rng)
        out, c2 = stack_forward(m.stacks["dec"], z, train, rng)
        diff = out - xin
        rec = float((diff * diff).mean())
        kw = float(m.config.get("kl_weight", 0.0))
        std = np.exp(0.5 * lv)
        kl = float((-0.5 * (1 + lv - mu * mu - std * std).sum(axis=1)).mean()) if kw else 0.0
        grads["dec"], dz = stack_backward(m.stacks["dec"], c2, 2.0 * diff / diff.size)
        n = x.shape[0]
        dmu = dz + kw * mu / n
        dlv = dz * 0.5 * std * eps + kw * 0.5 * (std * std - 1.0) / n
        grads["mu"], dh1 = stack_backward(m.stacks["mu"], c_mu, dmu)
        grads["logvar"], dh2 = stack_backward(m.stacks["logvar"], c_lv, dlv)
        grads["enc"], _ = stack_backward(m.stacks["enc"], c1, dh1 + dh2, to_input=False)
        return rec + kw * kl, m.flat_grads(grads)
    if m.kind == "contrastive":
        noise = float(m.config.get("noise", 0.05))
        views = np.concatenate([x + rng.normal(0.0, noise, x.shape).astype(x.dtype, copy=False) for _ in range(2)])
        h, c1 = stack_forward(m.stacks["enc"], views, train, rng)
        p, c2 = stack_forward(m.stacks["proj"], h, train, rng)
        val, dp = nt_xent(p, float(m.config.get("temperature", 0.1)))
        grads["proj"], dh = stack_backward(m.stacks["proj"], c2, dp)
        grads["enc"], _ = stack_backward(m.stacks["enc"], c1, dh, to_input=False)
        return val, m.flat_grads(grads)
    raise ValueError(m.kind)


def row_losses(m: Model, x: np.ndarray, y: np.ndarray | None = None, noise: np.ndarray | None = None,
               loss: str = "mse") -> np.ndarray:
    """Loss of each row with dropout off, by a forward pass only.

    Regression error for networks that predict RUL; otherwise the reconstruction
    error averaged over elements, plus the divergence of a variational latent.
    ``noise`` draws the latent; without it the mean is decoded.
    """
    if m.kind in ("mlp", "finetuned"):
        error = np.abs(predict(m, x) - y)
        return np.where(error <= 1.0, 0.5 * error ** 2, error - 0.5) if loss == "huber" else error ** 2
    if m.kind == "autoencoder":
        return ((stack_forward(m.stacks["dec"], encode(m, x))[0] - x) ** 2).mean(axis=1)
    if m.kind not in ("variational", "noisy_autoencoder"):
        raise ValueError(f"{m.kind} has no loss per row")
    mu, lv, xin = _latent_law(m, x)
    z = mu if noise is None else mu + np.exp(0.5 * lv) * noise
    value = ((stack_forward(m.stacks["dec"], z)[0] - xin) ** 2).mean(axis=1)
    weight = float(m.config.get("kl_weight", 0.0))
    return value + weight * -0.5 * (1 + lv - mu ** 2 - np.exp(lv)).sum(axis=1) if weight else value


def row_noise(seeds: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Standard normal draws fixed by each row's own seed, whatever batch the row is in."""
    x = seeds.astype(np.uint64)[:, None] + np.uint64(0x9E3779B97F4A7C15) * np.arange(
        seed * 2 * width + 1, (seed + 1) * 2 * width + 1, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    u = (((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53
    return np.sqrt(-2.0 * np.log(u[:, :width])) * np.cos(2.0 * np.pi * u[:, width:])


def adam(vec, grad, m1, m2, t, lr, mask=None, inplace=False):
    """One Adam step; returns (params, first moment, second moment).

    With ``inplace`` the three arrays are updated in place (layers bound to
    ``vec`` see the new weights without a copy).
    """
    if mask is not None:
        grad = grad * mask
    if not inplace:
        vec, m1, m2 = vec.copy(), m1.copy(), m2.copy()
    m1 *= ADAM_BETA1
    step = (1 - ADAM_BETA1) * grad
    m1 += step
    m2 *= ADAM_BETA2
    np.multiply(grad, grad, out=step)
    step *= 1 - ADAM_BETA2
    m2 += step
    lr_t = lr * math.sqrt(1 - ADAM_BETA2 ** t) / (1 - ADAM_BETA1 ** t)
    np.sqrt(m2, out=step)
    step += ADAM_EPS
    np.divide(m1, step, out=step)
    step *= lr_t
    if mask is not None:
        step *= mask
    vec -= step
    return vec, m1, m2


def trainable_mask(m: Model, frozen: tuple) -> np.ndarray | None:
    if not frozen:
        return None
    parts = []
    for name in m.names():
        for L in m.stacks[name]:
            v = 0.0 if name in frozen else 1.0
            parts += [np.full(L.w.size, v, L.w.dtype), np.full(L.b.size, v, L.b.dtype)]
    return np.concatenate(parts)
