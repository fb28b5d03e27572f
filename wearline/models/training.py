"""Data-parallel training on Spark: local updates with periodic weight averaging.

Training rows are hashed into shards and checkpointed once, as blocks of raw numbers that
a task takes over without converting them row by row: one shard for every ``rows_per_shard`` rows, but no more than the cluster has cores, for further ones
would only wait and add a set of weights to each exchange. One shard is trained as a
whole. Several are cut into ``rounds`` slices, one Spark job each: so often per
epoch the shards agree on common weights, and the step from one agreement to the
next carries momentum, which makes up for what averaging takes from each shard's
own progress (Chen and Huo, 2016).

In each job the weights and Adam moments are broadcast, each ``mapInArrow``
task streams its slice through NumPy in mini-batches (reshuffled per epoch
inside each block, seeded by seed, epoch and shard so a retried task
repeats itself; in single precision), and emits its updated state weighted by its row count in
fixed-size chunks. The chunks are summed per chunk index by a Spark aggregate
(a distributed reduce), so the driver only receives one averaged vector and a
few scalars; training rows never leave the executors (Zinkevich et al., 2010;
McMahan et al., 2017).

After each epoch a second job scores the validation rows with the new weights,
streamed in batches, so the loss, the early stop and the learning rate follow
the same schedule for one shard and for many. The best weights are restored.

With a folder for its state a training can be interrupted: everything that the next
epoch depends on is appended there after each epoch, and a later call goes on from it.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.models import networks as N
from wearline.session import checkpoint_root, ship_package
from wearline.sources.files import list_files

FAN_IN = 32
# A task sorts at most about this many rows at a time, so that large shards are not sorted on disk.
SORT_ROWS = 1_000_000
# Steps are computed in this precision, averages of weights in doubles.
PRECISION = np.float32
OUT_SCHEMA = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("n_rows", T.LongType()), T.StructField("loss_sum", T.DoubleType()),
    T.StructField("state", T.BinaryType()),
])


@dataclass
class TrainConfig:
    epochs: int
    lr: float
    patience: int | None = 3
    monitor: str = "val"            # val or train
    batch: int = 256
    loss: str = "mse"
    seed: int = 42
    halve_after: int | None = None  # halve the rate after this many epochs without improvement
    plateau_delta: float = 1e-4
    rows_per_shard: int = 50000
    max_shards: int | None = None   # by default as many as the cluster has cores
    frozen: tuple = ()
    shuffle_buffer: int = 10000
    min_batch: int = 1              # a smaller last batch joins the one before
    rounds: int = 8                 # agreements per epoch of several shards
    momentum: float = 0.7           # share of the last common step that the next one carries on


BLOCK_SCHEMA = T.StructType([
    T.StructField("slice", T.IntegerType()), T.StructField("x", T.BinaryType()),
    T.StructField("y", T.BinaryType()), T.StructField("seeds", T.BinaryType()),
])


def _block(slice_no: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The rows of ``parts`` as one block."""
    rows = pa.Table.from_batches(parts).combine_chunks()

    def raw(values: pa.ChunkedArray, kind: type) -> pa.Array:
        return pa.array([values.to_numpy().astype(kind, copy=False).tobytes()], pa.binary())

    return pa.RecordBatch.from_pydict({
        "slice": pa.array([slice_no], pa.int32()), "x": raw(pc.list_flatten(rows["features"]), PRECISION),
        "y": raw(rows["_y"], PRECISION), "seeds": raw(rows["_h"], np.int64)})


def _pack_fn(size: int):
    """Turns rows sorted by slice into blocks of at most ``size`` rows of one slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, current = [], 0, None
        for b in batches:
            slices = b.column("_slice").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(slices)]
            for low, high in zip(edges, edges[1:]):
                while low < high:
                    if parts and (slices[low] != current or held == size):
                        yield _block(current, parts)
                        parts, held = [], 0
                    current, n = int(slices[low]), min(high - low, size - held)
                    parts.append(b.slice(low, n))
                    held, low = held + n, low + n
        if parts:
            yield _block(current, parts)
    return run


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, targets and seeds of each block."""
    for b in batches:
        for x, y, seeds in zip(b.column("x"), b.column("y"), b.column("seeds")):
            yield (np.frombuffer(x.as_buffer(), PRECISION).reshape(-1, width), np.frombuffer(y.as_buffer(), PRECISION),
                   np.frombuffer(seeds.as_buffer(), np.int64))


def prepare_slices(df: DataFrame, id_cols: Sequence[str], target: str | None, n_shards: int, rounds: int = 1,
                   size: int = 10000, sorts: int = 1) -> list[DataFrame]:
    """``df`` hashed by identity into shards and checkpointed as blocks, in ``rounds`` slices of other rows each.

    The rows are read, shuffled and stored once for all slices. Each shard is sorted in ``sorts`` parts.
    """
    checkpoint_root(df.sparkSession)
    ids = [F.col(c) for c in id_cols]
    rows = df.select(
        F.col("features").cast("array<float>").alias("features"), F.xxhash64(*ids).alias("_h"),
        F.pmod(F.xxhash64(F.lit("slice"), *ids), F.lit(rounds)).cast("int").alias("_slice"),
        (F.coalesce(F.col(target), F.lit(float("nan"))) if target else F.lit(0.0)).cast("float").alias("_y"))
    blocks = rows.repartition(n_shards * sorts, "_h").sortWithinPartitions("_slice", "_h").mapInArrow(
        _pack_fn(size), BLOCK_SCHEMA).coalesce(n_shards).checkpoint()
    return [blocks.where(F.col("slice") == r) if rounds > 1 else blocks for r in range(rounds)]


def shard_count(spark: SparkSession, n_rows: int, cfg: TrainConfig) -> int:
    """How many shards ``n_rows`` rows are trained in."""
    most = cfg.max_shards or spark.sparkContext.defaultParallelism
    return max(1, min(math.ceil(n_rows / cfg.rows_per_shard), most))


def batch_edges(n: int, batch: int, least: int = 1) -> list[int]:
    """Bounds of consecutive batches over ``n`` rows; a last one under ``least`` rows joins the one before."""
    edges = [*range(0, n, batch), n]
    if len(edges) > 2 and edges[-1] - edges[-2] < least:
        del edges[-2]
    return edges


def _train_fn(model_json: str, width: int, cfg: TrainConfig, state_bc, epoch: tuple[int, int], has_target: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() if TaskContext.get() else 0
        state = pickle.loads(state_bc.value)
        model = N.Model.from_json(model_json, state["vec"].astype(PRECISION))
        m1, m2, t = state["m1"].astype(PRECISION), state["m2"].astype(PRECISION), state["t"]
        mask = N.trainable_mask(model, cfg.frozen)
        rng = np.random.default_rng([cfg.seed, *epoch, shard])
        vec, n_rows, loss_sum = model.flat(), 0, 0.0
        for x, y, _ in _blocks(batches, width):
            order = rng.permutation(len(x))
            edges = batch_edges(len(order), cfg.batch, cfg.min_batch)
            for low, high in zip(edges, edges[1:]):
                idx = order[low:high]
                val, g = N.loss_and_grads(model, x[idx], y[idx] if has_target else None, rng,
                                          cfg.loss, train=True, frozen=cfg.frozen)
                t += 1
                N.adam(vec, g, m1, m2, t, state["lr"], mask, inplace=True)
                loss_sum += val * len(idx)
                n_rows += len(idx)
        total = np.concatenate([vec, m1, m2, [t]], dtype=np.float64) * float(n_rows)
        yield _state_batch(shard, n_rows, loss_sum, total)
    return run


def _validate_fn(model_json: str, width: int, cfg: TrainConfig, state_bc, has_target: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = N.Model.from_json(model_json, pickle.loads(state_bc.value)["vec"].astype(PRECISION))
        n_rows, loss_sum = 0, 0.0
        for x, y, seeds in _blocks(batches, width):
            for s in range(0, len(x), 1024):
                noise = N.row_noise(seeds[s:s + 1024], int(model.config.get("latent", 1)), cfg.seed).astype(PRECISION)
                loss_sum += float(N.row_losses(model, x[s:s + 1024], y[s:s + 1024] if has_target else None,
                                               noise, cfg.loss).sum(dtype=np.float64))
            n_rows += len(x)
        yield _state_batch(0, n_rows, loss_sum, np.zeros(0))
    return run


def _state_batch(shard: int, n_rows: int, loss_sum: float, total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "shard": pa.array([shard], pa.int32()), "n_rows": pa.array([n_rows], pa.int64()),
        "loss_sum": pa.array([loss_sum], pa.float64()),
        "state": pa.array([total.astype(np.float64).tobytes()], pa.binary()),
    })


def _sum_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the weighted states of one group of shards (one level of the tree reduce)."""
    acc, n_rows, loss_sum, shard = None, 0, 0.0, 0
    for b in batches:
        for row in b.to_pylist():
            v = np.frombuffer(row["state"], dtype=np.float64)
            acc = v.copy() if acc is None else acc + v
            n_rows += row["n_rows"]
            loss_sum += row["loss_sum"]
            shard = row["shard"] // FAN_IN
    if acc is not None:
        yield _state_batch(shard, n_rows, loss_sum, acc)


def reduce_states(out: DataFrame, n_shards: int) -> list:
    """Sum the per-shard states: directly when there are few shards, otherwise by a tree of
    ``mapInArrow`` sums with fan-in FAN_IN, so the driver receives at most FAN_IN rows."""
    level, n = out, n_shards
    while n > FAN_IN:
        n = math.ceil(n / FAN_IN)
        level = (level.withColumn("_g", (F.col("shard") / FAN_IN).cast("int"))
                 .repartition(n, "_g").drop("_g").mapInArrow(_sum_states, OUT_SCHEMA))
    return level.toArrow().to_pylist()


def _train_slice(rows: DataFrame, model: N.Model, width: int, cfg: TrainConfig, state: dict, at: tuple[int, int],
                 has_target: bool, n_shards: int) -> tuple[dict, float, int]:
    """One pass over a slice of the shards: the averaged state (frozen weights as they were), summed loss and rows."""
    sent = rows.sparkSession.sparkContext.broadcast(pickle.dumps(
        {k: v.astype(PRECISION) if isinstance(v, np.ndarray) else v for k, v in state.items() if k != "step"}))
    parts = reduce_states(rows.mapInArrow(_train_fn(model.to_json(), width, cfg, sent, at, has_target), OUT_SCHEMA),
                          n_shards)
    sent.unpersist()
    n = sum(r["n_rows"] for r in parts)
    if not n:
        return state, 0.0, 0
    total = sum(np.frombuffer(r["state"], dtype=np.float64) for r in parts) / n
    p, mask = len(state["vec"]), N.trainable_mask(model, cfg.frozen)
    step = total[:p] - state["vec"]
    if mask is not None:
        step = np.where(mask > 0, step, 0.0)
    if n_shards > 1:
        step = step + cfg.momentum * state["step"]
    new = {"vec": state["vec"] + step, "step": step, "m1": total[p:2 * p], "m2": total[2 * p:3 * p],
           "t": int(round(total[3 * p])), "lr": state["lr"]}
    return new, sum(r["loss_sum"] for r in parts), n


def _train_epoch(slices: list[DataFrame], model: N.Model, width: int, cfg: TrainConfig, state: dict, epoch: int,
                 has_target: bool, n_shards: int) -> tuple[dict, float]:
    """One pass over all slices: the new state and the mean loss."""
    loss, n = 0.0, 0
    for r, rows in enumerate(slices):
        state, slice_loss, n_rows = _train_slice(rows, model, width, cfg, state, (epoch, r), has_target, n_shards)
        loss, n = loss + slice_loss, n + n_rows
    return state, loss / n


def _validation_loss(rows: DataFrame, model: N.Model, width: int, cfg: TrainConfig, state: dict,
                     has_target: bool) -> float:
    sent = rows.sparkSession.sparkContext.broadcast(pickle.dumps({"vec": state["vec"]}))
    scored = rows.mapInArrow(_validate_fn(model.to_json(), width, cfg, sent, has_target), OUT_SCHEMA)
    r = scored.agg(F.sum("loss_sum").alias("loss_sum"), F.sum("n_rows").alias("n_rows")).first()
    sent.unpersist()
    return r["loss_sum"] / r["n_rows"] if r["n_rows"] else math.nan


class Schedule:
    """Keeps the best weights, halves the rate on a plateau and says when to stop."""

    def __init__(self, cfg: TrainConfig):
        self.cfg, self.best, self.best_vec, self.wait = cfg, math.inf, None, 0
        self.plateau_best, self.plateau_wait = math.inf, 0

    def step(self, score: float, state: dict) -> bool:
        """Takes the score of one epoch; may lower ``state["lr"]``. True ends the training."""
        cfg = self.cfg
        if score < self.best:
            self.best, self.best_vec, self.wait = score, state["vec"].copy(), 0
        else:
            self.wait += 1
        if cfg.halve_after:
            if score < self.plateau_best - cfg.plateau_delta:
                self.plateau_best, self.plateau_wait = score, 0
            else:
                self.plateau_wait += 1
                if self.plateau_wait >= cfg.halve_after:
                    state["lr"], self.plateau_wait = state["lr"] * 0.5, 0
        return cfg.patience is not None and self.wait >= cfg.patience


def save_state(spark: SparkSession, path: str, epoch: int, done: bool, state: dict, schedule: Schedule,
               history: list[dict]) -> None:
    """Appends all that the next epoch depends on to the table at ``path``."""
    kept = {"state": state, "schedule": {k: v for k, v in vars(schedule).items() if k != "cfg"}, "history": history}
    arrays = {f"{part}.{k}": v for part in ("state", "schedule") for k, v in kept[part].items() if isinstance(v, np.ndarray)}
    rest = {part: {k: v for k, v in kept[part].items() if not isinstance(v, np.ndarray)} for part in ("state", "schedule")}
    row = (epoch, done, json.dumps(rest | {"history": history}), {k: bytearray(v.astype("<f8").tobytes()) for k, v in arrays.items()})
    spark.createDataFrame([row], "epoch int, done boolean, numbers string, arrays map<string,binary>").coalesce(
        1).write.mode("append").parquet(path)


def load_state(spark: SparkSession, path: str, cfg: TrainConfig) -> tuple[int, bool, dict, Schedule, list[dict]] | None:
    """What ``save_state`` wrote last: epoch, whether the training has ended, state, schedule and history."""
    if not list_files(spark, path, "*.parquet"):
        return None
    row = spark.read.parquet(path).orderBy(F.col("epoch").desc()).first()
    kept, schedule = json.loads(row["numbers"]), Schedule(cfg)
    for name, data in row["arrays"].items():
        part, key = name.split(".")
        kept[part][key] = np.frombuffer(bytes(data), "<f8").copy()
    vars(schedule).update(kept["schedule"])
    return row["epoch"], row["done"], kept["state"], schedule, kept["history"]


def train(model: N.Model, train_df: DataFrame, val_df: DataFrame | None, cfg: TrainConfig,
          id_cols: Sequence[str], target: str | None = None, state_path: str | None = None,
          stop_after: int | None = None) -> tuple[N.Model, list[dict]]:
    """Fit on ``train_df`` rows, validating on ``val_df`` rows (both with ``features``).

    Returns the model with its best weights (the last ones if it has no patience
    and watches the training loss) and one history entry per epoch, with its rate.

    With ``state_path`` the training goes on from the last epoch saved there, if any, and
    saves each of its own; one that had ended trains no further. The rows, settings and
    network must be those it began with. ``stop_after`` interrupts it after that epoch.
    """
    spark = train_df.sparkSession
    width, has_target = int(model.config["n_in"]), target is not None
    vec = model.flat()
    state = {"vec": vec, "step": np.zeros_like(vec), "m1": np.zeros_like(vec), "m2": np.zeros_like(vec), "t": 0, "lr": cfg.lr}
    last_epoch, done, schedule, history = 0, False, Schedule(cfg), []
    if state_path and (saved := load_state(spark, state_path, cfg)):
        last_epoch, done, state, schedule, history = saved
    watches_train = val_df is None or cfg.monitor == "train"
    if not done:
        n_train = train_df.count()
        if n_train < 1:
            raise ValueError("no training rows")
        ship_package(spark)
        n_shards = shard_count(spark, n_train, cfg)

        def stored(rows: DataFrame, n: int, shards: int, rounds: int) -> list[DataFrame]:
            return prepare_slices(rows, id_cols, target, shards, rounds, cfg.shuffle_buffer,
                                  max(1, math.ceil(n / shards / SORT_ROWS)))

        slices = stored(train_df, n_train, n_shards, cfg.rounds if n_shards > 1 else 1)
        held = None
        if val_df is not None:
            n_held = val_df.count()
            held, = stored(val_df, n_held, shard_count(spark, n_held, cfg), 1)
    while not done and last_epoch < min(cfg.epochs, stop_after or cfg.epochs):
        last_epoch, lr = last_epoch + 1, state["lr"]
        state, train_loss = _train_epoch(slices, model, width, cfg, state, last_epoch, has_target, n_shards)
        val_loss = math.nan if held is None else _validation_loss(held, model, width, cfg, state, has_target)
        history.append({"epoch": last_epoch, "train_loss": train_loss, "val_loss": val_loss, "lr": lr})
        done = schedule.step(train_loss if watches_train else val_loss, state) or last_epoch == cfg.epochs
        if state_path:
            save_state(spark, state_path, last_epoch, done, state, schedule, history)
    last = schedule.best_vec is None or cfg.patience is None and watches_train
    model.set_flat(state["vec"] if last else schedule.best_vec)
    return model, history
