"""Remaining-useful-life labels.

``RUL >= 0`` is a label, ``RUL == -1`` marks a row as unlabeled (it feeds
unsupervised pretraining), and anything else (null, other negatives) is
neither. The fleet labeler does not clamp, so readouts after a repair get
negative values and one exactly one unit after it collides with the -1
sentinel; that is kept and reported.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.functions.expressions import is_labeled, label_state
from wearline.operators.joins import attach_dimensions, spec_columns
from wearline.operators.ranking import range_rank


def censored_rul(df: DataFrame) -> DataFrame:
    """Add RUL = length - time_step for repaired vehicles, -1 otherwise, plus label_state.

    -1 covers censored vehicles, a null repair flag and vehicles with no
    outcome row; a repaired vehicle with a null length gets a null RUL.
    """
    repaired = F.col("in_study_repair") == 1
    rul = F.when(repaired, F.col("length_of_study_time_step") - F.col("time_step")) \
        .otherwise(F.lit(-1.0)).cast("double")
    return df.withColumn("RUL", rul).withColumn("label_state", label_state(F.col("RUL")))


def fleet_labeled(readouts: DataFrame, specs: DataFrame, tte: DataFrame) -> DataFrame:
    """The fleet labeled table: readouts x specifications x outcomes with censored RUL.

    Columns: readout_id, spec_rank, vehicle_id, time_step,
    length_of_study_time_step, in_study_repair, RUL, label_state, Spec_*, then
    the sensor columns in readout order.
    """
    labeled = censored_rul(attach_dimensions(readouts, specs, tte))
    sensors = sensor_columns(readouts)
    return labeled.select(
        "readout_id", "spec_rank", "vehicle_id", "time_step", "length_of_study_time_step",
        "in_study_repair", "RUL", "label_state", *spec_columns(specs), *sensors)


def sensor_columns(readouts: DataFrame) -> list[str]:
    """Readout columns other than the identifiers and the time step."""
    return [c for c in readouts.columns if c not in ("readout_id", "vehicle_id", "time_step")]


def run_to_failure_rul(df: DataFrame) -> DataFrame:
    """Add length_of_study_time_step (the asset's largest cycle) and RUL = length - cycle.

    The per-asset maximum is a grouped aggregate joined back, so a large
    asset is split by adaptive execution instead of filling one window task.
    """
    lengths = df.groupBy("vehicle_id").agg(
        F.max("time_step").alias("length_of_study_time_step"))
    out = df.join(lengths, "vehicle_id", "left")
    return out.select(*df.columns, "length_of_study_time_step").withColumn(
        "RUL", (F.col("length_of_study_time_step") - F.col("time_step")).cast("double"))


def mask_early_life(df: DataFrame, ratio: float = 0.5) -> DataFrame:
    """RUL becomes -1 where time_step <= floor(length x ratio); adds ``cutoff``."""
    cutoff = F.floor(F.col("length_of_study_time_step") * F.lit(float(ratio))).cast("long")
    return (df.withColumn("cutoff", cutoff)
            .withColumn("RUL", F.when(F.col("time_step") <= F.col("cutoff"), F.lit(-1.0))
                        .otherwise(F.col("RUL")).cast("double")))


def finalize_episode_rul(rul: F.Column, in_episode: F.Column) -> F.Column:
    """Rows inside an episode get 0; null, infinite or negative values get -1."""
    v = F.when(in_episode, F.lit(0.0)).otherwise(rul)
    bad = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))) | (v < 0)
    return F.when(bad, F.lit(-1.0)).otherwise(v).cast("double")


def top_up_need(n: int, u: int, target: float) -> int:
    """Rows to mask so that the unlabeled share reaches ``target`` (computed in doubles)."""
    if n == 0:
        return 0
    share = u / n
    if share < target:
        return int(math.ceil((target - share) * n))
    return 0


def top_up_unlabeled(df: DataFrame, target: float = 0.35,
                     ties: tuple[str, ...] = ("vehicle_id", "time_step")) -> DataFrame:
    """Mask the labeled rows with the largest RUL until the unlabeled share reaches ``target``.

    Adds ``masked``. Ties are broken by ``ties`` ascending. The rank is exact
    and distributed (range partitioned on the whole sort key).
    """
    counts = df.agg(F.count(F.lit(1)).alias("n"),
                    F.count_if(F.col("RUL") == -1).alias("u")).first()
    need = top_up_need(int(counts["n"]), int(counts["u"] or 0), target)
    if need == 0:
        return df.withColumn("masked", F.lit(False))
    lab = is_labeled(F.col("RUL"))
    labeled = df.filter(lab)
    other = df.filter(~lab).withColumn("masked", F.lit(False))
    ranked = range_rank(labeled, [F.col("RUL").desc(), *[F.col(t).asc() for t in ties]], "_top")
    masked = (ranked.withColumn("masked", F.col("_top") <= need)
              .withColumn("RUL", F.when(F.col("masked"), F.lit(-1.0)).otherwise(F.col("RUL")))
              .drop("_top"))
    return masked.unionByName(other)
