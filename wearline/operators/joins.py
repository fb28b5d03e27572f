"""Left equi-joins of fleet readouts with the per-vehicle dimension tables.

Both dimensions are keyed by vehicle. Spark picks a broadcast hash join when a
dimension's measured size is under the broadcast threshold and a sort-merge
join otherwise. Adaptive execution splits a skewed vehicle (one may hold a
tenth of all readouts) only in a join that reads both sides from a shuffle, so
a job that needs both dimensions joins them first and the readouts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spec_columns(specs: DataFrame) -> list[str]:
    return [c for c in specs.columns if c.startswith("Spec_")]


def rank_specifications(specs: DataFrame) -> DataFrame:
    """Number each vehicle's specification rows 1, 2, ... by Spec_* ascending, nulls first.

    Duplicate specification keys multiply readouts; this number keeps the
    joined rows apart. It is computed on the small dimension, not on readouts.
    """
    cols = spec_columns(specs)
    w = Window.partitionBy("vehicle_id").orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return specs.withColumn("spec_rank", F.row_number().over(w).cast("int"))


def attach_specifications(readouts: DataFrame, specs: DataFrame) -> DataFrame:
    """Every readout paired with every specification row of its vehicle.

    A readout with none appears once, with null Spec_* and spec_rank 1.
    Output: readout_id, spec_rank, the readout columns, then Spec_*.
    """
    ranked = rank_specifications(specs)
    cols = spec_columns(specs)
    joined = readouts.join(ranked, on="vehicle_id", how="left")
    rest = [c for c in readouts.columns if c not in ("readout_id", "vehicle_id")]
    return joined.select(
        "readout_id", F.coalesce(F.col("spec_rank"), F.lit(1)).cast("int").alias("spec_rank"),
        "vehicle_id", *rest, *cols)


def attach_outcomes(df: DataFrame, tte: DataFrame) -> DataFrame:
    """Add length_of_study_time_step and in_study_repair from the outcome table (null if none)."""
    outcomes = tte.select("vehicle_id", "length_of_study_time_step",
                          F.col("in_study_repair").cast("int").alias("in_study_repair"))
    return df.join(outcomes, on="vehicle_id", how="left").select(
        *df.columns, "length_of_study_time_step", "in_study_repair")


def attach_dimensions(readouts: DataFrame, specs: DataFrame, tte: DataFrame) -> DataFrame:
    """``attach_specifications`` and ``attach_outcomes`` in one join with the readouts."""
    outcomes = tte.select("vehicle_id", "length_of_study_time_step",
                          F.col("in_study_repair").cast("int").alias("in_study_repair"))
    vehicles = rank_specifications(specs).join(outcomes, "vehicle_id", "full_outer")
    rest = [c for c in readouts.columns if c not in ("readout_id", "vehicle_id")]
    return readouts.join(vehicles, "vehicle_id", "left").select(
        "readout_id", F.coalesce(F.col("spec_rank"), F.lit(1)).cast("int").alias("spec_rank"),
        "vehicle_id", *rest, *spec_columns(specs), "length_of_study_time_step", "in_study_repair")
