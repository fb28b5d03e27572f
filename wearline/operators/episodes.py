"""Per-device sequence labels: step numbering, persistent alarm episodes, episode
starts and the nearest start at or after each reading.

A device can hold a large share of all readings, so no window here is
partitioned by device alone. Steps are numbered with a range-partitioned
position (``key_positions``); the look-back windows then run per (device,
chunk of ``chunk_rows`` steps), each chunk carrying the last ``run`` rows of
the chunk before it as context; and the look-ahead (the next start) runs
descending within a chunk, with a small per-chunk table carrying the first
start of later chunks back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.operators.ranking import key_positions

DEFAULT_CHUNK_ROWS = 1 << 20


def step_index(df: DataFrame, key: str = "vehicle_id", time: str | None = "time",
               tie: str = "record_id") -> DataFrame:
    """Add time_step 1, 2, ... per ``key`` by ``time`` ascending (nulls last), then ``tie``."""
    order = ([F.col(time).asc_nulls_last()] if time else []) + [F.col(tie).asc_nulls_last()]
    return key_positions(df, key, order, "time_step")


def _chunk(step: F.Column, chunk_rows: int) -> F.Column:
    return F.floor((step - 1) / F.lit(chunk_rows)).cast("long")


def persistent_episodes(df: DataFrame, key: str = "vehicle_id", step: str = "time_step",
                        flag: str = "raw_event", run: int = 3,
                        chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add degradation_event (this row and the ``run`` - 1 before it all flagged) and
    degradation_event_start (an event whose previous row is not one).

    ``step`` must number each key's rows 1, 2, ... without gaps.
    """
    if chunk_rows < run:
        raise ValueError("chunk_rows must be at least run")
    overlap = run
    pos = (F.col(step) - 1) % F.lit(chunk_rows)
    chunk = _chunk(F.col(step), chunk_rows)
    copies = F.when(pos >= chunk_rows - overlap,
                    F.array(F.struct(chunk.alias("_chunk"), F.lit(False).alias("_ctx")),
                            F.struct((chunk + 1).alias("_chunk"), F.lit(True).alias("_ctx"))))\
        .otherwise(F.array(F.struct(chunk.alias("_chunk"), F.lit(False).alias("_ctx"))))
    x = df.withColumn("_copy", F.explode(copies)).select("*", "_copy._chunk", "_copy._ctx").drop("_copy")
    w = Window.partitionBy(key, "_chunk").orderBy(step)
    frame = w.rowsBetween(-(run - 1), 0)
    hits = F.sum(F.col(flag).cast("int")).over(frame)
    n = F.count(F.lit(1)).over(frame)
    x = x.withColumn("degradation_event", F.coalesce((n == run) & (hits == run), F.lit(False)))
    prev = F.lag("degradation_event", 1).over(w)
    x = x.withColumn("degradation_event_start",
                     F.col("degradation_event") & ~F.coalesce(prev, F.lit(False)))
    return x.filter(~F.col("_ctx")).drop("_ctx", "_chunk")


def next_episode(df: DataFrame, key: str = "vehicle_id", step: str = "time_step",
                 time: str = "time", start: str = "degradation_event_start",
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add next_event_step (smallest start step at or after the row), next_event_time
    (the time of the earliest such start that has a time) and length_of_study_time_step
    (the key's largest step). A start points to itself.
    """
    x = df.withColumn("_chunk", _chunk(F.col(step), chunk_rows))
    is_start = F.coalesce(F.col(start), F.lit(False))
    start_step = F.when(is_start, F.col(step))
    start_time = F.when(is_start, F.col(time))
    ahead = Window.partitionBy(key, "_chunk").orderBy(F.col(step).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    x = (x.withColumn("_in_step", F.min(start_step).over(ahead))
         .withColumn("_in_time", F.min(start_time).over(ahead)))
    per_chunk = x.groupBy(key, "_chunk").agg(
        F.min(start_step).alias("_c_step"), F.min(start_time).alias("_c_time"),
        F.max(step).alias("_c_max"))
    later = Window.partitionBy(key).orderBy(F.col("_chunk").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    carry = per_chunk.select(
        key, "_chunk", F.min("_c_step").over(later).alias("_after_step"),
        F.min("_c_time").over(later).alias("_after_time"),
        F.max("_c_max").over(whole).alias("length_of_study_time_step"))
    cond = [x[key].eqNullSafe(carry[key]), x["_chunk"] == carry["_chunk"]]
    out = x.join(carry, cond, "inner").select(
        x["*"], carry["_after_step"], carry["_after_time"], carry["length_of_study_time_step"])
    return (out.withColumn("next_event_step", F.coalesce("_in_step", "_after_step").cast("long"))
            .withColumn("next_event_time", F.least("_in_time", "_after_time"))
            .drop("_chunk", "_in_step", "_in_time", "_after_step", "_after_time"))
