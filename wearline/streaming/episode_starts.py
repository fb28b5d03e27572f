"""Continuous detection of degradation episode starts from an arriving alarm log.

A reading is part of an episode when it and the two readings before it on the
same device (by event time, then record id) all carry an active alarm; a start
is an episode reading whose predecessor is not one. So a reading starts an
episode exactly when it and the two before it are active and the third before it
is not. Readings may arrive late, up to a lateness bound (72 hours by default),
and a late reading can create, retract or move a start.

Plan: the alarm score is computed per row with built-in expressions, rows without
an event time are left out, and the event-time watermark bounds the lateness.
State is kept per device and stretch of time (six hours by default), so a device
with very many readings is spread over several tasks, and a stretch is forgotten
once the watermark has passed it. Whenever a stretch changes, the stream appends
a new version of it: the starts that its own readings prove, and the readings at
its two edges. ``read_episode_starts`` takes the newest version of each stretch
and decides the first readings of a stretch by the last ones before it, which
needs a few rows per stretch however many readings it had. Re-delivered readings
are equal and count once.

The Parquet file sink with its checkpoint makes the versions exactly-once across
restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wearline.operators import alarm as A
from wearline.operators.episodes import persistent_episodes, step_index
from wearline.session import ship_package

RUN = 3
STRETCH_HOURS = 6
HOUR_US = 3_600_000_000
STATE = "version int, times array<long>, ids array<long>, active array<boolean>"
# Per stretch: the readings that matter. ``place`` is first, last (edges) or inner.
VERSIONS = ("vehicle_id string, stretch_us long, version int, times array<long>, ids array<long>, "
            "active array<boolean>, starts array<boolean>, places array<string>")


def scored_readings(raw: DataFrame) -> DataFrame:
    """Device, event time (and as microseconds), record id, arrival time and raw_event per
    reading with an event time."""
    chosen = A.select_alarm_columns(raw.columns)
    keyed = A.normalize_keys(raw)
    scored = A.alarm_score(A.coerce_alarm_values(keyed, chosen), chosen)
    arrival = A.find_column(raw.columns, ("received_at",))
    received = F.unix_micros(A.utc_time(raw, arrival)) if arrival else F.lit(None).cast("long")
    return (scored.filter(F.col("time").isNotNull())
            .select("vehicle_id", "time", F.unix_micros("time").alias("time_us"), "record_id",
                    received.alias("received_us"), "raw_event"))


def proven_starts(active: np.ndarray) -> np.ndarray:
    """Whether each of an ordered run of readings starts an episode, as far as the run itself tells."""
    starts = np.zeros(len(active), dtype=bool)
    starts[RUN:] = ~active[:-RUN]
    for back in range(RUN):
        starts[RUN:] &= active[RUN - back:len(active) - back]
    return starts


def _update_stretch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    device, stretch_us, end_ms = key
    version, *held = state.get if state.exists else (0, [], [], [])
    known = dict(zip(held[1], zip(held[0], held[2])))
    n_known = len(known)
    for new in batches:
        for i, t, active in zip(new["record_id"].tolist(), new["time_us"].tolist(), new["raw_event"].tolist()):
            known.setdefault(i, (t, active))
    state.setTimeoutTimestamp(int(end_ms))  # each call starts without one
    if len(known) == n_known:
        return
    readings = sorted((t, i, active) for i, (t, active) in known.items())
    times, ids, active = map(list, zip(*readings))
    state.update((version + 1, times, ids, active))

    starts, at = proven_starts(np.array(active, dtype=bool)), np.arange(len(ids))
    places = np.where(at < RUN, "first", np.where(at >= len(ids) - RUN, "last", "inner"))
    kept = np.flatnonzero((places != "inner") | starts).tolist()
    yield pd.DataFrame({"vehicle_id": [device], "stretch_us": [stretch_us], "version": [version + 1],
                        "times": [[times[k] for k in kept]], "ids": [[ids[k] for k in kept]],
                        "active": [[active[k] for k in kept]], "starts": [starts[kept].tolist()],
                        "places": [places[kept].tolist()]})


def stretch_versions(readings: DataFrame, lateness: str = "72 hours", stretch_hours: int = STRETCH_HOURS) -> DataFrame:
    """A new version of every stretch that changed, for a streaming DataFrame of ``scored_readings``.

    Spark drops rows at the watermark itself, so it trails by a second more than
    ``lateness``: a reading exactly that late still counts. Choose shorter stretches
    for devices with more readings than a task should hold.
    """
    ship_package(readings.sparkSession)
    width = stretch_hours * HOUR_US
    stretch = F.col("time_us") - F.pmod("time_us", F.lit(width))
    return (readings.withWatermark("time", f"{lateness} 1 second")
            .withColumns({"stretch_us": stretch, "end_ms": ((stretch + width) / 1000).cast("long")})
            .groupBy("vehicle_id", "stretch_us", "end_ms")
            .applyInPandasWithState(_update_stretch, VERSIONS, STATE, "append", GroupStateTimeout.EventTimeTimeout))


def start_episode_starts(spark: SparkSession, arrivals_path: str, sink_path: str, checkpoint_path: str,
                         lateness: str = "72 hours", files_per_trigger: int | None = None,
                         available_now: bool = True, stretch_hours: int = STRETCH_HOURS) -> StreamingQuery:
    """Start detecting episode starts in the alarm files under ``arrivals_path``."""
    schema = spark.read.parquet(arrivals_path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    versions = stretch_versions(scored_readings(reader.parquet(arrivals_path)), lateness, stretch_hours)
    writer = (versions.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", sink_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_episode_starts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current starts, one row each, from the newest version of every stretch."""
    newest = (spark.read.schema(VERSIONS).parquet(sink_path).groupBy("vehicle_id", "stretch_us")
              .agg(F.max_by(F.arrays_zip("times", "ids", "active", "starts", "places"), "version").alias("kept")))
    kept = newest.select("vehicle_id", F.inline("kept"))
    in_order = Window.partitionBy("vehicle_id").orderBy("times", "ids")
    opened = ~F.lag("active", RUN, False).over(in_order) & F.col("active")
    for back in range(1, RUN):
        opened &= F.lag("active", back, False).over(in_order)
    edges = kept.filter("places != 'inner'").withColumn("opened", opened).filter("places = 'first' AND opened")
    columns = ["vehicle_id", F.timestamp_micros("times").alias("start_time"), F.col("ids").alias("record_id")]
    return kept.filter("starts").select(*columns).union(edges.select(*columns))


def batch_episode_starts(raw: DataFrame) -> DataFrame:
    """The same starts computed over a whole alarm table at once (first arrival of each
    record id kept), for checking the stream and for backfills."""
    rows = scored_readings(raw)
    first = Window.partitionBy("record_id").orderBy(F.col("received_us").asc_nulls_last(), "vehicle_id", "time")
    deduped = rows.withColumn("_k", F.row_number().over(first)).filter(F.col("_k") == 1).drop("_k")
    episodes = persistent_episodes(step_index(deduped, "vehicle_id", "time", "record_id"), run=RUN)
    return episodes.filter("degradation_event_start").select(
        "vehicle_id", F.col("time").alias("start_time"), "record_id")
