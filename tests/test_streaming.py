"""Streaming jobs on small arrival files built here: late readings, re-deliveries,
restarts, and the final result against the batch computation."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

from wearline.streaming.episode_starts import (batch_episode_starts, read_episode_starts,
                                               start_episode_starts)

SCHEMA = ("record_id long, machine_id string, event_time timestamp, received_at timestamp, "
          "alwa_a12_duration double, alwa_group_bypass_volume string")
T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def _row(rid, device, hours, arrived_hours, alarm, text=None):
    t = None if hours is None else T0 + timedelta(hours=hours)
    return (rid, device, t, T0 + timedelta(hours=arrived_hours), alarm, text)


def _deliver(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _starts(df):
    return sorted((r["vehicle_id"], r["record_id"]) for r in df.collect())


def test_late_reading_moves_start_and_restart_keeps_result(spark):
    root = tempfile.mkdtemp(prefix="episode-stream-")
    arrivals, sink, ckpt = (os.path.join(root, p) for p in ("arrivals", "sink", "checkpoint"))
    # Device a: alarms at hours 1, 2, 3 (a start at record 3), quiet at 4.
    _deliver(spark, arrivals, [_row(1, "a", 1, 1, 5.0), _row(2, "a", 2, 2, 1.0), _row(3, "a", 3, 3, 2.0),
                               _row(4, "a", 4, 4, 0.0), _row(9, None, 4, 4, 1.0)])
    start_episode_starts(spark, arrivals, sink, ckpt).awaitTermination()
    assert _starts(read_episode_starts(spark, sink)) == [("a", 3)]
    # A quiet reading at hour 2.5 arrives a day late: the run breaks and record 3 is no start.
    # Text alarms ("x" reads as 0), a re-delivered record 2 and a reading with no time come too.
    _deliver(spark, arrivals, [_row(5, "a", 2.5, 26, None, "x"), _row(2, "a", 2, 26, 1.0),
                               _row(6, "a", 30, 27, 1.0), _row(7, "a", 31, 27, 1.0),
                               _row(8, "a", None, 27, 1.0), _row(10, "a", 32, 28, None, "2.5"),
                               _row(11, None, 5, 28, 3.0), _row(12, None, 6, 28, 3.0)])
    start_episode_starts(spark, arrivals, sink, ckpt).awaitTermination()
    got = read_episode_starts(spark, sink)
    assert _starts(got) == [("None", 12), ("a", 10)]
    assert _starts(got) == _starts(batch_episode_starts(spark.read.parquet(arrivals)))
    # Running again with nothing new adds nothing.
    start_episode_starts(spark, arrivals, sink, ckpt).awaitTermination()
    assert _starts(read_episode_starts(spark, sink)) == [("None", 12), ("a", 10)]


def test_busy_device_spreads_over_stretches(spark):
    """Starts whose run of alarms crosses stretches of six hours, moved by a reading 72 hours late."""
    root = tempfile.mkdtemp(prefix="episode-stream-")
    arrivals, sink, ckpt = (os.path.join(root, p) for p in ("arrivals", "sink", "checkpoint"))
    # Made-up log: device a reads every hour, with alarms from 4 to 9 and from 20 to 28; b reads rarely, always with one.
    busy = [_row(h, "a", h, h, float(4 <= h <= 9 or 20 <= h <= 28)) for h in range(78)]
    rare = [_row(100 + k, "b", h, h, 1.0) for k, h in enumerate((1, 20, 50, 77))]
    _deliver(spark, arrivals, busy + rare)
    start_episode_starts(spark, arrivals, sink, ckpt).awaitTermination()
    assert _starts(read_episode_starts(spark, sink)) == [("a", 6), ("a", 22), ("b", 102)]
    stretches = {(r["vehicle_id"], r["stretch_us"]) for r in spark.read.parquet(sink).collect()}
    assert sum(device == "a" for device, _ in stretches) == 13
    # Quiet readings between 5 and 6 (exactly 72 hours behind the newest) and between 21 and 22; a copy changes nothing.
    _deliver(spark, arrivals, [_row(200, "a", 5, 77, 0.0), _row(201, "a", 21.5, 77, 0.0), _row(30, "a", 30, 30, 0.0)])
    start_episode_starts(spark, arrivals, sink, ckpt).awaitTermination()
    got = read_episode_starts(spark, sink)
    assert _starts(got) == [("a", 8), ("a", 24), ("b", 102)]
    assert _starts(got) == _starts(batch_episode_starts(spark.read.parquet(arrivals)))


def test_fleet_label_stream_equals_batch_across_restart(spark, small_dir):
    from pyspark.sql import functions as F

    from wearline.plans import fleet
    from wearline.sources.tables import fleet_tables
    from wearline.streaming.fleet_labels import OUTPUT, read_fleet_labels, start_fleet_labels

    readouts, specs, tte = fleet_tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="label-stream-")
    arrivals, sink, ckpt = (os.path.join(root, p) for p in ("arrivals", "sink", "checkpoint"))
    cut = readouts.agg(F.percentile_approx("readout_id", 0.5)).first()[0]
    # The first delivery holds one late readout from the second half's range.
    late = readouts.filter(F.col("readout_id") > cut).orderBy("readout_id").limit(1)
    first = readouts.filter(F.col("readout_id") <= cut).unionByName(late)
    first.coalesce(1).write.parquet(arrivals, mode="append")
    start_fleet_labels(spark, arrivals, specs, tte, sink, ckpt).awaitTermination()
    half = read_fleet_labels(spark, sink).count()
    rest = readouts.filter(F.col("readout_id") > cut).join(late.select("readout_id"), "readout_id", "left_anti")
    rest.coalesce(1).write.parquet(arrivals, mode="append")
    start_fleet_labels(spark, arrivals, specs, tte, sink, ckpt).awaitTermination()
    start_fleet_labels(spark, arrivals, specs, tte, sink, ckpt).awaitTermination()
    got = read_fleet_labels(spark, sink)
    want = fleet.labeled(spark, small_dir).select(*OUTPUT)
    assert 0 < half < got.count()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
