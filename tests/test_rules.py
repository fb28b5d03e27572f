"""Small rules checked against cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from wearline.operators.alarm import find_column, utc_time
from wearline.operators.joins import attach_dimensions, attach_outcomes, attach_specifications
from wearline.operators.sampling import stratified_quotas


@pytest.mark.parametrize(("columns", "found"), [
    (["x", "UNIT_ID", "Machine_Id"], "Machine_Id"), (["MACHINE_ID", "machine_id"], "machine_id"),
    (["Machine_ID", "MACHINE_id"], "Machine_ID"), (["x"], None), ([], None)])
def test_column_by_name(columns, found):
    assert find_column(columns, ("machine_id", "device_id", "unit_id")) == found


@pytest.mark.parametrize(("healthy", "failed", "cap", "quotas"), [
    (5, 5, 5, (2, 3)), (7, 3, 5, (4, 1)), (2, 2, 5, (2, 2)), (0, 9, 5, (0, 5)), (9, 0, 5, (5, 0)), (1, 99, 50, (0, 50)),
    (99, 1, 10, (10, 0))])
def test_sample_quotas(healthy, failed, cap, quotas):
    assert stratified_quotas(healthy, failed, cap) == quotas


def test_epoch_nanoseconds_are_exact(spark):
    df = spark.createDataFrame([(1_700_000_000_123_456_789,), (-1,), (None,)], "t long")
    micros = [r[0] for r in df.select(F.unix_micros(utc_time(df, "t"))).collect()]
    assert micros == [1_700_000_000_123_456, -1, None]
    day = spark.createDataFrame([(dt.date(2025, 3, 1),)], "t date")
    assert day.select(F.unix_seconds(utc_time(day, "t"))).first()[0] == 1740787200


def test_one_join_equals_two_and_splits_a_hot_vehicle(spark):
    """Made-up readouts of which one vehicle holds nearly all."""
    readouts = spark.range(60_000).select(
        F.col("id").alias("readout_id"), F.when(F.col("id") % 50 == 0, F.col("id") % 97).otherwise(17).alias("vehicle_id"),
        (F.col("id") % 100).cast("double").alias("time_step"), F.rand(1).alias("s"))
    specs = spark.createDataFrame([(i, f"Cat{i % 3}") for i in [*range(80), 5]], "vehicle_id long, Spec_0 string")
    tte = spark.createDataFrame([(i, 50.0, i % 2) for i in range(10, 97)],
                                "vehicle_id long, length_of_study_time_step double, in_study_repair int")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k", "spark.sql.shuffle.partitions": "20"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        once = attach_dimensions(readouts, specs, tte)
        twice = attach_outcomes(attach_specifications(readouts, specs), tte)
        assert sorted(once.columns) == sorted(twice.columns)
        assert once.select(*twice.columns).exceptAll(twice).isEmpty() and once.count() == twice.count()
        once.write.format("noop").mode("overwrite").save()
        once.collect()
        assert "skew=true" in once._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
