"""Parquet tables of a telemetry folder, read by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wearline.sources.fleet_csv import declared_type

FLEET_READOUTS = "fleet_readouts"
FLEET_SPECS = "fleet_specs"
FLEET_TTE = "fleet_tte"
CYCLE_LINES = "cycle_lines"
ALARM_LOG = "alarm_log"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_declared(spark: SparkSession, folder: str, name: str, table: str) -> DataFrame:
    """Read a fleet table with the types that its column names declare."""
    schema = T.StructType([T.StructField(c, declared_type(table, c))
                           for c in read_table(spark, folder, name).columns])
    return spark.read.schema(schema).parquet(os.path.join(folder, f"{name}.parquet"))


def fleet_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Readouts, specifications and time-to-event outcomes of the fleet study."""
    return (read_declared(spark, folder, FLEET_READOUTS, "readouts"),
            read_declared(spark, folder, FLEET_SPECS, "specs"), read_declared(spark, folder, FLEET_TTE, "tte"))
