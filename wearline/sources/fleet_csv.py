"""The fleet study's three headered CSV exports, read with declared types.

Readouts: ids BIGINT, time_step and every sensor DOUBLE. Specifications:
vehicle_id BIGINT, Spec_* STRING. Outcomes: vehicle_id BIGINT,
length_of_study_time_step DOUBLE, in_study_repair INT. Fields are read as text
and cast to the declared type; empty fields and the token NA are null, text is
kept as stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.functions.expressions import q
from wearline.sources.files import require_path
from wearline.sources.sinks import write_table

READOUTS_FILE = "train_operational_readouts.csv"
SPECS_FILE = "train_specifications.csv"
TTE_FILE = "train_tte.csv"
NULL_TOKENS = ("", "NA")
ID_COLUMNS = ("readout_id", "vehicle_id")


def declared_type(table: str, name: str) -> T.DataType:
    if name in ID_COLUMNS:
        return T.LongType()
    if table == "specs":
        return T.StringType()
    if name == "in_study_repair":
        return T.IntegerType()
    return T.DoubleType()


def read_declared_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    header = spark.read.text(path).first()
    if header is None:
        raise FileNotFoundError(f"empty CSV {path}")
    names = [h.strip().strip('"') for h in header["value"].split(",")]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = (spark.read.schema(text_schema).option("header", True).option("nullValue", "\u0000")
           .option("emptyValue", "").option("mode", "FAILFAST").csv(path))
    cols = []
    for n in names:
        c = F.col(q(n))
        v = F.when(c.isin(*NULL_TOKENS), F.lit(None)).otherwise(c)
        dtype = declared_type(table, n)
        cols.append((v if isinstance(dtype, T.StringType) else v.try_cast(dtype)).alias(n))
    return raw.select(*cols)


def read_fleet_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Readouts, specifications and outcomes. A missing file is an error."""
    out = []
    for name, table in ((READOUTS_FILE, "readouts"), (SPECS_FILE, "specs"), (TTE_FILE, "tte")):
        path = os.path.join(folder, name)
        require_path(spark, path, "fleet CSV")
        out.append(read_declared_csv(spark, path, table))
    return out[0], out[1], out[2]


def ingest_fleet_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the three CSV exports, write them as typed tables, return the readouts table."""
    readouts, specs, tte = read_fleet_csv(spark, folder)
    write_table(specs, "fleet_specifications")
    write_table(tte, "fleet_outcomes")
    return write_table(readouts, "fleet_readouts")
