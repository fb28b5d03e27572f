"""The raw alarm export: a folder of Parquet files, column names kept as stored."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.functions.expressions import q
from wearline.sources.files import require_files
from wearline.sources.sinks import write_table


def read_alarm_parquet(spark: SparkSession, folder: str, first_only: bool = False) -> DataFrame:
    """Every ``*.parquet`` file in ``folder`` (or only the first by name); none is an error."""
    paths = require_files(spark, folder, "*.parquet", "alarm Parquet")
    return spark.read.parquet(*(paths[:1] if first_only else paths))


def ingest_alarm_parquet(spark: SparkSession, folder: str, first_only: bool = False) -> DataFrame:
    """Read the export, write its column list and the table, and return the written table."""
    from wearline.plans.alarm import column_list

    raw = read_alarm_parquet(spark, folder, first_only)
    column_list(raw, write=True)
    return write_table(raw, "alarm_table")


def common_type(types: set[T.DataType]) -> T.DataType:
    """The type that holds the values of all ``types``: the wider number, or text if they are of different kinds."""
    if len(types) == 1:
        return next(iter(types))
    if all(isinstance(t, T.IntegralType) for t in types):
        return T.LongType()
    return T.DoubleType() if all(isinstance(t, (T.IntegralType, T.FractionalType)) for t in types) else T.StringType()


def merge_exports(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, Counter]]:
    """All Parquet files of ``folder`` as one table with every column that any file has.

    Rows of a file without a column hold null there. A column that files store with different types gets a common
    one. Also returns how many files store each column with which type. Files with equal schemas are read together.
    """
    by_schema: dict[tuple, list[str]] = {}
    for path in require_files(spark, folder, "*.parquet", "alarm Parquet"):
        schema = tuple((f.name, f.dataType) for f in spark.read.parquet(path).schema.fields)
        by_schema.setdefault(schema, []).append(path)
    stored: dict[str, Counter] = {}
    for schema, paths in by_schema.items():
        for name, kind in schema:
            stored.setdefault(name, Counter())[kind] += len(paths)
    tables = [spark.read.parquet(*paths).select(*[F.col(q(n)).cast(common_type(set(stored[n]))).alias(n) for n, _ in schema])
              for schema, paths in by_schema.items()]
    merged = tables[0]
    for table in tables[1:]:
        merged = merged.unionByName(table, allowMissingColumns=True)
    return merged, stored


def report_merged_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the merged table of an alarm export and tells for each column its type, files, values and conflicts.

    Values are counted while the table is written.
    """
    merged, stored = merge_exports(spark, folder)
    counts = Observation("values")
    names = merged.columns
    write_table(merged.observe(counts, *[F.count(F.col(q(c))).alias(str(i)) for i, c in enumerate(names)]),
                "alarm_exports_merged")
    rows = [(c, merged.schema[c].dataType.simpleString(), stored[c].total(), counts.get[str(i)], len(stored[c]) > 1)
            for i, c in enumerate(names)]
    return spark.createDataFrame(
        rows, "column_name string, column_type string, n_files long, n_values long, conflict boolean")
