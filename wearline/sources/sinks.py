"""Writers for result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.session import run_folder


def write_results(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> str:
    """Write ``df`` to ``path`` as parquet, csv (with header) or text (one string column)."""
    w = df.write.mode(mode)
    if fmt == "parquet":
        w.parquet(path)
    elif fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "text":
        w.text(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


def write_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the shared root and return the written table.

    Reading back the written table also cuts the lineage for later stages.
    """
    path = run_folder(df.sparkSession, job)
    write_results(df, path, "parquet")
    return df.sparkSession.read.parquet(path)


class WorkTables:
    """Tables that a job stores for its own use; leaving the ``with`` block removes them.

    Store with ``keep`` what a job reads several times, and write its result before the
    block ends::

        with WorkTables(spark) as work:
            labeled = work.keep(labeled)
            return write_table(summary(labeled), "summary")
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._folder, self._n = spark, run_folder(spark, "work"), 0

    def __enter__(self) -> WorkTables:
        return self

    def place(self) -> str:
        """A new path inside this job's own folder."""
        self._n += 1
        return f"{self._folder}/{self._n}"

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written once and read from there."""
        return self._spark.read.schema(df.schema).parquet(write_results(df, self.place()))

    def __exit__(self, *error: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def write_lines(df: DataFrame, column: str, job: str) -> str:
    """Write one column as a text file, one value per line, in ``order`` of the frame."""
    path = run_folder(df.sparkSession, job)
    df.select(F.col(column).cast("string").alias("value")).coalesce(1).write.text(path)
    return path
