"""File listing through Spark's own file index, so it works on any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths of the files in ``folder`` whose names match the glob ``pattern``, sorted by name."""
    try:
        found = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
                 .option("recursiveFileLookup", "false").load(folder).select("path"))
        paths = [r["path"] for r in found.collect()]
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted(paths, key=lambda p: p.rsplit("/", 1)[-1])


def require_files(spark: SparkSession, folder: str, pattern: str, what: str) -> list[str]:
    paths = list_files(spark, folder, pattern)
    if not paths:
        raise FileNotFoundError(f"no {what} file matching {pattern} in {folder}")
    return paths


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise FileNotFoundError unless ``path`` (a file or a folder of parts) exists."""
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise FileNotFoundError(f"no {what} at {path}") from None
        raise
