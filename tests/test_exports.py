"""Exports whose files differ are merged without loss. The readings are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wearline.operators.alarm import normalize_keys
from wearline.sources.alarm_parquet import merge_exports, report_merged_exports


def write(spark, folder, order):
    parts = {"a": ([(1, 3, 1.5)], "id long, n long, old double"), "b": ([(2, "03", 2)], "id long, n string, new int"),
             "c": ([], "id long, n long, empty boolean"), "d": ([(3, None, 2.5)], "id long, n long, new double")}
    for name in order:
        spark.createDataFrame(*parts[name]).coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.mark.parametrize("order", ["abcd", "dcba"])
def test_merged_exports(spark, tmp_path, order):
    folder = write(spark, str(tmp_path / "export"), order)
    rows = merge_exports(spark, folder)[0].select("id", "n", "old", "new", "empty").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "3", 1.5, None, None), (2, "03", None, 2.0, None), (3, None, None, 2.5, None)]
    assert sorted(tuple(r) for r in report_merged_exports(spark, folder).collect()) == [
        ("empty", "boolean", 1, 0, False), ("id", "bigint", 4, 3, False), ("n", "string", 4, 2, True),
        ("new", "double", 2, 2, True), ("old", "double", 1, 1, False)]


def test_folder_without_exports_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        merge_exports(spark, str(tmp_path))


def test_named_key_columns(spark):
    """Named columns win over those found by name; text that is no time is null."""
    raw = spark.createDataFrame([("u1", "05.03.2025 23:05:07", "x"), ("u2", "n/a", "x")], "unit string, measured string, ts string")
    rows = normalize_keys(raw, "unit", "measured", "dd.MM.yyyy HH:mm:ss").select(
        "vehicle_id", F.date_format("time", "yyyy-MM-dd HH:mm:ss")).collect()
    assert [tuple(r) for r in rows] == [("u1", "2025-03-05 23:05:07"), ("u2", None)]
    with pytest.raises(ValueError, match="nothing"):
        normalize_keys(raw, "unit", "nothing")
