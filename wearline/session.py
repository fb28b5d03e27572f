"""Spark session settings and the shared work folder used for written tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "wearline",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time, adaptive execution with skew-join splitting, and no
    web UI. ``conf`` adds or overrides settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder). Only a local-mode session without one gets a fresh
    private folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; written tables and "
                "checkpoints go there")
        root = tempfile.mkdtemp(prefix="wearline-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    return f"{checkpoint_root(spark).rstrip('/')}/tables/{job}/{uuid.uuid4().hex[:12]}"


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than cores.

    A table stored as one large row group scans as a single task; CPU-heavy
    work after it (text parsing) would then run on one core. A scan that
    already has enough partitions is returned unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def default_parallelism(spark: SparkSession) -> int:
    """Shuffle partition count configured for the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def side_by_side(spark: SparkSession, jobs: Sequence[Callable[[], Any]]) -> list:
    """The results of ``jobs``, which must not depend on each other, in their order.

    They are submitted from one thread each, so that Spark gives cores that one job leaves idle to the others.
    """
    checkpoint_root(spark)
    ship_package(spark)
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in running]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Functions that run inside tasks (training, scoring, profiles, stateful
    streams) are pickled by reference, so executors import them from the
    package; it is zipped on the driver and added with ``addPyFile``, which
    Spark serves to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="wearline-code-")
    archive = shutil.make_archive(os.path.join(folder, "wearline"), "zip",
                                  root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
