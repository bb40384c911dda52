"""Spark session settings and the shared scratch location the jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock, adaptive execution (runtime broadcast of small
# sides, partition coalescing and skew splitting) and ANSI casts.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(app: str = "tallyhouse", cores: int | str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    b = (SparkSession.builder.master(f"local[{cores}]").appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.driver.memory", "8g"))
    for k, v in {**JOB_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_location(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_location(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    loc = spark.sparkContext.getCheckpointDir()
    if loc:
        return loc
    return spark.conf.get("spark.checkpoint.dir", None) or None


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint location for one run's written tables.

    On a cluster the location must be configured (``spark.checkpoint.dir``), since executors on
    other machines must see it.  A local-mode session without one gets a temporary folder, as
    everything then runs on this one machine.
    """
    base = checkpoint_location(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set: the jobs need a shared folder")
        base = tempfile.mkdtemp(prefix="tallyhouse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/tallyhouse-{purpose}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared scratch folder and read it back.

    What follows plans a short query over the written rows, and a lost executor costs no more than
    reading them again.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(tasks: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run tasks that start Spark jobs at the same time and return their results by name.

    Small jobs leave most of a cluster idle; those that don't need each other's tables can share it.
    """
    with ThreadPoolExecutor(max(1, len(tasks))) as pool:
        running = {name: pool.submit(inheritable_thread_target(SparkSession.active())(task)) for name, task in tasks.items()}
        return {name: run.result() for name, run in running.items()}
