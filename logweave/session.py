"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "logweave",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are designed for.

    AQE re-plans joins and coalesces partitions at runtime, skew-join splitting handles hot keys
    (one host or user may hold a large share of rows), the session time zone is UTC, and streaming
    state lives in RocksDB so running counts and dedup state can exceed executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def shuffle_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Lets what is started inside the ``with`` block shuffle into at most ``number`` partitions."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(number, int(before))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, quarantine folders and written tables of the jobs live below it, so that every
    executor (and a restarted driver) sees them. Only a local session may leave it unset; it gets
    a fresh temporary folder. On a cluster an unset setting is an error.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="logweave-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str | None = None, fresh: bool = False,
            run_id: str | None = None) -> str:
    """A folder for one job's outputs below the shared folder.

    ``source`` (for example the input folder) keeps runs over different inputs apart, so a rerun
    over the same input lands on the same folder and overwrites it. ``fresh`` adds a unique
    suffix, for stream checkpoints that must start from nothing; with a ``run_id`` the folder is
    that run's own instead, and a later call with the same id goes on where it stopped.
    """
    parts = [shared_dir(spark), "logweave", job]
    if source:
        name = re.sub(r"[^A-Za-z0-9._-]+", "_", source.strip("/"))[-60:] or "root"
        parts.append(f"{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:12]}")
    if run_id:
        parts.append(run_id)
    elif fresh:
        parts.append(uuid.uuid4().hex[:12])
    return "/".join(parts)


def table_path(folder: str, name: str) -> str:
    """Path of a table file named ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")
