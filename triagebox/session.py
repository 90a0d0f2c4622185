"""Session helpers: a sensible local session for command-line runs and tests, and the
shared folder where jobs cut lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from multiprocessing.pool import ThreadPool

from pyspark.sql import SparkSession

# Settings the jobs are designed around; all of them can be overridden by the caller.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "triagebox") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder where jobs save intermediate tables, from ``spark.checkpoint.dir``.

    On a cluster it must be set (to a folder every executor can reach). Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if current:
        return configured or current
    if configured:
        context.setCheckpointDir(configured)
        return configured
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running triage jobs")
    root = tempfile.mkdtemp(prefix="triagebox-ckpt-")
    context.setCheckpointDir(root)
    return context.getCheckpointDir() or root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run's saved intermediate table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def side_by_side(work: Callable, items: Iterable, at_once: int = 6) -> list:
    """``work(item)`` for each item, in order. Small Spark jobs leave most of a cluster idle, so several run at a time."""
    with ThreadPool(at_once) as pool:
        return pool.map(work, items, chunksize=1)
