"""Session helpers: a configured SparkSession and the shared work folders.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which writes to
``spark.checkpoint.dir``. On a cluster that setting names a shared folder; it is
read from the session and only set here when it is missing (local runs, tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "corvid",
    checkpoints: str | None = None,
    driver_memory: str | None = None,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``checkpoints`` names a checkpoint folder for sessions whose configuration
    has none; a folder already configured is left as it is. ``driver_memory``
    sizes the driver JVM, which in local mode also runs every task.
    """
    builder = SparkSession.builder
    if checkpoints:
        builder = builder.config(CHECKPOINT_CONF, checkpoints)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set up if it is missing.

    A folder already configured (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``) is used as it is. Only a session without one, such as a
    local test session, gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="corvid-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named output folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "outputs", f"{name}-{uuid.uuid4().hex[:12]}")
