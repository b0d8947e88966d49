"""Spark session and shared-storage helpers.

Jobs never pick a machine-local folder on a cluster: lineage is cut with
``DataFrame.checkpoint()`` into the folder named by ``spark.checkpoint.dir``,
and job outputs go under a folder the caller passes in.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "returnwise",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, as configured.

    Raises when none is configured: a job that needs durable intermediate
    state must not silently fall back to a local disk.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, whose disk is the shared disk.
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="returnwise-"))
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's output."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def state_path(spark: SparkSession, name: str, *belongs_to: object) -> str:
    """The lasting folder of a job's state: the same one on every run for the same data folder and settings."""
    key = hashlib.sha256(repr(belongs_to).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark)}/{name}-{key}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage.

    The input is persisted for the duration of the checkpoint so the plan runs
    once (a reliable checkpoint otherwise recomputes it to write the files).
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return persisted.checkpoint(eager=True)
    finally:
        persisted.unpersist()
