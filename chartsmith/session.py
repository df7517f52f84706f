"""Session construction and shared work folders.

Jobs never invent machine-local scratch space.  Intermediate tables (staging areas,
checkpoints, iteration state) live under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage.  Only a local-mode
session without that setting works in a folder of its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def make_session(master: str | None = None, app_name: str = "chartsmith",
                 shuffle_partitions: int | None = None, driver_memory: str | None = None,
                 conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    On a cluster leave ``master`` as None so spark-submit decides; size
    ``shuffle_partitions`` to the data (about 128-256 MB of shuffle data per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if driver_memory:
        settings["spark.driver.memory"] = driver_memory
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate data: the session's checkpoint directory.

    A local-mode session without one uses its warehouse folder; a cluster session
    without one is a configuration error, because executors need shared storage.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_work")
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder (not yet created)."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
