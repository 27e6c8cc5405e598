"""Session set-up and the shared folder jobs write their outputs to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "booksmith", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, for staged tables and job outputs.

    It is the one named by ``spark.checkpoint.dir``, else the one given to ``setCheckpointDir``.
    A local session without either gets a temporary folder; a cluster session is refused, because
    its executors could not read each other's files.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        path = tempfile.mkdtemp(prefix="booksmith-")
        context.setCheckpointDir(path)
        path = context.getCheckpointDir()
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/booksmith/{kind}/run-{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
