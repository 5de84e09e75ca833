"""Spark session helpers shared by every job.

The warehouse keeps all timestamps as UTC instants, so every session this
library builds pins the session time zone to UTC. Intermediate tables that
must survive executor loss (parsed pages, run folders of the warehouse) are
written below the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "strata",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the library relies on (UTC, AQE, UI off).

    ``driver_memory`` only matters in local mode, where the driver JVM runs every task.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Every stored time is a UTC instant; read and render it as such."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and run folders.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory). A private temporary folder is only made, and registered as the
    checkpoint directory, under a ``local`` master, where every task runs on
    this machine; elsewhere a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"spark.checkpoint.dir must name a shared folder when the master is {master}")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique path for one run's written tables; Spark makes the folder at the first write."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
