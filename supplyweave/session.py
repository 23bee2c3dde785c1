"""Session helpers: a local session for development and the shared lineage folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(app: str = "supplyweave", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes: UTC clock, AQE on, no UI.

    On a cluster, build the session from the cluster's own configuration
    instead; the library reads nothing else from it except
    ``spark.checkpoint.dir`` (see :func:`lineage_dir`).
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("SUPPLYWEAVE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def lineage_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    A cluster names a shared folder there; it is used as is.  Only when it is
    unset in a local session (tests, development) is a fresh scratch folder
    created and set; a cluster session without one is an error, because a
    machine-local folder is not visible to the other executors.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder shared by the cluster.")
    folder = tempfile.mkdtemp(prefix="supplyweave-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder
