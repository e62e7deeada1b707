"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "tessera",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests.

    On a cluster, build the session from the cluster's own configuration and
    keep the same SQL settings: UTC session time, adaptive execution with
    partition coalescing and skew-join splitting, and Arrow for pandas UDFs.
    ``spark.checkpoint.dir`` then names the shared folder for checkpoints and
    written intermediate tables.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or one set
    on the context). Without one, a local run gets a fresh scratch folder; on a
    cluster, whose executors could not see it, that is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
        if not current:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            current = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh output location below the work folder, unique to this run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
