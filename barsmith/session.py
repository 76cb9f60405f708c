"""Session settings the library relies on.

All bar times are UTC instants.  Calendar logic (UTC day of a bar, parsing of
``YYYY-MM-DD HH:MM:SS`` text) follows the session time zone, so every job
pins it to UTC before it builds a plan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Folder that the driver and all executors share, for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  A session without that
    setting uses its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from the written copy.

    Used where an intermediate feeds several consumers or ends a long
    lineage: the plan after it is short, and a lost executor re-reads files
    instead of recomputing the chain.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app: str = "barsmith", cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect.

    Used by tests and the command line.  ``checkpoint_dir`` is only applied
    when the session does not already carry ``spark.checkpoint.dir``.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("BARSMITH_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        if checkpoint_dir is None:
            raise RuntimeError("pass checkpoint_dir for a session without spark.checkpoint.dir")
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return ensure_utc(spark)
