"""Landed tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED = (
    "kline_dumps",
    "kline_messages",
    "live_messages",
    "interest_extracts",
    "decision_logs",
    "training_store",
    "model_files",
    "pointer_writes",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
