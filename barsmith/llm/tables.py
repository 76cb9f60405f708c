"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.session import scratch_path


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and go on from there.

    Files take less room than a checkpoint and, over many rounds, do not carry
    along what the planner once derived from the steps before.
    """
    return written(df, scratch_path(df.sparkSession, name))


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and read it from there."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rounds:
    """Tables that only the rounds of one loop need, in a folder of their own that ends with the loop."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.count = spark, scratch_path(spark, name), 0

    def stored(self, df: DataFrame) -> DataFrame:
        self.count += 1
        return written(df, f"{self.path}/{self.count}")

    def __enter__(self) -> Rounds:
        return self

    def __exit__(self, *error: object) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
