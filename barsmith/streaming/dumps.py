"""A bar table that follows a folder of raw exchange dump files.

Dump files are headerless comma-separated text below
``symbol=<symbol>/source_file=<name>/``.  Monthly files and daily re-downloads
overlap and arrive in any order; of several lines for a minute, that from the
file whose name sorts first counts, so the table does not depend on the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.operators.ingest import clean_bars
from barsmith.schemas import KLINE_CSV, OHLCV
from barsmith.session import ensure_utc
from barsmith.streaming.series import FirstRows

PLACE = [T.StructField("symbol", T.StringType()), T.StructField("source_file", T.StringType())]


def dump_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of all dump files below ``folder`` as a stream, with the place of each in its file.

    Stops if there is no dump file, as that is more likely a wrong path than an empty history.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/symbol=*/source_file=*")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path):
        raise FileNotFoundError(f"no dump file below {folder}/symbol=*/source_file=*")
    reader = spark.readStream.schema(T.StructType([*KLINE_CSV.fields, *PLACE]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder).select("*", F.col("_metadata.file_block_start").alias("block"))


def sync_dumps(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Add the dump files that are new in ``folder`` to the bar table under ``out`` and return it."""
    ensure_utc(spark)
    table = FirstRows(f"{out}/bars", ["symbol"], "datetime", F.col("source_file"), [*OHLCV, "source_file"])

    def add(lines: DataFrame, batch_id: int) -> None:
        # A task reads its part of a file from top to bottom, so ids grow with the lines.
        lines = lines.withColumn("line_no", F.struct("block", F.monotonically_increasing_id().alias("id")))
        table.add(clean_bars(lines, with_file=True), batch_id)

    writer = dump_stream(spark, folder, max_files_per_trigger).writeStream.foreachBatch(add)
    writer.option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    columns = ["symbol", "datetime", *OHLCV, "source_file"]
    bars = table.read(spark)
    if bars is None:
        return spark.createDataFrame([], f"symbol string, datetime timestamp, {', '.join(f'{c} double' for c in OHLCV)}, source_file string")
    return bars.select(*columns)
