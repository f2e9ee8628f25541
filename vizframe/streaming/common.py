"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.operators.dedup import latest_version
from vizframe.sources import schemas


def read_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                files_per_batch: int | None = None, bytes_per_batch: int | None = None) -> DataFrame:
    """A stream of a raw table's rows from a folder of Parquet files, with the table's fixed schema.

    Files in sub-folders are found too, and `folder` may be a single file.
    `glob` limits the files read by their own names, not by those of folders.
    """
    reader = spark.readStream.schema(schemas.TABLES[table]).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    return reader.parquet(folder)


def batch_log_writer(path: str):
    """A foreachBatch function that writes each micro-batch's rows under batch_id=<id>.

    A replayed batch overwrites only its own directory, so the log holds
    every batch exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return write


def latest_from_log(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The newest logged row of each key: the current result of an update-mode stream."""
    log = spark.read.parquet(path)
    return latest_version(log, keys, [F.col("batch_id").desc()]).select(*columns)


def run_until_caught_up(query) -> None:
    """Wait for an availableNow query to finish and surface its error, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
