"""Loading yearly pupil summaries as new files arrive.

A summary_id already loaded is dropped (the stream remembers loaded ids in
its state store), the rest are cleaned and appended to the clean table by the
file sink, whose commit log makes each micro-batch appear exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vizframe.plans.summaries import LOAD_PUPIL_SUMMARIES_SQL, clean_summary_values
from vizframe.sources.io import table_path
from vizframe.sources.workspace import new_run_dir
from vizframe.streaming.common import read_stream, run_until_caught_up


def run_summaries_load(spark: SparkSession, folder: str, out: str, glob: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Append newly arrived, not yet loaded summaries to the clean table under `out` and return the table."""
    raw = read_stream(spark, folder, "pupil_summaries", glob, files_per_batch)
    fresh = raw.dropDuplicates(["summary_id"]).drop("submitted_at")
    cleaned = clean_summary_values(fresh)
    table = os.path.join(out, "table")
    query = (cleaned.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start(table))
    run_until_caught_up(query)
    return spark.read.parquet(table).select(*cleaned.columns)


def summaries_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean summaries table, loaded incrementally from the summaries read as a stream."""
    return run_summaries_load(spark, table_path(data_dir, "pupil_summaries"), new_run_dir(spark, "summaries_load"))


# Reference SQL (DuckDB): the result once every file has been read equals the one-shot load.
SUMMARIES_INCREMENTAL_LOAD_SQL = LOAD_PUPIL_SUMMARIES_SQL
