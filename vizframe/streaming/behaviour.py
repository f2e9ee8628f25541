"""Daily praise and incident counts per school from behaviour events read as a stream.

An event counts only when recorded at most seven days after it occurred, and
a resent copy counts once.  Files may be read in any order: there is no
watermark, which would drop on-time events that are read after newer ones.  So
the state keeps every event_id and day; for long streams choose a state store
on disk (spark.sql.streaming.stateStore.providerClass).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.functions.measures import count_if
from vizframe.sources.io import table_path
from vizframe.sources.workspace import new_run_dir
from vizframe.streaming.common import batch_log_writer, latest_from_log, read_stream, run_until_caught_up

DAILY_COLUMNS = ["school_id", "day", "praise", "incidents", "net_points"]
LATENESS_DAYS = 7


def daily_counts(events: DataFrame) -> DataFrame:
    """Streaming praise, incidents and net points per school and day of occurrence."""
    on_time = events.where(F.col("recorded_at") <= F.col("occurred_at") + F.expr(f"INTERVAL {LATENESS_DAYS} DAYS"))
    once = on_time.dropDuplicates(["event_id"])
    p = F.col("points")
    return once.groupBy("school_id", F.to_date("occurred_at").alias("day")).agg(
        count_if(p > 0).alias("praise"), count_if(p < 0).alias("incidents"),
        F.sum(p).cast("bigint").alias("net_points"))


def run_daily_counts(spark: SparkSession, folder: str, out: str, glob: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Process the events that have arrived and return the current counts per school and day."""
    counts = daily_counts(read_stream(spark, folder, "behaviour_events", glob, files_per_batch))
    query = (counts.writeStream.outputMode("update").foreachBatch(batch_log_writer(os.path.join(out, "updates")))
             .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return latest_from_log(spark, os.path.join(out, "updates"), ["school_id", "day"], DAILY_COLUMNS)


def behaviour_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Praise and incidents per school and day from behaviour events read as a stream."""
    return run_daily_counts(spark, table_path(data_dir, "behaviour_events"), new_run_dir(spark, "behaviour_stream"))


# Reference SQL (DuckDB): the result once every event has been read.
BEHAVIOUR_STREAM_DAILY_COUNTS_SQL = """
SELECT school_id, CAST(occurred_at AS DATE) AS day, CAST(count(*) FILTER (WHERE points > 0) AS BIGINT) praise,
       CAST(count(*) FILTER (WHERE points < 0) AS BIGINT) incidents, CAST(sum(points) AS BIGINT) net_points
FROM (SELECT DISTINCT * FROM behaviour_events WHERE recorded_at <= occurred_at + INTERVAL 7 DAY) GROUP BY ALL
"""
