"""Positions in a total order and top-k lists without gathering rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vizframe.sources.workspace import ensure_checkpoint_dir

# monotonically_increasing_id keeps the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order `order` (which must be strict).

    Rows are range-partitioned on the order (split points come from a sample,
    so a heavy leading value is split by the later columns), sorted within each
    partition, and numbered there.  The numbered rows are checkpointed to the
    session's checkpoint folder so that partition numbers and sizes come from
    one execution; a small table of partition sizes (one row per partition)
    then gives each partition its offset.  No task ever holds more than one
    range of rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: the size of this table is bounded by the partition count.
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_local", "_offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows under `order` with their rank 1..k.

    Each task keeps only its own best k rows before they are merged, so the
    merge sees at most k rows per task.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_name, F.row_number().over(w).cast("int"))
