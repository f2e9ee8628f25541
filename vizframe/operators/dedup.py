"""Removing repeated rows and merging record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row of the given columns (all columns by default).

    For tables whose repeated rows are exact copies this is the same as keeping
    one row per key, but it groups on the values themselves, so Spark uses a
    hash aggregate with map-side combining and no sort.  Project first so that
    only the needed columns are shuffled.
    """
    if columns is not None:
        df = df.select(*columns)
    return df.distinct()


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under `order` (for example newest first).

    Meant for record histories, where a key (one pupil, one exclusion) has a
    handful of versions, so each window partition stays small whatever the
    size of the table.  Rows are shuffled once, by key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop("_version_rank")


def upsert_latest(current: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Merge a batch of versions into the current table: per key the first row under `order` wins.

    Applying batches one by one gives the same table as one merge of all of
    them, so batches can arrive late or be replayed after a failure.
    """
    return latest_version(current.unionByName(batch), keys, order)
