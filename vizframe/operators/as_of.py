"""Joining events to the version of a record that was in force at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_version_in_force(events: DataFrame, versions: DataFrame, key: str, event_day: str, version_day: Column,
                          version: Column, name: str = "version") -> DataFrame:
    """Add to each event the greatest `version` (a struct) of its key dated on or before the event.

    The first field of the struct should be the time from which the version
    holds, the others decide ties; nulls count as lowest.  Events and versions
    of a key are merged in order of their days and read once, so no event meets
    more than the latest version, however many there are.  Events before the
    first version get null.  Every event gives one row.  Events that are already
    partitioned by the key are not shuffled again.
    """
    changes = versions.repartition(key).select(key, version_day.alias("_day"), version.alias(name), F.lit(None).alias("_event"))
    happened = events.select(key, F.col(event_day).alias("_day"), F.lit(None).alias(name),
                             F.struct(*events.columns).alias("_event"))
    until_then = Window.partitionBy(key).orderBy("_day")
    merged = changes.unionByName(happened).withColumn(name, F.max(name).over(until_then))
    return merged.where("_event is not null").select("_event.*", name)
