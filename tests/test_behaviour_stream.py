"""Daily behaviour counts do not depend on the order in which files are read."""

import datetime as dt
import os
import time

from vizframe.sources import schemas
from vizframe.sources.workspace import new_run_dir
from vizframe.streaming.behaviour import run_daily_counts


def test_on_time_events_count_in_any_file_order(spark):
    folder = new_run_dir(spark, "test-behaviour")
    # Made-up events: the newest is read first, and the last file resends one.
    for i, (event, day) in enumerate([(1, 28), (2, 1), (3, 1), (2, 1)]):
        at = dt.datetime(2024, 10, day, 9)
        row = {"event_id": event, "pupil_id": 1, "school_id": 5, "occurred_at": at, "category": "Praise", "points": 2,
               "note": None, "recorded_at": at + dt.timedelta(hours=1)}
        schema = schemas.TABLES["behaviour_events"]
        path = os.path.join(folder, "behaviour_events.parquet", f"{i}.parquet")
        spark.createDataFrame([tuple(row[f] for f in schema.fieldNames())], schema).coalesce(1).write.parquet(path)
        time.sleep(0.01)
    got = run_daily_counts(spark, os.path.join(folder, "behaviour_events.parquet"), new_run_dir(spark, "test-counts"),
                           glob="*.parquet", files_per_batch=1)
    assert {(r.day.day, r.praise) for r in got.collect()} == {(28, 1), (1, 2)}
