"""Keeping the clean register current by merging arrival batches of raw marks.

Each batch is reduced to the latest mark per pupil, date and session and added
to the stored table `marks`, so its cost depends on the batch and not on what
is stored.  Readers take the latest mark over all parts; a later recorded_at
always wins, whatever order the batches come in.  Now and then the parts are
merged into one.

A batch becomes visible by one entry in the store's log that also holds its
number.  If a run stops before the entry, nothing of the batch is visible and
the stream delivers it again; if it stops after, the number shows that the
batch is in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.plans.register import by_pupil, counted_marks, pick_counted, quarantined_marks
from vizframe.sources.store import TableStore
from vizframe.streaming.common import read_stream, run_until_caught_up

# So many parts are merged into one.
MOST_PARTS = 16
BATCH_BYTES = 8 << 30


def current_marks(store: TableStore) -> DataFrame:
    """The latest stored mark per pupil, date and session."""
    marks = store.read("marks")
    return pick_counted(by_pupil(marks, marks.count()))


def merge_register_batch(store: TableStore, raw_batch: DataFrame, batch_id: int) -> None:
    """Add one batch of raw marks to the stored register and its unusable rows to the table `quarantine`."""
    before = store.version()
    if before.batch is not None and batch_id <= before.batch:
        return
    quarantine = quarantined_marks(raw_batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    after = store.publish({"marks": counted_marks(raw_batch), "quarantine": quarantine}, append=True, batch=batch_id)
    if len(after.tables["marks"].folders) >= MOST_PARTS:
        store.publish({"marks": current_marks(store)})


def run_register_merge(spark: SparkSession, folder: str, out: str, glob: str | None = None,
                       batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Merge every new file of raw marks in `folder` into the store under `out`; returns the clean register.

    Batches take about `batch_bytes` of files each.  A run with the same `out`
    goes on after the last batch that an earlier one merged; its files may lie
    in another folder.
    """
    store = TableStore(spark, os.path.join(out, "store"))
    stream = read_stream(spark, folder, "attendance_marks", glob, bytes_per_batch=batch_bytes)
    query = (stream.writeStream.foreachBatch(lambda batch, batch_id: merge_register_batch(store, batch, batch_id))
             .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return current_marks(store)
