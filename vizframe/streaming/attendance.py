"""Pupil attendance rates kept current from the register read as a stream.

Marks arrive in recording order, and a late or correcting mark must replace
the earlier mark for its session.  Each pupil's state holds the counted mark
per session (a few hundred per school year); a new mark is merged into it and
the pupil's counts are emitted again.  State lives in the checkpoint, so a
restarted stream resumes without counting a mark twice.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vizframe.functions.keys import latest_then_first_key
from vizframe.functions.register import MARK_CODES, POSSIBLE_CODES, PRESENT_CODES, SESSIONS
from vizframe.plans.register import PUPIL_ATTENDANCE_RATES_SQL, usable_marks
from vizframe.sources.io import table_path
from vizframe.sources.workspace import new_run_dir
from vizframe.streaming.common import batch_log_writer, latest_from_log, read_stream, run_until_caught_up

RATE_COLUMNS = ["pupil_id", "possible", "present", "rate"]
RATE_SCHEMA = "pupil_id long, possible long, present long, rate double"
# Per pupil: the session slot and the packed key of each counted mark.
MARK_STATE_SCHEMA = "slots array<int>, keys array<long>"

# Mark codes in alphabetical order: on equal recording time the first of these wins.
CODES_ALPHABETICAL = sorted(MARK_CODES)

# The state function runs in Python workers.  Shipping this module's functions by
# value means executors need only numpy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def packed_marks(raw: DataFrame) -> DataFrame:
    """Usable raw marks as three numbers: pupil_id, slot and key.

    slot names the half-day session (day number times 2, plus 1 for PM); key
    packs the recording time and the code so that the largest key of a slot is
    its counted mark (latest recorded, ties to the alphabetically first code).
    Packing on the JVM side keeps strings out of the Python exchange and the
    per-pupil state.
    """
    pm = F.when(F.col("session") == F.lit(SESSIONS[1]), F.lit(1)).otherwise(F.lit(0))
    return usable_marks(raw).select(
        "pupil_id", (F.unix_date("session_date") * F.lit(2) + pm).cast("int").alias("slot"),
        latest_then_first_key("recorded_at", "mark_code", CODES_ALPHABETICAL).alias("key"))


def codes_of_keys(keys: np.ndarray) -> np.ndarray:
    """The mark codes packed into keys, as code_from_key does on the JVM side."""
    position = 8 - np.mod(keys, 8)
    return np.array(CODES_ALPHABETICAL, dtype=object)[position - 1]


def merge_pupil_marks(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge one pupil's new marks into the counted mark per session and emit the pupil's counts.

    The counted mark of a session slot is the one with the largest key.  One
    lexicographic sort of the pupil's marks (a few hundred) finds them all.
    """
    new = pd.concat(list(batches), ignore_index=True)
    slots = new["slot"].to_numpy(dtype=np.int32)
    keys = new["key"].to_numpy(dtype=np.int64)
    if state.exists:
        old_slots, old_keys = state.get
        slots = np.concatenate([np.asarray(old_slots, dtype=np.int32), slots])
        keys = np.concatenate([np.asarray(old_keys, dtype=np.int64), keys])
    # np.lexsort sorts by its last key first: slot, then largest key.
    order = np.lexsort((-keys, slots))
    ordered = slots[order]
    first = np.ones(len(order), dtype=bool)
    first[1:] = ordered[1:] != ordered[:-1]
    keep = order[first]
    state.update((slots[keep].tolist(), keys[keep].tolist()))
    codes = codes_of_keys(keys[keep])
    possible = int(np.isin(codes, POSSIBLE_CODES).sum())
    present = int(np.isin(codes, PRESENT_CODES).sum())
    yield pd.DataFrame({"pupil_id": [key[0]], "possible": [possible], "present": [present],
                        "rate": [present / possible if possible else None]})


def pupil_rate_updates(raw_stream: DataFrame) -> DataFrame:
    """Update-mode stream of pupil_id, possible, present, rate from a stream of raw marks."""
    return packed_marks(raw_stream).groupBy("pupil_id").applyInPandasWithState(
        merge_pupil_marks, RATE_SCHEMA, MARK_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def run_pupil_rates(spark: SparkSession, folder: str, out: str, glob: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Process the marks that have arrived in `folder` and return the current pupil rates.

    `out` keeps the checkpoint (offsets and per-pupil state) and the log of
    emitted updates; rerunning with the same `out` continues where it stopped.
    """
    updates = pupil_rate_updates(read_stream(spark, folder, "attendance_marks", glob, files_per_batch))
    query = (updates.writeStream.outputMode("update").foreachBatch(batch_log_writer(os.path.join(out, "updates")))
             .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return latest_from_log(spark, os.path.join(out, "updates"), ["pupil_id"], RATE_COLUMNS)


def attendance_stream_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pupil's attendance rate, maintained from the register read as a stream."""
    return run_pupil_rates(spark, table_path(data_dir, "attendance_marks"), new_run_dir(spark, "attendance_stream"))


# Reference SQL (DuckDB): the result once every mark has been read.

ATTENDANCE_STREAM_RATES_SQL = f"SELECT pupil_id, possible, present, rate FROM ({PUPIL_ATTENDANCE_RATES_SQL})"
