"""The per-pupil state function of the attendance stream, fed by the stream's own packing of raw marks."""

import datetime as dt

import pandas as pd

from vizframe.streaming.attendance import merge_pupil_marks, packed_marks

DAY = dt.date(2024, 9, 2)


class FakeState:
    """Holds one group's state the way GroupState does, for calling the function outside a stream."""

    def __init__(self, value=None):
        self.exists = value is not None
        self.get = value
        self.value = value

    def update(self, value):
        self.value = value


def _packed(spark, rows):
    """rows: (day offset, session text, minutes after 08:00 recorded, code text) for pupil 7."""
    raw = [(7, 1, DAY + dt.timedelta(days=d), s, c, dt.datetime(2024, 9, 2, 8) + dt.timedelta(minutes=m))
           for d, s, m, c in rows]
    df = spark.createDataFrame(raw, "pupil_id long, school_id long, session_date date, session string, "
                                    "mark_code string, recorded_at timestamp_ntz")
    return packed_marks(df).toPandas()


def _run(spark, rows, state):
    out = list(merge_pupil_marks((7,), iter([_packed(spark, rows)]), state))
    assert len(out) == 1
    return out[0].iloc[0]


def test_latest_mark_counts_and_ties_go_to_first_code(spark):
    state = FakeState()
    row = _run(spark, [(0, "AM", 10, "A"), (0, "am", 20, "P"),   # later correction wins
                       (0, "PM", 5, "U"), (0, "P.M.", 5, "L"),   # same time: L before U
                       (1, "AM", 3, "x"),                        # not a possible session
                       (1, "PM", 3, "?")], state)                # unusable code, dropped
    assert (row.pupil_id, row.possible, row.present, row.rate) == (7, 2, 2, 1.0)
    slots, keys = state.value
    assert len(slots) == len(set(slots)) == 3


def test_later_batch_replaces_and_older_mark_is_ignored(spark):
    first = FakeState()
    _run(spark, [(0, "AM", 10, "P"), (0, "PM", 10, "P")], first)
    second = FakeState(first.value)
    row = _run(spark, [(0, "AM", 30, "U"), (0, "PM", 1, "A")], second)   # the PM mark is older than the stored one
    assert (row.possible, row.present) == (2, 1)
    assert row.rate == 0.5


def test_no_possible_session_gives_no_rate(spark):
    row = _run(spark, [(4, "AM", 1, "X")], FakeState())
    assert (row.possible, row.present) == (0, 0)
    assert row.rate is None or pd.isna(row.rate)
