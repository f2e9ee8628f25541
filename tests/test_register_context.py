"""Sessions beside records, calendars and exclusions, on hand-written rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vizframe.operators.as_of import with_version_in_force
from vizframe.sources import schemas

MONDAY = dt.date(2024, 9, 2)
RAW_MARKS = schemas.ATTENDANCE_MARKS


def day(n: int) -> dt.date:
    return MONDAY + dt.timedelta(days=n)


def at(n: int, hour: int = 9) -> dt.datetime:
    return dt.datetime.combine(day(n), dt.time(hour))


def marks(spark, rows):
    """Raw marks from (pupil, school, day, session, code)."""
    return spark.createDataFrame([(p, s, day(d), half, code, at(d)) for p, s, d, half, code in rows], RAW_MARKS)


def record(pupil, n, school=1, year="Year 7", sen=None, fsm=None, enrolled=0, hour=9):
    return (pupil, school, year, day(-4000), "F", sen, fsm, day(enrolled), None, at(n, hour))


def test_events_meet_one_version_each(spark):
    events = spark.range(2000).select((F.col("id") % 2).alias("key"), (F.col("id") % 50).cast("int").alias("day"))
    versions = spark.range(1000).select((F.col("id") % 2).alias("key"), (F.col("id") % 40).cast("int").alias("since"))
    found = with_version_in_force(events, versions, "key", "day", F.col("since"), F.struct("since"))
    assert found.count() == 2000
    # Key 0 has versions on even days only, key 1 on odd days; the last is from day 38 or 39.
    wrong = found.where(F.col("version.since") != F.least(F.col("day"), F.lit(38) + F.col("key")))
    assert wrong.count() == 0
