"""Stored tables are kept current by batches: any order, twice, or with a run that stops half-way."""

import datetime as dt
import os

import pytest

from tests.conftest import data_root
from vizframe.plans import observations, records, register
from vizframe.sources import schemas
from vizframe.sources.io import read_table
from vizframe.sources.store import TableStore
from vizframe.streaming import register_merge

START = dt.datetime(2024, 9, 2, 9)


def at(n: int) -> dt.datetime:
    return START + dt.timedelta(days=n)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_pupil_batches_in_any_order(spark, store):
    pupils = read_table(spark, os.path.join(data_root(), "odd"), "pupils")
    newer = pupils.where("updated_at >= '2024-10-01'")
    for batch in (newer, pupils.where("updated_at < '2024-10-01'"), newer):
        current = records.update_current_pupils(store, batch)
    assert 0 < newer.count() < pupils.count()
    assert rows(current) == rows(records.current_pupil_records(pupils))


def test_exclusion_batches_in_any_order(spark, store):
    history = read_table(spark, os.path.join(data_root(), "odd"), "exclusions")
    odd_days = history.where("day(updated_at) % 2 = 1")
    for batch in (odd_days, history.where("day(updated_at) % 2 = 0"), odd_days):
        current = records.update_current_exclusions(store, batch)
    assert 0 < odd_days.count() < history.count()
    assert rows(current) == rows(records.current_exclusion_records(history))


def raw_tables(spark, **given):
    return {name: spark.createDataFrame(given.get(name, []), schemas.TABLES[name]) for name in observations.SOURCES}


def pupil(i, year, n=0):
    return (i, 1, year, at(-4000).date(), "F", None, None, at(-9).date(), None, at(n))


def mark(i, n, code, recorded=None):
    return (i, 1, at(n).date(), "AM", code, at(n if recorded is None else recorded))


def exclusion(key, i, status, n):
    return (key, i, 1, at(1).date(), "suspension", 2, None, status, at(n))


def test_a_batch_changes_only_whom_it_concerns(spark, store):
    before = {
        "pupils": [pupil(1, "Year 7"), pupil(2, "Year 8"), pupil(3, "Year 9"), pupil(4, "Year 9")],
        "attendance_marks": [mark(1, 1, "P"), mark(2, 1, "A"), mark(3, 1, "P"), mark(4, 1, "P")],
        "exclusions": [exclusion(1, 3, "upheld", 2)],
    }
    batch = {
        "pupils": [pupil(5, "Y7", 5), pupil(2, "yr 8", 5)],  # new; the same in other words
        "attendance_marks": [mark(1, 1, "U", 6)],  # a correction
        "exclusions": [exclusion(1, 4, "upheld", 5)],  # it was another pupil
        "income_reports": [(1, 99, 2024, 1.0, "tax_record", at(5))],  # a pupil without a record
    }
    observations.rebuild_observations(store, raw_tables(spark, **before))
    every = raw_tables(spark, **{name: before.get(name, []) + batch.get(name, []) for name in observations.SOURCES})
    arrived = raw_tables(spark, **batch)
    changes = observations.update_observations(store, every, arrived)
    assert rows(changes.select("id", "change", "attendance", "exclusions")) == [
        (1, "changed", 0.0, 0), (3, "changed", 1.0, 0), (4, "changed", 1.0, 1), (5, "added", None, 0)]
    assert rows(store.read("observations")) == rows(observations.observations_from(every))
    assert observations.update_observations(store, every, arrived).count() == 0
    assert rows(store.read("observations")) == rows(observations.observations_from(every))


@pytest.fixture
def arrivals(spark, tmp_path):
    """The register as six files in order of arrival."""
    raw = read_table(spark, os.path.join(data_root(), "odd"), "attendance_marks")
    folder = str(tmp_path / "arrivals")
    for i in range(6):
        raw.where(f"month(recorded_at) % 6 = {i}").coalesce(1).write.parquet(os.path.join(folder, str(i)))
    return raw, folder


class Stopped(Exception):
    pass


@pytest.mark.parametrize("moment", ["before the entry", "after the entry"])
def test_a_register_merge_that_stops_goes_on(spark, tmp_path, arrivals, monkeypatch, moment):
    raw, folder = arrivals
    out, enter, entries = str(tmp_path / "out"), TableStore._enter, []
    monkeypatch.setattr(register_merge, "MOST_PARTS", 3)

    def stop(store, version):
        entries.append(version)
        if len(entries) == 3 and moment == "before the entry":
            raise Stopped
        enter(store, version)
        if len(entries) == 3:
            raise Stopped

    monkeypatch.setattr(TableStore, "_enter", stop)
    with pytest.raises(Exception, match="Stopped"):
        register_merge.run_register_merge(spark, folder, out, batch_bytes=1)
    merged = register_merge.run_register_merge(spark, folder, out, batch_bytes=1)
    assert len(entries) > 6
    assert merged.exceptAll(register.counted_marks(raw)).count() == 0
    assert merged.count() == register.counted_marks(raw).count()
    quarantine = TableStore(spark, os.path.join(out, "store")).read("quarantine").drop("batch_id")
    assert quarantine.exceptAll(register.quarantined_marks(raw)).count() == 0
    assert quarantine.count() == register.quarantined_marks(raw).count()
    # Nothing new has arrived, so another run changes nothing.
    seen = len(entries)
    assert register_merge.run_register_merge(spark, folder, out, batch_bytes=1).count() == merged.count()
    assert len(entries) == seen
