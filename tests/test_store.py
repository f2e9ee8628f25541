"""Stored tables change together or not at all."""

import os

import pytest

from vizframe.sources.store import NoSuchTable, TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_change_replaces_tables_as_a_whole(spark, store):
    pupils = lambda *rs: spark.createDataFrame(rs, "id int, year string")
    store.publish({"pupils": pupils((1, "Year 7"), (2, None), (3, "Year 8")), "other": spark.range(2)},
                  by={"pupils": ["year"]})
    first = store.version()
    assert rows(store.read("pupils").where("year is not null")) == [(1, "Year 7"), (3, "Year 8")]
    store.publish({"pupils": pupils((1, "Year 8"))}, by={"pupils": ["year"]})
    assert rows(store.read("pupils")) == [(1, "Year 8")]
    assert rows(store.read("other")) == [(0,), (1,)]
    assert store.read("pupils", first).count() == 3
    folder = os.path.join(store.location, store.version().tables["pupils"].folders[0])
    assert [d for d in os.listdir(folder) if d.startswith("year=")] == ["year=Year 8"]


def test_a_change_that_fails_leaves_the_earlier_tables(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    bad = spark.range(5).selectExpr("cast(raise_error('made-up failure') as long) as id")
    with pytest.raises(Exception, match="made-up failure"):
        store.publish({"a": spark.range(5), "b": bad})
    assert store.version().number == 1
    assert store.read("a").count() == store.read("b").count() == 1
    store.publish({"a": spark.range(5)})
    assert store.read("a").count() == 5


def test_rows_and_batches_are_added(spark, store):
    assert store.version().batch is None
    with pytest.raises(NoSuchTable):
        store.read("a")
    store.publish({"a": spark.range(2)}, append=True, batch=0)
    store.publish({"a": spark.range(2, 3)}, append=True, batch=1)
    store.publish({"b": spark.range(0)})
    assert rows(store.read("a")) == [(0,), (1,), (2,)]
    assert rows(store.read("b")) == []
    assert store.version().batch == 1
