"""Reading corpus tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.sources.io import table_path
from vizframe.sources.workspace import new_run_dir

_SAMPLE_SALT = "sample"


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A table of texts from a folder of Parquet tables, as it is stored."""
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write df to a new folder in the shared work folder and read it back.

    Later steps read the files, so a lost executor never makes them repeat the
    work behind df, and df is evaluated once however often the result is used.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_in(key: Column, step: int) -> Column:
    """True for about one in `step` keys, the same ones in every run."""
    return F.pmod(F.xxhash64(F.lit(_SAMPLE_SALT), key), F.lit(step)) == 0


def sample_step(rows: int, wanted: int) -> int:
    """The step for one_in that leaves about `wanted` of `rows` rows (all, if there are fewer)."""
    return max(1, rows // wanted)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or a longer one if df has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def record_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most `size` rows (and at least one batch, so that empty partitions keep their schema)."""
    rows = iter(rows)
    block = list(islice(rows, size))
    while True:
        columns = zip(*block) if block else [[] for _ in schema]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        block = list(islice(rows, size))
        if not block:
            return
