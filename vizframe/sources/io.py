"""Loading observation tables and saving plot-ready views."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from vizframe.sources import schemas
from vizframe.sources.workspace import new_run_dir


class SchemaMismatch(ValueError):
    """A stored table does not have the fixed schema its job expects."""


def _same_shape(actual: StructType, expected: StructType) -> bool:
    a = [(f.name, f.dataType) for f in actual.fields]
    e = [(f.name, f.dataType) for f in expected.fields]
    return a == e


def load_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None,
               strict: bool = True) -> DataFrame:
    """Read observations from Parquet (or CSV with a header and an explicit schema).

    With a schema and strict=True the stored column names and types must equal
    it, otherwise SchemaMismatch is raised; checking costs only file metadata.
    A CSV file whose header names other columns, or the same in another order,
    fails when it is read.
    """
    if fmt == "csv":
        if schema is None:
            raise ValueError("CSV needs an explicit schema")
        return (spark.read.format("csv").option("header", "true").option("enforceSchema", "false")
                .option("mode", "FAILFAST").schema(schema).load(path))
    df = spark.read.format(fmt).load(path)
    if schema is not None:
        if strict and not _same_shape(df.schema, schema):
            raise SchemaMismatch(f"{path}: expected {schema.simpleString()}, found {df.schema.simpleString()}")
        df = df.select(*schema.fieldNames())
    return df


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw school table from a folder of Parquet files, checked against its fixed schema."""
    return load_table(spark, table_path(folder, name), schema=schemas.TABLES.get(name))


def _with_text_groups(df: DataFrame, by: Sequence[str], change: Callable[[Column], Column]) -> DataFrame:
    texts = [c for c in by if isinstance(df.schema[c].dataType, StringType)]
    return df.withColumns({c: change(F.col(c)) for c in texts})


def _directory_text(value: Column) -> Column:
    """Empty text as "_", since a directory cannot be named by it; texts of only "_" get one more."""
    return F.when(F.regexp_like(value, F.lit("^_*$")), F.concat(value, F.lit("_"))).otherwise(value)


def _group_text(directory: Column) -> Column:
    """The value that _directory_text turned into this one."""
    return F.when(F.regexp_like(directory, F.lit("^_+$")), F.substring(directory, 2, 1 << 30)).otherwise(directory)


def write_view(df: DataFrame, path: str, fmt: str = "parquet", by: Sequence[str] = (),
               mode: str = "overwrite") -> str:
    """Save a plot-ready table, one directory per value of the `by` columns.

    Overwrite replaces the folder as a whole (static partition overwrite), so a
    rerun never leaves directories of groups that disappeared.  A NULL group
    value gets Spark's default-partition directory.  Rows are gathered by group
    before writing, so a group makes few files; adaptive execution splits large
    groups over several tasks.  Returns the path.
    """
    if by:
        df = _with_text_groups(df, by, _directory_text).hint("rebalance", *by)
    writer = df.write.format(fmt).mode(mode).option("partitionOverwriteMode", "static")
    if by:
        writer = writer.partitionBy(*by)
    writer.save(path)
    return path


def read_view(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
              by: Sequence[str] = ()) -> DataFrame:
    """Read a view written with `by` back, with the columns and types that the written table had.

    Filters on a `by` column read only the directories they need.
    """
    return _with_text_groups(spark.read.format(fmt).schema(schema).load(path), by, _group_text).select(
        *schema.fieldNames())


def kept_view(df: DataFrame, job: str) -> DataFrame:
    """Write df to a new folder of the work folder and read it back, so that later steps do not compute it again."""
    return read_view(df.sparkSession, write_view(df, new_run_dir(df.sparkSession, job)), df.schema)
