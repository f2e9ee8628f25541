"""Checksums of texts that are spread over many rows."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vizframe.llm.tables import record_batches, rows_of

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def joined_sha256(df: DataFrame, key: str, order: Sequence[str], text: Column, separator: str) -> DataFrame:
    """key and sha256: the digest (lowercase hex, UTF-8) of each key's texts in order, joined by the separator.

    A task reads the texts of a key one after the other and keeps none, so a
    key may have any number of them.  A null key is a key like any other.
    """
    kind = df.schema[key].dataType.simpleString()
    between = separator.encode()

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        current, digest = None, None
        for own, value in rows_of(batches):
            if digest is None or own != current:
                if digest is not None:
                    yield current, digest.hexdigest()
                current, digest = own, hashlib.sha256()
            else:
                digest.update(between)
            digest.update(value.encode())
        if digest is not None:
            yield current, digest.hexdigest()

    schema = pa.schema([(key, pa.string() if kind == "string" else pa.int64()), ("sha256", pa.string())])
    sorted_texts = df.select(key, *order, text.alias("_text")).repartition(key).sortWithinPartitions(key, *order)
    return sorted_texts.select(key, "_text").mapInArrow(
        lambda batches: record_batches(digests(batches), schema), f"`{key}` {kind}, sha256 string")
