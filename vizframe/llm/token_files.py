"""Token ids of a corpus in files that give fast access to short documents.

A file set is a folder with two Parquet tables.  `dictionary` has one row: the
zstandard dictionary, trained on serialized ids, and its SHA-256.  `blocks`
has rows of about a megabyte, in ascending order of doc_id: the ids of each
document compressed separately with the dictionary, one behind the other, and
an index of where each one ends.  A block names the dictionary it needs.
Parquet keeps the range of doc_ids of each row group, so reading one document
touches few blocks and unpacks nothing but that document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vizframe.llm.encoding import Encoder, Vocabulary, load_vocabulary
from vizframe.llm.tables import one_in, read_corpus, record_batches, sample_step
from vizframe.sources.workspace import new_run_dir

END_ID = 2
BLOCK_BYTES = 1 << 20
DICTIONARY_BYTES = 1 << 16
DICTIONARY_DOCUMENTS = 1000
# Of a sampled document, the dictionary sees at most so many serialized bytes, from a place set by its content.
DICTIONARY_SLICE = 4096

BLOCKS = pa.schema([
    ("shard", pa.int32()), ("tokens_before", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("dictionary", pa.string()), ("id_bytes", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("token_counts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary()),
])
BLOCKS_DDL = ("shard int, tokens_before long, first_id long, last_id long, dictionary string, id_bytes int, "
              "doc_ids array<long>, token_counts array<long>, ends array<long>, payload binary")


def narrow(ids: bytes, id_bytes: int) -> bytes:
    """Serialized 32-bit ids in so many bytes each."""
    return ids if id_bytes == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def widen(ids: bytes, id_bytes: int) -> bytes:
    return ids if id_bytes == 4 else np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def compression_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for serialized ids; their last bytes if there are too few to train one, which works as well."""
    if not samples:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def write_token_files(docs: DataFrame, vocabulary: Vocabulary, path: str, end_id: int = END_ID) -> str:
    """Write the token ids of documents (doc_id, text), each followed by end_id, to a new folder `path`.

    A missing text is an empty one.  Rows that share a doc_id stay separate, in
    the order of their texts; rows without one come first.  Other columns are
    ignored.  No documents give empty tables.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    id_bytes, end = vocabulary.id_bytes, end_id.to_bytes(4, "little")

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                ids = narrow(encoder.encode(text) + end, id_bytes)
                at = len(ids) * 7919 % max(1, len(ids) - DICTIONARY_SLICE) // id_bytes * id_bytes
                yield pa.RecordBatch.from_pydict({"ids": pa.array([ids[at:at + DICTIONARY_SLICE]], pa.binary())})

    sample = docs.where(one_in(F.col("doc_id"), sample_step(docs.count(), DICTIONARY_DOCUMENTS)))
    content = train_dictionary([bytes(r.ids) for r in sample.select("text").mapInArrow(slices, "ids binary").collect()])
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, bytearray(content))], "dictionary string, content binary").coalesce(1) \
        .write.parquet(os.path.join(path, "dictionary"))

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        encoder, shard, before = Encoder(shared.value), TaskContext.get().partitionId(), 0
        packer = zstandard.ZstdCompressor(level=3, dict_data=compression_dictionary(content), write_dict_id=False)
        doc_ids, counts, ends, payload = [], [], [], bytearray()

        def block() -> tuple:
            known = [i for i in doc_ids if i is not None]
            return (shard, before, min(known, default=None), max(known, default=None), name, id_bytes,
                    doc_ids, counts, ends, bytes(payload))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text) + end
                payload += packer.compress(narrow(ids, id_bytes))
                doc_ids.append(doc_id)
                counts.append(len(ids) // 4)
                ends.append(len(payload))
                if len(payload) >= BLOCK_BYTES:
                    yield block()
                    before += sum(counts)
                    doc_ids, counts, ends, payload = [], [], [], bytearray()
        if doc_ids:
            yield block()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(lambda batches: record_batches(blocks(batches), BLOCKS, size=8), BLOCKS_DDL)
     .write.parquet(os.path.join(path, "blocks")))
    return path


def _unpacked(blocks: DataFrame, path: str, wanted: frozenset[int] | None = None) -> DataFrame:
    """doc_id, start, ids of the documents in blocks (all, or the wanted); the blocks have a column `start`."""
    dictionaries = blocks.sparkSession.read.parquet(os.path.join(path, "dictionary")).collect()
    contents = {r.dictionary: bytes(r.content) for r in dictionaries}
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        unpackers = {n: zstandard.ZstdDecompressor(dict_data=compression_dictionary(c)) for n, c in contents.items()}
        for batch in batches:
            for start, name, id_bytes, doc_ids, counts, ends, payload in zip(*(c.to_pylist() for c in batch.columns)):
                begin = 0
                for doc_id, count, end in zip(doc_ids, counts, ends):
                    if wanted is None or doc_id in wanted:
                        yield doc_id, start, widen(unpackers[name].decompress(payload[begin:end]), id_bytes)
                    begin, start = end, start + count

    columns = blocks.select("start", "dictionary", "id_bytes", "doc_ids", "token_counts", "ends", "payload")
    return columns.mapInArrow(lambda batches: record_batches(documents(batches), schema, size=256),
                              "doc_id long, start long, ids binary")


def _with_starts(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with `start`, the number of tokens in all blocks before them."""
    blocks = spark.read.schema(BLOCKS_DDL).parquet(os.path.join(path, "blocks"))
    tokens = F.aggregate("token_counts", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row per shard, of which there are as many as the writing job had tasks.
    shards = blocks.groupBy("shard").agg(F.max(F.col("tokens_before") + tokens).alias("tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    return blocks.join(F.broadcast(offsets), "shard").withColumn("start", F.col("offset") + F.col("tokens_before"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start (tokens of all documents before it), ids (32-bit, little-endian)."""
    return _unpacked(_with_starts(spark, path), path)


def read_documents(spark: SparkSession, path: str, doc_ids: Iterable[int]) -> DataFrame:
    """doc_id, start and ids of a few documents, unpacking only those."""
    wanted = frozenset(doc_ids)
    within = F.lit(False)
    for i in wanted:
        within = within | F.lit(i).between(F.col("first_id"), F.col("last_id"))
    return _unpacked(_with_starts(spark, path).where(within), path, wanted)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, read them back, and list place, length and checksum of each."""
    path = write_token_files(read_corpus(spark, folder), load_vocabulary(name="word_bpe_49k.json"),
                             new_run_dir(spark, "token-files"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
