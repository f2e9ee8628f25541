"""Packing documents into training sequences of one length with little padding.

Harmonic packing: a piece of at most 1/k of a sequence, but more than 1/(k+1),
belongs to class k, and every sequence of that class takes exactly k pieces.
No task needs to know what others pack.  A document whose length would leave
much of its slot empty is cut: a part that fills a slot exactly, and a rest.

Each task leaves at most k - 1 pieces of class k over.  They are packed the
same way again, gathered by class; what then remains (fewer pieces than one
sequence of each class takes) goes into the first sequence with room, longest
pieces first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.llm.encoding import Encoder, Vocabulary, load_vocabulary
from vizframe.llm.tables import read_corpus, record_batches, saved

SEQUENCE_TOKENS = 2048
END_ID = 1
# A piece may leave this share of its slot empty before it is cut.
SLACK = 0.03
# Shorter rests are never cut again.
SHORTEST_CUT = 64

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("per_sequence", pa.int32()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("ids", pa.binary()),
])
PIECES_DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, per_sequence int, "
              "sequence_id long, offset long, ids binary")


def classes(capacity: int) -> list[int]:
    """How many pieces a sequence of each class takes: 1 to 64, then doubling, so that few sequences stay open."""
    counts = [k for k in range(1, 65) if k <= capacity]
    while counts[-1] * 2 <= capacity:
        counts.append(counts[-1] * 2)
    return counts


def cut_lengths(tokens: int, capacity: int, counts: list[int]) -> list[tuple[int, int]]:
    """(length, class) of each piece of a document of so many tokens, in order."""
    pieces, rest = [(capacity, 1)] * (tokens // capacity), tokens % capacity
    while rest:
        at = bisect_right(counts, capacity // rest) - 1
        slot = capacity // counts[at]
        if rest <= SHORTEST_CUT or slot - rest <= SLACK * slot:
            pieces.append((rest, counts[at]))
            break
        smaller = next(k for k in counts[at:] if capacity // k <= rest)
        pieces.append((capacity // smaller, smaller))
        rest -= capacity // smaller
    return pieces


def fill(pieces: Iterable[tuple], first_sequence: int) -> Iterator[tuple]:
    """Put pieces (rows of PIECES) into full sequences; those left over come last, without a sequence."""
    waiting, sequence = defaultdict(list), first_sequence
    for piece in pieces:
        group = waiting[piece[5]]
        group.append(piece)
        if len(group) == piece[5]:
            yield from placed(group, sequence)
            sequence += 1
            waiting[piece[5]] = []
    for group in waiting.values():
        yield from group


def placed(group: list[tuple], sequence: int) -> Iterator[tuple]:
    """The pieces of one sequence, one behind the other."""
    offset = 0
    for piece in group:
        yield (*piece[:6], sequence, offset, piece[8])
        offset += piece[2]


def fill_first_fit(pieces: list[tuple], capacity: int, first_sequence: int) -> Iterator[tuple]:
    """Put a few pieces into the first sequence with room, longest first."""
    groups: list[list[tuple]] = []
    room: list[int] = []
    for piece in sorted(pieces, key=lambda p: (-p[2], p[0] is None, p[0] or 0, p[1])):
        at = next((i for i, free in enumerate(room) if free >= piece[2]), len(room))
        if at == len(room):
            groups.append([])
            room.append(capacity)
        groups[at].append(piece)
        room[at] -= piece[2]
    for i, group in enumerate(groups):
        yield from placed(group, first_sequence + i)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _first_sequence(step: int) -> int:
    """Sequence numbers of one task of one step: no two tasks share any, and a repeated task gives the same."""
    return (step << 60) + (TaskContext.get().partitionId() << 36)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   keep_ids: bool = True) -> DataFrame:
    """Cut documents (doc_id, text) into pieces and place each in a sequence of at most `capacity` tokens.

    Every document is its token ids and end_id.  Returns a row per piece:
    doc_id, start (its document's tokens before it), length, ids_crc32 (of its
    ids as little-endian unsigned 32-bit integers), doc_tokens, sequence_id,
    offset (tokens before it in its sequence) and, with keep_ids, those ids.

    A missing text is an empty one.  Rows without a doc_id, and rows that
    repeat one, are packed as documents of their own.  Other columns are
    ignored.  No documents give no pieces.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    counts = classes(capacity)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        encoder, end = Encoder(shared.value), end_id.to_bytes(4, "little")
        for doc_id, text in _rows(batches):
            ids, start = encoder.encode(text) + end, 0
            for length, count in cut_lengths(len(ids) // 4, capacity, counts):
                own = ids[4 * start:4 * (start + length)]
                yield (doc_id, start, length, zlib.crc32(own), len(ids) // 4, count, None, None,
                       own if keep_ids else None)
                start += length

    def pack(batches):
        return record_batches(fill(pieces(batches), _first_sequence(0)), PIECES)

    def pack_again(batches):
        return record_batches(fill(_rows(batches), _first_sequence(1)), PIECES)

    def pack_rest(batches):
        return record_batches(fill_first_fit(list(_rows(batches)), capacity, _first_sequence(2)), PIECES)

    documents = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    first = saved(documents.mapInArrow(pack, PIECES_DDL), "packed")
    open_ = F.col("sequence_id").isNull()
    second = saved(first.where(open_).repartition("per_sequence")
                   .sortWithinPartitions("per_sequence", "doc_id", "start", "ids_crc32")
                   .mapInArrow(pack_again, PIECES_DDL), "packed-again")
    # At most one unfinished sequence of each class is left, however large the corpus.
    rest = second.where(open_).coalesce(1).mapInArrow(pack_rest, PIECES_DDL)
    out = first.where(~open_).unionByName(second.where(~open_)).unionByName(rest).drop("per_sequence")
    return out if keep_ids else out.drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(read_corpus(spark, folder), load_vocabulary(name="byte_bpe_50k.json"), keep_ids=False)
