"""Packing documents into as few training sequences as possible.

Documents that are longer than a sequence are cut into full sequences and one
shorter first piece.  The other pieces are packed group by group, in two steps:

1. Martello and Toth's reduction.  For a piece, a set of at most two others is
   sought that dominates every other way to fill up its sequence: whatever else
   a packing puts beside the piece can trade places with the set without
   needing more sequences.  Such a sequence is fixed for good.
2. The pieces that remain go, longest first, into the sequence that they fill
   best.

Pieces of one length are interchangeable, so both steps work on lengths and how
often each occurs.  A group holds about GROUP_PIECES pieces drawn from the whole
corpus, however large that is, and wastes at most about one sequence.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.llm.encoding import Encoder, Vocabulary, load_vocabulary
from vizframe.llm.tables import read_corpus, record_batches, rows_of, saved

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_PIECES = 8192

CUT = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
    ("ids_crc32", pa.int64()), ("draw", pa.int64()), ("ids", pa.binary()),
])
CUT_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long, draw long, ids binary"
PLACED_DDL = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, "
              "ids binary")


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full sequences behind a first piece that may be shorter."""
    first = tokens % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, tokens, capacity))]


class Lengths:
    """How many pieces of each length are left to pack."""

    def __init__(self, lengths: Iterable[int]):
        self.counts = Counter(lengths)
        self.sizes = sorted(self.counts)

    def add(self, length: int, change: int) -> None:
        """Add or take away pieces; sizes keeps only lengths that are there."""
        before = self.counts[length]
        self.counts[length] = before + change
        if not before:
            self.sizes.insert(bisect_left(self.sizes, length), length)
        elif not before + change:
            self.sizes.pop(bisect_left(self.sizes, length))

    def smallest_sum(self, pieces: int) -> float:
        """Length of the so many shortest pieces together; infinite if there are fewer."""
        total = 0
        for size in self.sizes:
            taken = min(pieces, self.counts[size])
            total, pieces = total + taken * size, pieces - taken
            if not pieces:
                return total
        return float("inf")

    def longest_within(self, room: int) -> int:
        """The longest piece that fits, 0 if none does."""
        at = bisect_right(self.sizes, room)
        return self.sizes[at - 1] if at else 0

    def longest_pair(self, room: int) -> int:
        """The greatest sum of two pieces that fits, 0 if none does."""
        best, low, high = 0, 0, len(self.sizes) - 1
        while low <= high:
            total = self.sizes[low] + self.sizes[high]
            if total > room or low == high and self.counts[self.sizes[low]] < 2:
                high -= 1
            else:
                best, low = max(best, total), low + 1
        return best

    def longest_lesser(self, room: int) -> int:
        """Of all pairs that fit, the greatest length that the shorter of the two can have."""
        at = bisect_right(self.sizes, room // 2) - 1
        if at < 0:
            return 0
        size = self.sizes[at]
        if self.counts[size] > 1 or at + 1 < len(self.sizes) and size + self.sizes[at + 1] <= room:
            return size
        return self.sizes[at - 1] if at else 0


def dominating_set(longest: int, others: Lengths, capacity: int) -> tuple[int, ...] | None:
    """What dominates every other way to fill the sequence of a piece up, None if nothing of at most two pieces does."""
    room = capacity - longest
    partner = others.longest_within(room)
    if not partner:
        return ()
    # It takes all the room, or nothing fits beside it, or no two pieces together are longer.
    if partner == room or others.smallest_sum(2) > room:
        return (partner,)
    if others.smallest_sum(3) > room:
        if partner >= others.longest_pair(room):
            return (partner,)
        others.add(partner, -1)
        second = others.longest_within(room - partner)
        others.add(partner, 1)
        if second and second >= others.longest_lesser(room):
            return (partner, second)
    return None


def fixed_sequences(left: Lengths, capacity: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Lengths in a sequence, and how many such sequences, that some best packing has; they are taken out of `left`."""
    for longest in reversed(left.sizes.copy()):
        while left.counts[longest]:
            left.add(longest, -1)
            beside = dominating_set(longest, left, capacity)
            left.add(longest, 1)
            if beside is None:
                break
            together = (longest, *beside)
            # What dominates once does so again while pieces of these lengths last.
            times = min(left.counts[size] // need for size, need in Counter(together).items())
            for size in together:
                left.add(size, -times)
            yield together, times


def best_fit(left: Lengths, capacity: int) -> list[list[int]]:
    """Put pieces, longest first, into the sequence with the least room that suffices."""
    sequences: list[list[int]] = []
    open_by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set if a sequence has room r
    for size in reversed(left.sizes):
        for _ in range(left.counts[size]):
            enough = rooms >> size
            if enough:
                room = size + (enough & -enough).bit_length() - 1
                at = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms ^= 1 << room
            else:
                room, at = capacity, len(sequences)
                sequences.append([])
            sequences[at].append(size)
            if room > size:
                open_by_room[room - size].append(at)
                rooms |= 1 << room - size
    return sequences


def pack_lengths(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """The lengths in each sequence."""
    left = Lengths(lengths)
    fixed = [list(together) for together, times in fixed_sequences(left, capacity) for _ in range(times)]
    return fixed + best_fit(left, capacity)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given by its length."""
    waiting = defaultdict(list)
    for at, length in enumerate(lengths.tolist()):
        waiting[length].append(at)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, together in enumerate(pack_lengths(lengths.tolist(), capacity)):
        used = 0
        for length in together:
            at = waiting[length].pop()
            sequence[at], offset[at] = number, used
            used += length
    return sequence, offset


def pack_best_fit(docs: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                  keep_ids: bool = True, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place documents (doc_id, text) in as few sequences of at most `capacity` tokens as can be found.

    Every document is its token ids and end_id.  Returns a row per piece:
    doc_id, piece (from 0), start (its document's tokens before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers),
    sequence_id, offset (tokens before it in its sequence) and, with keep_ids,
    those ids.

    A missing text is an empty one.  Rows without a doc_id, and rows that
    repeat one, are packed as documents of their own.  Other columns are
    ignored.  No documents give no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        encoder, end, seen = Encoder(shared.value), end_id.to_bytes(4, "little"), 0
        task = TaskContext.get().partitionId()
        for doc_id, text in rows_of(batches):
            ids = encoder.encode(text) + end
            for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                own, seen = ids[4 * start:4 * (start + length)], seen + 1
                # Groups are drawn by row, so that equal documents and missing ids spread over all of them.
                draw = zlib.crc32(f"{task}:{seen}".encode())
                yield doc_id, piece, start, length, zlib.crc32(own), draw, own if keep_ids else None

    def packed(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        order = [(c, "ascending") for c in ("length", "doc_id", "start", "ids_crc32", "draw")]
        group = group.sort_by(order)
        sequence, offset = place(group["length"].to_numpy(), capacity)
        columns = {name: group[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")}
        return pa.table(columns | {"sequence_id": (key[0].as_py() << 32) + sequence, "offset": offset,
                                   "ids": group["ids"]})

    cuts = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: record_batches(pieces(batches), CUT), CUT_DDL), "cut-documents")
    groups = cuts.count() // group_pieces + 1
    out = cuts.withColumn("group", F.col("draw") % groups).groupBy("group").applyInArrow(packed, PLACED_DDL)
    return out if keep_ids else out.drop("ids")


def fewest_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when all share as few sequences of 2048 tokens as possible."""
    return pack_best_fit(read_corpus(spark, folder), load_vocabulary(name="byte_bpe_50k.json"), keep_ids=False)
