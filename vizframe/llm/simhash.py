"""Near-duplicate texts by SimHash fingerprints.

Each text gets 64 bits, by majority over the hashes of its word shingles;
texts whose fingerprints differ in few bits are near copies.  To find all such
pairs without comparing everything:

- Equal fingerprints are one node.
- The bits are cut into two more blocks than may differ, so two near
  fingerprints agree on two whole blocks at least.  Only fingerprints that
  agree on two blocks meet.
- There, a pivot table holds the distances of each fingerprint to reference
  fingerprints.  A pair whose distances to one reference differ by more than
  the limit cannot be near (triangle inequality); only others are compared.
- A fingerprint that is linked to its group's component is not compared again,
  so a group of near copies costs little more than one pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.llm.components import components
from vizframe.llm.tables import read_corpus, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
PIVOTS = 16
# A larger group of fingerprints that agree on two blocks is dealt out to several tasks.
GROUP_ROWS = 50_000
# Groups up to this size are compared all at once.
SMALL_GROUP = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles (repeats included), as a signed number.

    Words are separated by ASCII white space and compared without the case of
    A to Z.  A text of fewer words is one shingle; one without words has 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    begins = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(begins, ends[size - 1:].tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long) of every document (doc_id, text)."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(hashed, "doc_id long, fingerprint long")


def block_masks(max_bits: int) -> list[int]:
    """Masks (as signed numbers) of all pairs of blocks, for max_bits + 2 blocks of the 64 bits."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def pivot_table(prints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Hamming distances of fingerprints (rows) to the reference fingerprints (columns)."""
    return np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)


def near(prints: np.ndarray, table: np.ndarray, a, b, max_bits: int) -> np.ndarray:
    """Which of the pairs a, b (positions) are near: by the pivot table first, then by their bits."""
    kept = np.flatnonzero(np.abs(table[a] - table[b]).max(axis=1) <= max_bits)
    out = np.zeros(len(table[b]), bool)
    left, right = (x[kept] if np.ndim(x) else x for x in (a, b))
    out[kept] = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
    return out


def group_links(nodes: np.ndarray, prints: np.ndarray, table: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links (node, smallest node) of each component within one group, whose nodes ascend."""
    left = np.arange(len(nodes))
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            found = near(prints, table, reached.pop(), left, max_bits)
            if found.any():
                reached.extend(left[found])
                yield np.stack([nodes[left[found]], np.full(found.sum(), nodes[root])])
                left = left[~found]


def links_of_groups(group: np.ndarray, nodes: np.ndarray, prints: np.ndarray, pivots: np.ndarray,
                    max_bits: int) -> Iterator[np.ndarray]:
    """Links within each run of equal values of `group`."""
    begins = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[begins, len(group)])
    size_of = np.repeat(sizes, sizes)
    shared = np.flatnonzero(size_of > 1)
    table = np.zeros((len(group), len(pivots)), np.int8)
    table[shared] = pivot_table(prints[shared], pivots)
    small = (size_of > 1) & (size_of <= SMALL_GROUP)
    for step in range(1, SMALL_GROUP):
        a = np.flatnonzero(small[:-step] & (group[step:] == group[:-step]))
        if len(a):
            a = a[near(prints, table, a, a + step, max_bits)]
            yield np.stack([nodes[a + step], nodes[a]])
    for at, size in zip(begins[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        own = slice(at, at + size)
        yield from group_links(nodes[own], prints[own], table[own], max_bits)


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links a, b that join all nodes (node, fingerprint; each fingerprint once) within max_bits of each other.

    Not every near pair has a link of its own, but its nodes are connected.
    """
    masks = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in block_masks(max_bits)])
    banded = nodes.select("node", "fingerprint", F.posexplode(masks).alias("band", "bits"))
    # Groups above group_rows are cut into parts, and each pair of parts meets in a group of its own.
    large = (banded.groupBy("band", "bits").count().where(F.col("count") > group_rows)
             .select("band", "bits", F.ceil(2 * F.col("count") / group_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    pairs = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(others, lambda i: F.least(i, part) * F.col("parts") + F.greatest(i, part)))
    grouped = (banded.join(large, ["band", "bits"], "left")
               .select("node", "fingerprint", "band", "bits", F.explode(pairs).alias("pair"))
               .select("node", "fingerprint", F.xxhash64("band", "bits", "pair").alias("group")))
    pivots = np.random.default_rng(HASH_SEED).integers(0, 1 << 64, PIVOTS, dtype=np.uint64)
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            # The last group may go on in the next batch.
            complete = int(np.searchsorted(held[0], held[0][-1])) if held.size else 0
            if complete:
                yield from emitted(held[:, :complete])
                held = held[:, complete:]
        if held.size:
            yield from emitted(held)

    def emitted(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = list(links_of_groups(rows[0], rows[1], rows[2].view(np.uint64), pivots, max_bits))
        if found:
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=schema)

    return (grouped.select("group", "node", "fingerprint").repartition("group")
            .sortWithinPartitions("group", "node").mapInArrow(linked, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of documents (doc_id, text).

    component_id is the smallest doc_id that a document reaches over links
    between fingerprints at most max_bits apart, itself included.  A missing
    text is an empty one: texts without words have fingerprint 0 and are linked
    like any other.  Every row gives a row, also when doc_ids repeat; a row
    without a doc_id takes the component of its fingerprint, which is null if
    only such rows have it.  Other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    # A doc_id that repeats with different texts joins their fingerprints: they are one document.
    known = nodes.where(F.col("node").isNotNull())
    roots = components(near_links(known, max_bits))
    classes = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, as 16 hexadecimal digits, and the group of near copies it belongs to."""
    found = near_duplicates(read_corpus(spark, folder))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
