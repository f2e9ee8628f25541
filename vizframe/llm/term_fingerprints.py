"""Document fingerprints from terms of medium rarity (I-Match).

Terms that are in many documents say little about one, and terms that are in
hardly any are often typing errors; only terms within a band of inverse
document frequency count.  A fingerprint hashes the sorted distinct terms of a
document once for each of several random subsets of that lexicon.  Equal texts
have equal fingerprints, and the share of equal hashes tells how alike two
documents are: a subset that misses all edited terms keeps its hash.

Subsets come at several densities, so that short and long texts alike have
some that hold about one of their terms.  Two fingerprints are compared at the
sparsest density at which half of the subsets hold a term of either.

The lexicon is a table of hashed terms of fixed size.  Document frequencies
are counted over all documents, and the band is a bitmap that every task can hold.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vizframe.llm.encoding import Cache
from vizframe.llm.tables import read_corpus, record_batches, saved

LEXICON_SIZE = 1 << 21
# Counts travel in slices of the lexicon.
SLICE = 1 << 16
# The band, as inverse document frequency log(documents / documents with the term).
LEAST_IDF = math.log(1 / 0.1)
MOST_IDF = math.log(1 / 0.0002)
SUBSETS = 24
DENSITIES = 5
SEED = 29
TERM = re.compile(r"[^\W_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def term_hashes() -> Cache:
    return Cache(lambda term: xxhash.xxh64_intdigest(term, SEED))


def terms(text: str, hashed: Cache) -> np.ndarray:
    """The sorted distinct terms of a text, as hashes."""
    found = set(TERM.findall(text.lower()))
    return np.sort(np.fromiter(map(hashed.__getitem__, found), np.uint64, len(found)))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def fingerprint(found: np.ndarray, band: np.ndarray) -> np.ndarray:
    """16-bit hashes of a document's terms in each subset, by density; 0 where a subset has none of them.

    A document without terms in the band is known by all of its terms.
    """
    kept = found[band[(found % np.uint64(LEXICON_SIZE)).astype(np.int64)]]
    own = kept if len(kept) else found
    out = np.zeros((DENSITIES, SUBSETS), np.uint16)
    draw = mixed(own)
    subset, rank = (draw % np.uint64(SUBSETS)).astype(np.int64), draw // np.uint64(SUBSETS)
    # By subset; within each, the terms stay sorted and are hashed with their places.
    order = np.argsort(subset, kind="stable")
    own, subset, rank = own[order], subset[order], rank[order]
    for density in range(DENSITIES):
        if density:
            # Each density keeps a quarter of the terms of the one before.
            kept = rank % np.uint64(4 ** density) == 0
            own, subset, rank = own[kept], subset[kept], rank[kept]
        if not len(own):
            break
        begins = np.flatnonzero(np.r_[True, subset[1:] != subset[:-1]])
        place = np.arange(len(own)) - np.repeat(begins, np.diff(np.r_[begins, len(own)]))
        sums = np.add.reduceat(mixed(own ^ mixed(place.astype(np.uint64) + _MIX)), begins)
        out[density, subset[begins]] = mixed(sums) % np.uint64(0xFFFF) + np.uint64(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal hashes (0 to 1) among the subsets that hold a term of either document; 1 if neither has any."""
    for density in range(DENSITIES - 1, -1, -1):
        used = (a[density] != 0) | (b[density] != 0)
        if used.sum() * 2 >= SUBSETS or density == 0:
            return float((a[density][used] == b[density][used]).mean()) if used.any() else 1.0
    return 1.0


def lexicon_band(docs: DataFrame) -> np.ndarray:
    """Which places of the lexicon hold terms within the band, counted over all documents (text)."""
    schema = pa.schema([("slice", pa.int32()), ("counts", pa.binary()), ("documents", pa.int64())])
    ddl = "slice int, counts binary, documents long"

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        counts, hashed, documents = np.zeros(LEXICON_SIZE, np.int64), term_hashes(), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                places = np.unique((terms(text or "", hashed) % np.uint64(LEXICON_SIZE)).astype(np.int64))
                counts[places] += 1
                documents += 1
        if documents:
            for at in range(0, LEXICON_SIZE, SLICE):
                yield at // SLICE, counts[at:at + SLICE].astype("<u4").tobytes(), documents

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        sums: dict[int, list] = {}
        for batch in batches:
            for at, counts, documents in zip(*(c.to_pylist() for c in batch.columns)):
                own = sums.setdefault(at, [np.zeros(SLICE, np.int64), 0])
                own[0] += np.frombuffer(counts, "<u4")
                own[1] += documents
        for at, (counts, documents) in sums.items():
            idf = np.log(documents / np.maximum(counts, 1))
            within = (counts > 0) & (idf >= LEAST_IDF) & (idf <= MOST_IDF)
            yield at, np.packbits(within).tobytes(), documents

    rows = (docs.select(F.col("text").cast("string"))
            .mapInArrow(lambda b: record_batches(counted(b), schema, size=8), ddl).repartition("slice")
            .mapInArrow(lambda b: record_batches(summed(b), schema), ddl).collect())
    band = np.zeros(LEXICON_SIZE, bool)
    for r in rows:
        band[r.slice * SLICE:(r.slice + 1) * SLICE] = np.unpackbits(np.frombuffer(r.counts, np.uint8)).astype(bool)
    return band


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document (doc_id, text), an edit of it, and compare them.

    The edit replaces the last half of the text (rounded down) by the beginning
    of the next document in ascending order of doc_id; the first follows the
    last.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (likeness to the edited text
    and to the next document).

    A missing text is an empty one.  Rows that share a doc_id follow each other
    in the order of their texts, rows without one come first.  A single
    document is its own next one.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    band = docs.sparkSession.sparkContext.broadcast(np.packbits(lexicon_band(docs)))
    ddl = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
    fields = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
              ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
              ("near_next", pa.float64())]
    # The first text of each range, and the last with its doc_id, are paired with those of other ranges later.
    ends = [("range", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())]

    def printer():
        within, hashed = np.unpackbits(band.value).astype(bool), term_hashes()
        return lambda text: fingerprint(terms(text, hashed), within)

    def row(doc_id, text, own, following, of_following, print_of) -> tuple:
        edited = _edited(text, following)
        of_edited = print_of(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own.astype(">u2").tobytes().hex(),
                of_edited.astype(">u2").tobytes().hex(), likeness(own, of_edited), likeness(own, of_following))

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        print_of, last, part = printer(), None, TaskContext.get().partitionId()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = print_of(text)
                if last is None:
                    yield (*[None] * len(fields), part, text, None)
                else:
                    yield (*row(*last, text, own, print_of), None, None, None)
                last = (doc_id, text, own)
        if last is not None:
            yield (last[0], *[None] * (len(fields) - 1), part, None, last[1])

    def across(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        print_of = printer()
        for batch in batches:
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns)):
                yield row(doc_id, text, print_of(text), following, print_of(following), print_of)

    found = saved(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda b: record_batches(neighbours(b), pa.schema([*fields, *ends]), size=512),
        f"{ddl}, range int, first_text string, last_text string"), "term-fingerprints")
    firsts = found.where("first_text is not null").select("range", "first_text")
    lasts = found.where("last_text is not null").select("doc_id", "last_text", F.col("range").alias("ends"))
    # One row per range, without texts.
    numbers = Window.orderBy("range")
    after = firsts.select(F.col("range").alias("ends"), F.coalesce(
        F.lead("range").over(numbers), F.min("range").over(Window.partitionBy())).alias("range"))
    pairs = lasts.join(after, "ends").join(firsts, "range").select("doc_id", "last_text", "first_text")
    return found.where("range is null").select(*[name for name, _ in fields]).unionByName(
        pairs.mapInArrow(lambda b: record_batches(across(b), pa.schema(fields), size=512), ddl))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return compare_with_next(read_corpus(spark, folder))
