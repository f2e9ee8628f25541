"""Counting the tokens of every document without a shuffle of words.

A map-side lookup in two tiers: the token counts of frequent pieces of text
(words with the space before them, numbers, punctuation) go to every worker as
one compact table; all other pieces are encoded once by each worker and kept
in its cache.  The frequent pieces come from a sample of the documents.  They
affect only the speed: a piece has the same count in either tier.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.llm.encoding import PLAIN, Cache, Encoder, Vocabulary, load_vocabulary
from vizframe.llm.tables import one_in, read_corpus, sample_step

SAMPLED_DOCUMENTS = 4000
FREQUENT_PIECES = 50_000
LIMIT_TOKENS = 1024


class Frequent(dict):
    """Token counts of frequent pieces; others come from `rest`."""

    rest: Cache

    def __missing__(self, piece: str) -> int:
        return self.rest[piece]


def frequent_pieces(docs: DataFrame, vocabulary: Vocabulary, sampled: int = SAMPLED_DOCUMENTS,
                    kept: int = FREQUENT_PIECES) -> dict[str, int]:
    """Token counts of the most frequent pieces in about `sampled` documents, at most `kept`."""
    sample = docs.where(one_in(F.col("doc_id"), sample_step(docs.count(), sampled)))
    words = sample.select(F.explode(F.regexp_extract_all("text", F.lit(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+|[.,\n]+"), F.lit(0)))
                          .alias("piece"))
    rows = words.groupBy("piece").count().orderBy(F.desc("count"), "piece").limit(kept).collect()
    encoder = Encoder(vocabulary)
    return {r.piece: len(encoder.encode(r.piece)) // 4 for r in rows if encoder.split(r.piece) == [r.piece]}


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8) and n_tokens (as the tokenizer gives them) of documents (doc_id, text).

    A missing text counts as an empty one, with no tokens.  Every row gives a
    row, also without a doc_id or with a repeated one.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, frequent_pieces(docs, vocabulary)))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, common = shared.value
        encoder, lengths = Encoder(vocabulary), Frequent(common)
        lengths.rest = Cache(lambda piece: len(encoder._piece(piece)) // 4)

        def tokens(text: str) -> int:
            if PLAIN.fullmatch(text) and not encoder.whole(text):
                return sum(map(lengths.__getitem__, encoder.split(text)))
            return len(encoder.encode(text)) // 4

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                                              pa.array([tokens(t) for t in texts], pa.int64())], schema=schema)

    return docs.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counts = count_tokens(read_corpus(spark, folder), load_vocabulary(name="byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT_TOKENS)
