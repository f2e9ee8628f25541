"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained on labelled texts.  Both hold the words
that are common in all texts; the toxic one also holds the words that tell toxic
texts from others.  A window of text (a word with the spaces around it) that
comes out clearly shorter with the toxic dictionary is a hit.  Parts of words
match too, so other endings and compounds of an insult are found.  Windows are
compressed with two repeats: a match costs some fixed bytes, which otherwise
hide that a short word is in a dictionary.

How telling a word must be to enter the toxic dictionary, how much shorter a hit
must be, and what a number of hits in a text of so many windows means, is
calibrated on labelled texts that the dictionaries have not seen.

The classifier learns from a bounded sample of the labelled rows; every text is
scored as a whole.  Windows repeat, so each task compresses a window only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vizframe.llm.encoding import Cache
from vizframe.llm.tables import one_in, read_corpus, sample_step, saved

# At most about so many labelled rows train the classifier.
LABELLED_ROWS = 16_000
# So many words that are common in all texts are in both dictionaries.
COMMON_WORDS = 1500
# A word tells toxic texts from others by its log-likelihood ratio, and by how much more frequent it is in them;
# calibration picks one of these limits of the first.
LEAST_EVIDENCE = (20.0, 12.0, 8.0)
LEAST_RATIO = 4.0
MARGINS = range(1, 9)
# Search that finds matches of four bytes anywhere in a dictionary.
SEARCH = {"window_log": 17, "chain_log": 17, "hash_log": 17, "search_log": 6, "min_match": 4,
          "strategy": zstandard.STRATEGY_GREEDY, "write_content_size": False, "write_dict_id": False}

WINDOW = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the bytes by which a hit is shorter, and the weights of (1, log hits, log windows if any is a hit)."""

    toxic: bytes
    ordinary: bytes
    margin: int
    weights: tuple[float, float, float]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if content else None
    return zstandard.ZstdCompressor(dict_data=dictionary,
                                    compression_params=zstandard.ZstdCompressionParameters(**SEARCH))


def gains(toxic: bytes, ordinary: bytes) -> Cache:
    """By how many bytes the toxic dictionary makes a window (a word) shorter than the ordinary one does."""
    with_toxic, with_ordinary = _compressor(toxic), _compressor(ordinary)

    def gain(word: str) -> int:
        window = f" {word} {word} {word} ".encode()
        return len(with_ordinary.compress(window)) - len(with_toxic.compress(window))

    return Cache(gain)


def windows(text: str | None) -> list[str]:
    return WINDOW.findall((text or "").lower())


def typical_words(sample: DataFrame) -> tuple[list[tuple[str, float]], list[str]]:
    """Words that tell toxic texts from others, with their evidence, and the most common other words.

    Both come from the bounded sample of labelled texts, the best first.
    """
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    words = sample.select("toxic", F.explode(F.array_distinct(
        F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")).where("word != ''")
    share, others = ((F.col(f"n{c}") + 0.5) / (totals.get(c, 0) + 1) for c in (1, 0))
    counts = saved(words.groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("n1"), F.count_if(F.col("toxic") == 0).alias("n0")).withColumn(
        "evidence", F.when(share >= LEAST_RATIO * others, F.col("n1") * F.log(share / others)).otherwise(0.0)),
        "word-counts")
    telling = F.col("evidence") >= min(LEAST_EVIDENCE)
    common = counts.where(~telling).orderBy((F.col("n1") + F.col("n0")).desc(), "word").limit(COMMON_WORDS)
    return ([(r.word, r.evidence) for r in counts.where(telling).orderBy(F.desc("evidence"), "word").collect()],
            [r.word for r in common.collect()])


def train_dictionary(words: list[str]) -> bytes:
    """A zstandard dictionary of words, the first of them last, where matches are cheapest.

    The library's own trainer wants long samples and leaves most single words
    out.  The last bytes of a dictionary are never matched, so they hold no word.
    """
    return b"".join(f" {word} ".encode() for word in reversed(words)) + b"\n" * 16 if words else b""


def fit_weights(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a slightly damped logistic regression by Newton's method, and their log-likelihood."""
    weights = np.zeros(features.shape[1])
    damping = np.diag([1e-6, *[1e-2] * (features.shape[1] - 1)])
    for _ in range(40):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) - damping @ weights
        bend = (features * (chance * (1 - chance))[:, None]).T @ features + damping + 1e-9 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(bend, slope), -4, 4)
    chance = np.clip(1 / (1 + np.exp(-np.clip(features @ weights, -30, 30))), 1e-9, 1 - 1e-9)
    return weights, float(np.log(np.where(labels == 1, chance, 1 - chance)).sum())


def _features(hits: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The length of a text counts only beside hits, so that it never decides alone."""
    return np.stack([np.ones(len(hits)), np.log1p(hits), np.where(hits > 0, np.log1p(total), 0)], axis=1)


def passage_key(text: Column) -> Column:
    """One sentence of a text, as a number: the one with the least hash.  Near copies of a text mostly share it."""
    sentences = F.filter(F.split(text, r"[.\n]"), lambda s: F.length(s) >= 30)
    return F.coalesce(F.array_min(F.transform(sentences, lambda s: F.xxhash64(s))), F.xxhash64(text))


def train_model(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic: 0 or 1), from about `rows` labelled rows.

    Rows with other or missing labels or without text are left out.  Without
    labelled rows of both classes, or words that tell them apart, every text gets the share of toxic rows.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Bounded by `rows`, whatever the number of labels.
    chosen = known.where(one_in(F.col("doc_id"), sample_step(known.count(), rows)))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    # Of copies and near copies one is enough; many would make the words of one text look typical.
    # It is the one with the smallest doc_id, so that every run learns from the same texts.
    sample = saved(texts.join(F.broadcast(chosen), "doc_id").groupBy(passage_key(F.col("text")).alias("passage"))
                   .agg(F.min(F.struct("doc_id", "toxic", "text")).alias("first")).select("passage", "first.*"),
                   "labelled-texts")
    calibrates = F.pmod(F.col("passage"), F.lit(3)) == 0
    telling, common = typical_words(sample.where(~calibrates))
    ordinary = train_dictionary(common)
    choices = [train_dictionary([word for word, evidence in telling if evidence >= least] + common)
               for least in LEAST_EVIDENCE]

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = [gains(toxic, ordinary) for toxic in choices]

        def hits(words: list[str]) -> list[int]:
            found = [np.fromiter(map(g.__getitem__, words), int, len(words)) for g in gain]
            return [int((own >= margin).sum()) for own in found for margin in MARGINS]

        for batch in batches:
            # One text at a time: the words of a whole batch would take many times its size.
            rows = [(hits(words), len(words)) for words in map(windows, batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_pydict({
                "hits": pa.array([r[0] for r in rows], pa.list_(pa.int64())),
                "total": pa.array([r[1] for r in rows], pa.int64()), "toxic": batch.column(1)})

    seen = sample.where(calibrates).select("text", "toxic").mapInArrow(
        counted, "hits array<long>, total long, toxic int").collect()
    truth = np.array([r.toxic for r in seen], float)
    hits, total = np.array([r.hits for r in seen], float), np.array([r.total for r in seen], float)
    fits = [fit_weights(_features(own, total), truth) for own in hits.T] if len(set(truth)) == 2 else []
    # Only a fit in which hits speak for toxicity is one.
    useful = [i for i, (weights, _) in enumerate(fits) if weights[1] > 0]
    if not useful:
        share = np.clip(truth.mean() if seen else 0.0, 1e-6, 1 - 1e-6)
        return ToxicityModel(b"", b"", MARGINS[0], (float(np.log(share / (1 - share))), 0.0, 0.0))
    best = max(useful, key=lambda i: fits[i][1])
    return ToxicityModel(choices[best // len(MARGINS)], ordinary, MARGINS[best % len(MARGINS)],
                         tuple(fits[best][0].tolist()))


def score_texts(model: ToxicityModel, texts: Iterable[str | None], hit: Cache) -> np.ndarray:
    """Chance of each text being toxic; hit tells whether a window is one."""
    counts = np.array([(sum(map(hit.__getitem__, words)), len(words)) for words in map(windows, texts)], float)
    sums = _features(*counts.reshape(-1, 2).T) @ np.array(model.weights)
    return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """docs and a column `name`: the chance (0 to 1) that `text` is toxic.

    Missing and empty texts get a score like any text without hits.  Every row
    is kept, with all its columns; a column that is already called `name` is replaced.
    """
    docs = docs.drop(name)
    at = docs.columns.index("text")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains(model.toxic, model.ordinary)
        hit = Cache(lambda word: gain.make(word) >= model.margin)
        for batch in batches:
            scores = pa.array(score_texts(model, batch.column(at).to_pylist(), hit), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField(name, DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """Whether a labelled document is kept from training, to measure the scores: a fifth, by checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out fifth of the labels."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    labels = read_corpus(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = with_toxicity(docs, train_model(docs, labels), "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
