"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder of tables).  run writes the
result of each as a Parquet table and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vizframe.llm.encoding import load_vocabulary
from vizframe.llm.mixing import WHITE_SPACE, mix_sources
from vizframe.llm.packing import pack_documents
from vizframe.llm.secrets import masked, with_secrets
from vizframe.llm.simhash import near_duplicates
from vizframe.llm.tables import free_name, read_corpus, saved
from vizframe.llm.toxicity import train_model, with_toxicity

# Documents with a higher chance of being toxic go.
MOST_TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a model that is trained on the labelled ones."""
    score = free_name(docs, "toxicity")
    model = train_model(docs, read_corpus(spark, folder, "labels"))
    return with_toxicity(docs, model, score).where(F.col(score) < MOST_TOXIC).drop(score)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """docs and a column `name` that numbers the rows; saved, so that a row keeps its number in all later steps."""
    return saved(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id.

    Only texts count: rows may share a doc_id or have none, which comes after all others.
    """
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), row).alias("order")
    first = rows.select(row, order).join(groups, row).groupBy("component_id").agg(F.min("order")[row].alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mark."""
    spans = free_name(docs, "spans")
    safe = with_secrets(docs, spans).withColumn("text", masked(F.col("text"), F.col(spans))).drop(spans)
    return safe.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else safe


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights: documents are left out, cut at block borders, or come twice.

    Each row is taken by itself, also if it shares its doc_id or has none.
    """
    parts, copy, row = (free_name(docs, name) for name in ("parts", "copy", "row"))
    every = numbered(docs, row)
    chosen = mix_sources(every, row).select(row, F.struct("size", "parts").alias(parts))
    rows = every.join(chosen, row)
    copies = rows.withColumn(copy, F.explode(F.array_distinct(F.col(parts)["parts"]["copy"])))
    own = F.filter(F.col(parts)["parts"], lambda p: p["copy"] == F.col(copy))
    complete = F.aggregate(own, F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["begin"]) == F.col(parts)["size"]
    # Words with the white space behind them, so that what is left of a text looks as before.
    words = F.regexp_extract_all("text", F.lit(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), F.lit(0))
    cut = F.aggregate(F.array(words), F.lit(""), lambda _, w: F.array_join(F.flatten(F.transform(
        own, lambda p: F.slice(w, (p["begin"] + 1).cast("int"), (p["end"] - p["begin"]).cast("int")))), ""))
    mixed = copies.withColumn("text", F.when(complete, F.col("text")).otherwise(cut)).select(*docs.columns)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else mixed


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of one length."""
    return pack_documents(docs, load_vocabulary(name="byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs
