"""Mixing sources to target weights.

The words of each source form one long stream, in an order set by a seed, and
the stream is cut into blocks of equally many words.  The mix is a row of shards
of SHARD_BLOCKS blocks each, apportioned by the Sainte-Laguë method: the next
block goes to the source with the highest quotient target / (2 * blocks so far
+ 1).  This gives every source a whole number of blocks in each shard, its
quota, so that each shard by itself is close to the targets.  Only then does a
seeded hash draw which blocks of its stream a source gives for its quotas.  A
source whose target exceeds its size gives every block once before any comes
again.  The last block that a source gives holds only the words that it still
lacks, so every source reaches its target, however small it is beside a block.

There are about MOST_BLOCKS blocks and up to three more for each source, whatever
the size of the corpus.  They and the sources are tables like any other, so there
may be as many sources as there are web sites.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vizframe.llm.tables import read_corpus, saved
from vizframe.operators.ranking import with_position

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 17
MOST_BLOCKS = 1 << 14
LEAST_BLOCK_WORDS = 256
SHARD_BLOCKS = 64
WHITE_SPACE = "\t\n\x0b\x0c\r "


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a missing text."""
    spaced = F.trim(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)))
    return F.when(F.coalesce(F.length(spaced), F.lit(0)) == 0, 0).otherwise(
        F.size(F.split(spaced, " +"))).cast("long")


def shared_level(weighted: DataFrame) -> float:
    """Words for each unit of weight that sources below their limit (`most`) get, so that the mix has its size.

    Sources that would get more than their limit stop there, and the others share the rest, until none is above.
    Only sums over all sources reach the driver.
    """
    wanted = (weighted.agg(F.sum("source_size")).first()[0] or 0) * SHARE
    level, full = -1.0, -1
    while True:
        stops = F.col("most") <= F.lit(level) * F.col("weight")
        sums = weighted.agg(F.count_if(stops).alias("full"), F.sum(F.when(stops, F.col("most"))).alias("taken"),
                            F.sum(F.when(~stops, F.col("weight"))).alias("weight")).first()
        if sums.full <= full or not sums.weight:
            return level
        level, full = (wanted - (sums.taken or 0.0)) / sums.weight, sums.full


def source_targets(sizes: DataFrame) -> DataFrame:
    """target (double) beside source and source_size: the words that the mix wants of each source.

    Sources in the order of their code points, the missing one last, weigh
    WEIGHTS in turn and share SHARE times all words.  No target exceeds
    MOST_REPEATS times its source's size; the others share what is left by
    weight.  The table has a row per source.
    """
    place = F.col("place") - 1
    weighted = with_position(sizes, [F.col("source").isNull(), F.col("source")], "place").select(
        "source", "source_size", (F.col("source_size") * float(MOST_REPEATS)).alias("most"),
        F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")).alias("weight"))
    target = F.least("most", F.lit(shared_level(weighted)) * F.col("weight"))
    return weighted.select("source", "source_size", target.alias("target"))


def whole(words: Column, block_words: int) -> Column:
    """Blocks that hold so many words."""
    return F.ceil(words / block_words).cast("long")


def shard_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """quota: the blocks that each source gives to each shard of the mix, by highest quotients.

    `first` counts the source's blocks in earlier shards; source_size and wanted (its target in whole words) come along.
    """
    size, wanted = F.col("source_size"), F.col("wanted")
    blocks = F.floor(wanted / size) * whole(size, block_words) + whole(wanted % size, block_words)
    seats = (targets.withColumn("wanted", F.round("target").cast("long")).where(wanted > 0)
             .select("source", "source_size", "wanted", "target",
                     F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("seat"))
             .withColumn("quotient", F.col("target") / (2 * F.col("seat") + 1)))
    order = [F.desc("quotient"), F.col("source").isNull(), F.col("source"), F.col("seat")]
    return (with_position(seats, order, "place")
            .groupBy(F.floor((F.col("place") - 1) / SHARD_BLOCKS).alias("shard"), "source", "source_size", "wanted")
            .agg(F.min("seat").alias("first"), F.count("*").alias("quota")))


def drawn_blocks(quotas: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """The blocks that fill the quotas: source, block (its place in the stream), words taken from its start, copy, shard.

    copy counts how often the mix has taken the whole source before.  The blocks of a source come in the order of a
    seeded hash, the short one at the end of its stream last.
    """
    blocks = targets.where("source_size > 0").select(
        F.col("source").alias("of"), (whole(F.col("source_size"), block_words) - 1).alias("last"),
        F.explode(F.sequence(F.lit(0).cast("long"), whole(F.col("source_size"), block_words) - 1)).alias("block"))
    # At most about MOST_BLOCKS rows for one source.
    draw = Window.partitionBy("of").orderBy(F.col("block") == F.col("last"), F.xxhash64(F.lit(SEED), "of", "block"), "block")
    drawn = blocks.select("of", "block", (F.row_number().over(draw) - 1).cast("long").alias("turn"))
    size, in_round = F.col("source_size"), whole(F.col("source_size"), block_words)
    seats = (quotas.withColumn("seat", F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1)))
             .withColumn("copy", F.floor(F.col("seat") / in_round)).withColumn("place", F.col("seat") % in_round))
    start = F.col("place") * block_words
    words = F.least(F.lit(block_words), size - start, F.col("wanted") - F.col("copy") * size - start)
    return (seats.withColumn("words", words)
            .join(drawn, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") == F.col("turn")))
            .select("of", "block", "words", "copy", "shard"))


def streams(docs: DataFrame) -> DataFrame:
    """docs (number, row, doc_id, source, size, draw) and `begin`: the words before each document in its source's stream.

    The order within a source is that of `draw`.  Rows are split into ranges of
    this order, so a source of any size is shared by many tasks.
    """
    order = [F.col("source").isNull(), F.col("source"), F.col("draw"), F.col("doc_id"), F.col("size"), F.col("number")]
    ranges = saved(docs.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "mix-ranges")
    # One row per range and source in it.
    own = ranges.groupBy("range", "source").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = own.select(F.col("range").alias("of_range"), F.col("source").alias("of"),
                         F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("range", "source").orderBy("draw", "doc_id", "size", "number") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(offsets, (F.col("range") == F.col("of_range")) & F.col("source").eqNullSafe(F.col("of")))
            .select("number", "row", "doc_id", "source", "size", (F.col("before") + F.col("offset")).alias("begin")))


def mix_sources(docs: DataFrame, row: str | None = None) -> DataFrame:
    """Choose the words that a mix takes of each document (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (of its source), taken
    (words that the mix takes, repeats counted) and parts: the runs of words
    that it takes (copy, begin, end, shard), in order.  Parts of one copy never
    overlap; copy 1 repeats words of copy 0.  The mix holds SHARE times all words.

    Missing texts have no words; a missing source is a source of its own.
    Every row gives a row, also without a doc_id or with a repeated one.
    To tell such rows apart, `row` names a column of whole numbers that comes
    along.  Other columns are ignored.  The same rows give the same mix in any order.
    """
    sized = saved(docs.select(
        F.monotonically_increasing_id().alias("number"), (F.col(row) if row else F.lit(None)).cast("long").alias("row"),
        F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text").cast("string")).alias("size"),
        F.xxhash64(F.lit(SEED), "doc_id", "text").alias("draw")), "mix-sizes")
    targets = saved(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    total = targets.agg(F.sum("target")).first()[0] or 0.0
    block_words = max(LEAST_BLOCK_WORDS, math.ceil(total / MOST_BLOCKS))
    blocks = saved(drawn_blocks(shard_quotas(targets, block_words), targets, block_words), "mix-blocks")

    begin, size = F.col("begin"), F.col("size")
    touched = F.when(size > 0, F.sequence(F.floor(begin / block_words), F.floor((begin + size - 1) / block_words)))
    pieces = streams(sized).withColumn("in_block", F.explode_outer(touched)).join(
        blocks, F.col("source").eqNullSafe(F.col("of")) & (F.col("in_block") == F.col("block")), "left")
    start = F.col("block") * block_words
    first, end = F.greatest(start - begin, F.lit(0)), F.least(start + F.col("words") - begin, size)
    part = F.when(F.col("block").isNotNull() & (first < end), F.struct("copy", first.alias("begin"), end.alias("end"), "shard"))
    # A document has a part for each block that it lies in, and never more than it has words.
    mixed = pieces.groupBy("number", "row", "doc_id", "source", "size").agg(
        F.coalesce(F.sum(part["end"] - part["begin"]), F.lit(0)).alias("taken"),
        F.array_sort(F.collect_list(part)).alias("parts"))
    return mixed.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        *[F.col("row").alias(row)] if row else [], "doc_id", "size", "source_size", "target", "taken", "parts")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus, weighted by source, takes of every document, and the shards they go to."""
    shards = F.array_sort(F.array_distinct(F.col("parts")["shard"])).alias("shards")
    return mix_sources(read_corpus(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", shards)
