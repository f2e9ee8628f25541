"""The tree of all beginnings of conversations.

Conversations that begin with the same turns share the nodes of those turns, so
a cache that keeps one result per node saves the text of every repeated turn.
A node is known by the smallest conversation that passes through it and by its
depth, the number of turns up to it.

A beginning is identified by the combined hash of its turns and their places,
128 bits wide (as in Zobrist hashing), so texts are neither moved nor compared,
and a conversation may have any number of turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vizframe.llm.digests import EMPTY_SHA256, joined_sha256
from vizframe.llm.tables import saved
from vizframe.llm.tree_contraction import subtree_totals
from vizframe.operators.ranking import with_position

# Turns of one conversation whose hashes are combined in one step.
BLOCK_TURNS = 4096
# The ids of so many neighbouring conversations are joined before their digest is taken.
BLOCK_IDS = 1 << 16
HASHES = ("a", "b")
KEY = ["key_a", "key_b"]


def beginnings(turns: DataFrame) -> DataFrame:
    """conv_id, depth, characters, and the keys of the beginning up to each turn and up to the turn before."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("characters"),
        *[F.xxhash64(F.lit(seed), role, text).alias(f"said_{seed}") for seed in HASHES])
    placed = with_position(said, [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("said_a"), F.col("said_b")])
    first = placed.groupBy("conv_id").agg(F.min("position").alias("first"))
    depth = F.col("position") - F.col("first") + 1
    own = placed.join(first, "conv_id").select("conv_id", depth.alias("depth"), "characters", *[
        F.xxhash64(depth, f"said_{seed}", F.lit(seed)).alias(f"own_{seed}") for seed in HASHES]).withColumn(
        "block", F.floor(F.col("depth") / BLOCK_TURNS))

    def combined(window, column: str) -> Column:
        return F.bit_xor(column).over(window)

    # A long conversation is combined block by block, and then the blocks before each are added.
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = own.groupBy("conv_id", "block").agg(*[F.bit_xor(f"own_{s}").alias(f"own_{s}") for s in HASHES]).select(
        "conv_id", "block", *[F.coalesce(combined(before, f"own_{s}"), F.lit(0)).alias(f"before_{s}") for s in HASHES])
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = own.select("*", *[combined(upto, f"own_{s}").alias(f"upto_{s}") for s in HASHES]).join(
        blocks, ["conv_id", "block"])
    keys = {s: F.col(f"upto_{s}").bitwiseXOR(F.col(f"before_{s}")) for s in HASHES}
    return keyed.select("conv_id", "depth", "characters", *[keys[s].alias(f"key_{s}") for s in HASHES],
                        *[keys[s].bitwiseXOR(F.col(f"own_{s}")).alias(f"parent_{s}") for s in HASHES])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the tree, and where each conversation ends, for turns (conv_id, turn, role, text).

    Nodes: node (a number), conv_id (the smallest conversation through the
    node), depth, parent_conv_id (that of the node above), n_convs
    (conversations through it), n_children, n_leaves (childless nodes in its
    subtree, itself included) and saved_tokens (over its subtree, the
    characters of each node's last text for every conversation but one).
    Ends: conv_id and node, a row per conversation.

    Turns follow their numbers, those without one first, repeated numbers in a
    fixed order.  A missing role or text is an empty one.  `conversations`
    (conv_id) adds those without turns; they end at the root.  Rows without a
    conv_id belong to no conversation and are left out.  Other columns are
    ignored.  Without conversations there is no node.
    """
    begun = saved(beginnings(turns), "beginnings")
    ends = begun.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("key")).select("conv_id", "key.*")
    if conversations is not None:
        every = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        ends = every.join(ends, "conv_id", "full")
    # The root is the beginning without any turn, so nothing is combined in its key.
    ends = saved(ends.select("conv_id", *[F.coalesce(k, F.lit(0)).alias(k) for k in KEY]), "ends")
    zero = F.lit(0).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(k) for k in KEY], "conv_id", zero.alias("depth"), zero.alias("characters"), "n_convs",
        *[F.lit(None).cast("long").alias(f"parent_{s}") for s in HASHES])
    found = begun.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("characters").alias("characters"),
        F.count("*").alias("n_convs"), *[F.max(f"parent_{s}").alias(f"parent_{s}") for s in HASHES])
    nodes = saved(found.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "nodes")
    # Most conversations start at the root, so its children take it from one row and not by a join.
    top = nodes.where("depth = 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = nodes.where("depth > 0").select(
        F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"))
    linked = saved(nodes.where("depth > 1").join(above, ["parent_a", "parent_b"]).unionByName(
        nodes.where("depth = 1").crossJoin(F.broadcast(top))).unionByName(
        nodes.where("depth = 0").withColumns({c: F.lit(None).cast("long") for c in ("parent", "parent_conv_id")})),
        "linked-nodes")
    children = linked.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = saved(linked.join(children, "node", "left").select(
        "node", *KEY, "parent", "conv_id", "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", zero).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("characters")).alias("saved_tokens")), "tree")
    amounts = ["n_leaves", "saved_tokens"]
    out = tree.drop(*amounts).join(subtree_totals(tree, amounts), "node")
    return (out.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *amounts),
            ends.join(tree.select(*KEY, "node"), KEY).select("conv_id", "node"))


def ends_sha256(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: digest of the ids of the conversations that end there, rising and joined by commas."""
    # A block has at most BLOCK_IDS different ids, however many copies of a conversation there are.
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / BLOCK_IDS).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))
    return joined_sha256(blocks, "node", ["block"], F.col("ids"), ",").withColumnRenamed("sha256", "ends_sha256")


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of prefix_trie with a digest of the conversations that end at each."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(ends_sha256(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
