"""Totals of every subtree of a forest, by parallel tree contraction.

Walking a tree level by level takes as many rounds as it is deep.  Contraction
takes about the logarithm of its size, whatever its shape.  Each round does two
things to the nodes that are left:

- rake: leaves know their totals; they hand them to their parents and go;
- compress: in a chain of nodes with one child each, some nodes that are not
  neighbours go; the child of such a node moves up to the node's parent and
  carries the node's own amounts there.

When nothing is left, the rounds are run backwards: the total of a node that
went in a chain is its own amount and the total of the child it had then.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vizframe.llm.tables import saved

LEFT, RAKED, COMPRESSED = 0, 1, 2


def _marked(node: str, depth: str, turn: int) -> Column:
    """Which nodes may leave a chain in this round; the child of one that leaves is not marked.

    Every other round takes each second, then each fourth node of what was one
    long chain, and so on.  The rounds between draw lots, which also shortens
    chains that only form later.
    """
    if turn % 2:
        return F.pmod(F.xxhash64(F.lit(turn), F.col(node)), F.lit(2)) == 1
    return F.getbit(F.col(depth).cast("long"), F.lit(turn // 2 % 62)) == 1


def _contracted(left: DataFrame, amounts: Sequence[str], turn: int) -> DataFrame:
    """One round: every node with its new state, and for nodes that went, what their totals need."""
    leaf = F.col("kids") == 0
    inner = ~leaf
    # Where one child is no leaf, the maxima are the values of that child.
    below = left.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count_if(leaf).alias("raked"),
        *[F.max(F.when(inner, F.col(c))).alias(f"heir_{c}") for c in ("node", "depth", "kids")],
        *[F.sum(F.when(leaf, F.col(a) + F.col(f"up_{a}")).otherwise(0)).alias(f"raked_{a}") for a in amounts],
        *[F.max(F.when(inner, F.col(f"up_{a}"))).alias(f"heir_up_{a}") for a in amounts])
    joined = left.join(below, "node", "left")
    goes = F.coalesce((F.col("kids") == 1) & F.col("parent").isNotNull() & F.col("heir_node").isNotNull()
                      & _marked("node", "depth", turn)
                      & ((F.col("heir_kids") != 1) | ~_marked("heir_node", "heir_depth", turn)), F.lit(False))
    moved = joined.where(goes).select(
        F.col("heir_node").alias("node"), F.col("parent").alias("new_parent"), F.lit(True).alias("moved"),
        *[(F.col(a) + F.col(f"up_{a}")).alias(f"carried_{a}") for a in amounts])
    state = F.when(leaf, RAKED).when(goes, COMPRESSED).otherwise(LEFT)
    return joined.join(moved, "node", "left").select(
        "node", F.when(F.col("moved"), F.col("new_parent")).otherwise(F.col("parent")).alias("parent"), "depth",
        (F.col("kids") - F.coalesce("raked", F.lit(0))).alias("kids"), state.alias("state"),
        F.col("heir_node").alias("heir"),
        *[(F.col(a) + F.when(goes, F.col(f"heir_up_{a}")).otherwise(F.coalesce(f"raked_{a}", F.lit(0)))).alias(a)
          for a in amounts],
        *[(F.col(f"up_{a}") + F.coalesce(f"carried_{a}", F.lit(0))).alias(f"up_{a}") for a in amounts])


def subtree_totals(tree: DataFrame, amounts: Sequence[str]) -> DataFrame:
    """node and, for each amount, its sum over the node and all nodes below it.

    tree has node and parent (numbers; a root has no parent), depth (rising
    from parent to child) and the amounts (whole numbers, null counts as 0).
    Any number of children and any depth are fine.  Each round is written to
    the shared work folder, so a lost executor costs one round at most.  Other
    columns are ignored.  No nodes give no totals.
    """
    kids = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    left = tree.select("node", "parent", F.col("depth").cast("long").alias("depth"), *amounts).join(
        kids, "node", "left").select(
        "node", "parent", "depth", F.coalesce("kids", F.lit(0)).alias("kids"),
        *[F.coalesce(F.col(a).cast("long"), F.lit(0)).alias(a) for a in amounts],
        *[F.lit(0).cast("long").alias(f"up_{a}") for a in amounts])
    rounds: list[DataFrame] = []
    while not left.isEmpty():
        rounds.append(saved(_contracted(left, amounts, len(rounds)), "contracted"))
        left = rounds[-1].where(F.col("state") == LEFT).drop("state", "heir")
    known = [tree.select("node", *[F.lit(0).cast("long").alias(a) for a in amounts]).limit(0)]
    for done in reversed(rounds):
        chained = done.where(F.col("state") == COMPRESSED)
        if known[1:]:
            below = reduce(DataFrame.unionByName, known[1:]).select(
                F.col("node").alias("heir"), *[F.col(a).alias(f"below_{a}") for a in amounts])
            known.append(saved(chained.join(below, "heir").select(
                "node", *[(F.col(a) + F.col(f"below_{a}")).alias(a) for a in amounts]), "expanded"))
        known.append(done.where(F.col("state") == RAKED).select("node", *amounts))
    return reduce(DataFrame.unionByName, known)
