import hashlib
import random
from collections import defaultdict

import pytest

from vizframe.llm import conversation_trie
from vizframe.llm.tree_contraction import subtree_totals


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = defaultdict(set)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {(min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]),
             leaves[n], saved[n], hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
            for n in members}


def rows_of(conversations):
    return [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]


# The column node clashes with a name that the operator uses itself.
TURNS = "conv_id long, turn int, role string, text string, node string"


@pytest.mark.parametrize("block", [3, 4096])
def test_nodes_equal_a_plain_trie(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(conversation_trie, "BLOCK_IDS", block)
    choose = random.Random(block)
    # Made-up turns: few texts, so that many conversations begin alike; one long conversation; copies.
    made = {c: [(choose.choice("ua"), "x" * choose.randint(0, 2)) for _ in range(choose.randint(1, 7))]
            for c in range(60)}
    made |= {100: [("u", str(i // 2)) for i in range(45)], 101: made[3], 102: made[3], 103: []}
    turns = spark.createDataFrame(rows_of(made), TURNS)
    every = spark.createDataFrame([(c,) for c in made], "conv_id long")
    found = [tuple(r) for r in conversation_trie.trie_nodes(turns, every).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_trie(made)


def test_odd_turns(spark):
    # Made-up turns without role, text, number or conversation.
    rows = [(1, None, None, None, "x"), (1, 0, "u", "a", "x"), (2, 5, "", "", "x"), (2, 6, "u", "a", "x"),
            (None, 1, "u", "b", "x")]
    found = {tuple(r) for r in conversation_trie.trie_nodes(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == plain_trie({1: [("", ""), ("u", "a")], 2: [("", ""), ("u", "a")]})
    assert conversation_trie.trie_nodes(spark.createDataFrame([], TURNS)).count() == 0


@pytest.mark.parametrize("shape", ["chain", "random", "star", "comb"])
def test_subtree_totals(spark, shape):
    choose = random.Random(1)
    parent = {"chain": lambda i: i - 1, "random": lambda i: choose.randrange(i), "star": lambda i: 0,
              "comb": lambda i: i - 1 if i % 3 == 1 else max(i - 3, 0) // 3 * 3}[shape]
    parents = {0: None} | {i: parent(i) for i in range(1, 120)}
    depth, totals = {}, {i: i + 1 for i in parents}
    for i, above in parents.items():
        depth[i] = 0 if above is None else depth[above] + 1
    for i in sorted(parents, reverse=True):
        if i:
            totals[parents[i]] += totals[i]
    tree = spark.createDataFrame([(i, p, depth[i], i + 1) for i, p in parents.items()],
                                 "node long, parent long, depth int, size long")
    assert {r.node: r.size for r in subtree_totals(tree, ["size"]).collect()} == totals
