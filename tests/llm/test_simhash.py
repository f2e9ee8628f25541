"""Near-duplicate search against comparing all pairs."""

import random

import numpy as np
import xxhash

from tests.conftest import data_root
from vizframe.llm import simhash
from vizframe.llm.components import components


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs_components(prints, max_bits):
    """Smallest id reachable, by comparing every pair; prints: (id, fingerprint)."""
    ids, values = np.array([i for i, _ in prints]), np.array([v for _, v in prints], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= max_bits
    label = ids.copy()
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return dict(zip(ids.tolist(), label.tolist()))
        label = new


def test_documents_equal_all_pairs(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    got = {r.doc_id: (r.fingerprint, r.component_id)
           for r in simhash.document_near_duplicates(spark, f"{data_root()}/sf0.01").collect()}
    prints = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    expected = all_pairs_components(prints, simhash.MAX_BITS)
    assert got == {i: (f"{v:016x}", expected[i]) for i, v in prints}


def test_links_connect_clusters_of_any_size(spark):
    choose, rows = random.Random(3), []
    for _ in range(12):
        centre = choose.getrandbits(64)
        for _ in range(choose.choice([1, 5, 300])):
            value = centre
            for bit in choose.sample(range(64), choose.randint(0, 5)):
                value ^= 1 << bit
            rows.append(value)
    rows = list(enumerate(sorted(set(rows), key=lambda v: v * 7 % 1013)))
    expected = all_pairs_components(rows, 4)
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in rows]
    nodes = spark.createDataFrame(signed, "node long, fingerprint long")
    for group_rows in (simhash.GROUP_ROWS, 40):
        roots = dict(map(tuple, components(simhash.near_links(nodes, 4, group_rows)).collect()))
        assert {i: roots.get(i, i) for i, _ in rows} == expected


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    found = dict(map(tuple, components(spark.createDataFrame([*path, *star, (5, 5)], "a long, b long")).collect()))
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_odd_rows(documents):
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(documents).collect()}
    assert {(1, 1), (5, 1), (2, 2), (3, 2), (4, 4), (7, 7), (9, 9), (None, None)} == got
    assert simhash.near_duplicates(documents.where("false")).count() == 0
