"""Source mixing: targets against a plain computation, and what the mix takes of each document."""

import math
import re

from tests.conftest import data_root
from vizframe.llm import mixing


def plain_targets(sizes):
    """Targets of {source: words}, by sharing again until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def check(rows, docs):
    source = {r.doc_id: r.source for r in docs}
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs}
    totals, taken = {}, {}
    for i, s in source.items():
        totals[s] = totals.get(s, 0) + size[i]
    targets = plain_targets(totals)
    assert len(rows) == len(docs)
    for r in rows:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], totals[s])
        assert math.isclose(r.target, targets[s], abs_tol=1e-6)
        assert 0 <= r.taken <= 2 * r.size
        taken[s] = taken.get(s, 0) + r.taken
    return targets, taken


def test_sources_come_near_their_targets(spark):
    docs = spark.read.parquet(f"{data_root()}/odd/documents.parquet").dropDuplicates(["doc_id"])
    rows = mixing.mix_sources(docs).collect()
    targets, taken = check(rows, docs.collect())
    for s, target in targets.items():
        assert abs(taken[s] - target) <= max(0.03 * target, 2 * mixing.LEAST_BLOCK_WORDS), s
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)


def test_odd_rows(documents):
    rows = mixing.mix_sources(documents).collect()
    assert len(rows) == documents.count()
    assert all(r.taken <= 2 * r.size for r in rows)
    assert mixing.mix_sources(documents.where("false")).count() == 0
    assert mixing.mix_sources(documents.where("doc_id in (2, 3)")).where("taken = 0").count() == 2


def test_quotas_of_each_shard_go_to_the_highest_quotients(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 7)
    targets = {"a": (900, 1000.0), "b": (4000, 2500.0), "c": (130, 260.0), None: (60, 33.0), "d": (0, 0.0)}
    frame = spark.createDataFrame([(s, *n) for s, n in targets.items()], "source string, source_size long, target double")
    quotas = {(r.shard, r.source): (r.first, r.quota) for r in mixing.shard_quotas(frame, 100).collect()}
    # a gives its 900 words in 9 blocks and 100 once more; c its 130 twice, in 2 blocks each.
    left, given, expected = {"a": 10, "b": 25, "c": 4, None: 1}, dict.fromkeys(targets, 0), {}
    for place in range(40):
        best = max((s for s in left if given[s] < left[s]), key=lambda s: targets[s][1] / (2 * given[s] + 1))
        first, quota = expected.get((place // 7, best), (given[best], 0))
        expected[place // 7, best] = first, quota + 1
        given[best] += 1
    assert quotas == expected


def test_parts_lie_in_blocks_and_shards_are_full(spark):
    sizes = {i: 37 * i % 900 for i in range(200)}
    docs = spark.createDataFrame([(i, "ab"[i % 3 == 0], "w " * n) for i, n in sizes.items()],
                                 "doc_id long, source string, text string")
    shards = {}
    for r in mixing.mix_sources(docs).collect():
        assert sum(p.end - p.begin for p in r.parts) == r.taken
        for copy in {p.copy for p in r.parts}:
            own = [p for p in r.parts if p.copy == copy]
            assert own[0].begin >= 0 and own[-1].end <= sizes[r.doc_id]
            assert all(p.begin < p.end for p in own) and all(p.end <= q.begin for p, q in zip(own, own[1:]))
        for p in r.parts:
            shards[p.shard] = shards.get(p.shard, 0) + p.end - p.begin
    full = mixing.SHARD_BLOCKS * mixing.LEAST_BLOCK_WORDS
    # Only the last block of each source and the end of its stream are shorter than others.
    assert len(shards) > 3 and all(full - 4 * mixing.LEAST_BLOCK_WORDS <= n <= full for s, n in shards.items() if s < max(shards))


def test_many_sources(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "concat('site', id % 2500) source", "repeat('w ', int(id % 50)) text")
    targets, taken = check(mixing.mix_sources(docs).collect(), docs.collect())
    assert all(abs(taken[s] - target) <= 1 for s, target in targets.items())


def test_sources_smaller_than_a_block_reach_their_targets(spark, monkeypatch):
    # With few blocks, each is as large beside these sources as in a corpus of billions of words.
    monkeypatch.setattr(mixing, "MOST_BLOCKS", 4)
    sizes = {"a": 90_000, "b": 300, "c": 9_000, "d": 40_000, None: 1_000}
    rows = [(100 * i + k, s, "word " * (n // 100)) for i, (s, n) in enumerate(sizes.items()) for k in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    targets, taken = check(mixing.mix_sources(docs).collect(), docs.collect())
    assert all(abs(taken[s] - target) <= 1 for s, target in targets.items())
