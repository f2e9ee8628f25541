import math
import random
from itertools import combinations

import pytest

from vizframe.llm.best_fit import Lengths, cut, dominating_set, fixed_sequences, pack_best_fit, pack_lengths
from vizframe.llm.encoding import load_vocabulary


def fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """By trying every set beside the longest piece."""
    if not lengths:
        return 0
    first, rest = lengths[0], lengths[1:]
    tried = set()
    best = len(lengths)
    for n in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), n):
            sizes = tuple(rest[i] for i in chosen)
            if first + sum(sizes) <= capacity and sizes not in tried:
                tried.add(sizes)
                best = min(best, 1 + fewest(tuple(x for i, x in enumerate(rest) if i not in chosen), capacity))
    return best


@pytest.mark.parametrize("low", [1, 3, 5])
def test_fixed_sequences_never_cost_a_sequence(low):
    choose = random.Random(low)
    reduced = 0
    for _ in range(150):
        lengths = sorted((choose.randint(low, 20) for _ in range(choose.randint(1, 8))), reverse=True)
        left = Lengths(lengths)
        fixed = [together for together, times in fixed_sequences(left, 20) for _ in range(times)]
        rest = sorted((size for size in left.sizes for _ in range(left.counts[size])), reverse=True)
        assert sorted([x for together in fixed for x in together] + rest) == sorted(lengths)
        assert len(fixed) + fewest(tuple(rest), 20) == fewest(tuple(lengths), 20)
        reduced += bool(fixed)
    assert reduced > 75


def test_dominating_sets():
    assert dominating_set(18, Lengths([5, 6]), 20) == ()
    assert dominating_set(12, Lengths([8, 3, 2, 1]), 20) == (8,)
    assert dominating_set(12, Lengths([7, 5, 4]), 20) == (7,)
    assert dominating_set(10, Lengths([5, 5, 4]), 20) == (5, 5)
    assert dominating_set(10, Lengths([6, 2, 2, 1, 1, 1]), 20) is None


def test_many_pieces_waste_little():
    choose = random.Random(3)
    lengths = [min(2048, int(choose.expovariate(1 / 500)) + 1) for _ in range(5000)]
    sequences = pack_lengths(lengths, 2048)
    assert sorted(x for together in sequences for x in together) == sorted(lengths)
    assert max(map(sum, sequences)) <= 2048
    assert len(sequences) <= math.ceil(sum(lengths) / 2048) + 1


def test_cut_leaves_full_sequences_behind_a_shorter_piece():
    assert cut(1, 8) == [(0, 1)]
    assert cut(8, 8) == [(0, 8)]
    assert cut(19, 8) == [(0, 3), (3, 8), (11, 8)]


def test_every_token_is_in_one_piece(spark, documents):
    vocabulary = load_vocabulary()
    pieces = pack_best_fit(documents, vocabulary, capacity=64, group_pieces=40).collect()
    sequences = {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        used = 0
        for offset, length in sorted(places):
            assert offset == used
            used += length
        assert used <= 64
    texts = {}
    for p in sorted(pieces, key=lambda p: p.start):
        texts.setdefault(p.doc_id, []).append(p)
    from vizframe.llm.encoding import Encoder
    encoder = Encoder(vocabulary)
    for row in documents.where("doc_id != 9").collect():
        own = texts[row.doc_id]
        assert [p.piece for p in own] == list(range(len(own)))
        assert b"".join(p.ids for p in own) == encoder.encode(row.text) + bytes(4)
    assert len([p for p in pieces if p.doc_id is None]) == 1
    assert pack_best_fit(documents.limit(0), vocabulary).count() == 0
