"""Token counts, token files and packing against the tokenizers library."""

import os
import random
import struct
import zlib

import pytest
from tokenizers import Tokenizer

from tests.conftest import data_root
from vizframe.llm import packing, token_counts, token_files
from vizframe.llm.encoding import Encoder, load_vocabulary
from vizframe.sources.workspace import new_run_dir

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", FILES)
def test_encoder_gives_the_library_ids(spark, name):
    choose = random.Random(7)
    letters = "ab c\n\t  .'sS1é! 中Σ̃"
    texts = ["", " ", "a \n  b\n", "<|endoftext|> a<|endoftext|>b", "I'LL say it's 10½ × ª"]
    texts += ["".join(choose.choices(letters, k=choose.randint(1, 40))) for _ in range(4000)]
    texts += [r.text for r in spark.read.parquet(f"{data_root()}/sf0.001/documents.parquet").collect()]
    encoder, tokenizer = Encoder(load_vocabulary(name=name)), library(name)
    for text in texts:
        assert encoder.encode(text) == packed(tokenizer.encode(text, add_special_tokens=False).ids), text


def test_token_counts_equal_the_library(documents):
    tokenizer = library(FILES[0])
    got = token_counts.count_tokens(documents, load_vocabulary(name=FILES[0])).collect()
    expected = [(r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "").ids))
                for r in documents.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_token_files_round_trip(spark, documents):
    tokenizer = library(FILES[1])
    path = token_files.write_token_files(documents, load_vocabulary(name=FILES[1]), new_run_dir(spark, "test-files"))
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    rows = sorted(documents.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    assert len(got) == len(rows)
    for r, g in zip(rows, got):
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert (g.doc_id, g.start, bytes(g.ids)) == (r.doc_id, start, packed(ids))
        start += len(ids)
    few = token_files.read_documents(spark, path, [4, 5]).collect()
    assert {(r.doc_id, r.start) for r in few} == {(r.doc_id, r.start) for r in got if r.doc_id in (4, 5)}


def check_packing(docs, pieces, capacity):
    tokenizer = library(FILES[0])
    documents = {}
    for p in pieces:
        documents.setdefault((p.doc_id, p.doc_tokens), []).append(p)
    expected = {}
    for r in docs:
        ids = packed(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [packing.END_ID])
        expected.setdefault((r.doc_id, len(ids) // 4), []).append(ids)
    assert documents.keys() == expected.keys()
    for key, own in documents.items():
        assert b"".join(bytes(p.ids) for p in sorted(own, key=lambda p: p.start)) == b"".join(expected[key])
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.length == len(p.ids) // 4 for p in own)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
    for own in sequences.values():
        end = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= capacity
    return sequences


def test_packing_keeps_every_token_once(documents):
    pieces = packing.pack_documents(documents, load_vocabulary(name=FILES[0]), capacity=256).collect()
    check_packing(documents.collect(), pieces, 256)


def test_packing_wastes_little(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet").repartition(5)
    pieces = packing.pack_documents(docs, load_vocabulary(name=FILES[0])).collect()
    sequences = check_packing(docs.collect(), pieces, packing.SEQUENCE_TOKENS)
    tokens = sum(p.length for p in pieces)
    assert tokens > 0.97 * packing.SEQUENCE_TOKENS * len(sequences)


@pytest.mark.parametrize("tokens", [1, 63, 1025, 2047, 2048, 2049, 9000])
def test_cut_lengths_fit_their_class(tokens):
    counts = packing.classes(2048)
    pieces = packing.cut_lengths(tokens, 2048, counts)
    assert sum(n for n, _ in pieces) == tokens
    assert all(n * k <= 2048 for n, k in pieces)


def test_no_documents(spark, documents):
    none, vocabulary = documents.where("false"), load_vocabulary(name=FILES[0])
    assert packing.pack_documents(none, vocabulary).count() == 0
    assert token_counts.count_tokens(none, vocabulary).count() == 0
    path = token_files.write_token_files(none, vocabulary, new_run_dir(spark, "test-none"))
    assert token_files.read_token_files(spark, path).count() == 0
