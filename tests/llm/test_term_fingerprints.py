"""Term fingerprints: edits and neighbours against a plain loop, and how well likeness tells edits from other texts."""

import hashlib

import numpy as np

from tests.conftest import data_root
from vizframe.llm import term_fingerprints as tf


def plain_neighbours(rows):
    rows = sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    for r, following in zip(rows, rows[1:] + rows[:1]):
        text, half = r.text or "", len(r.text or "") // 2
        edited = text[:len(text) - half] + (following.text or "")[:half]
        yield r.doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()


def test_edits_are_nearer_than_other_documents(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    rows = tf.compare_with_next(docs).collect()
    assert {(r.doc_id, r.n_chars, r.edited_sha256) for r in rows} == set(plain_neighbours(docs.collect()))
    edited, other = (np.array([r[c] for r in rows]) for c in ("near_edited", "near_next"))
    assert edited.mean() > 0.2 and other.mean() < 0.05
    assert ((edited[:, None] > other) + 0.5 * (edited[:, None] == other)).mean() > 0.95
    texts = {r.doc_id: r.text for r in docs.collect()}
    by_text = {}
    for r in rows:
        by_text.setdefault(texts[r.doc_id], set()).add(r.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())
    assert len({p for prints in by_text.values() for p in prints}) > 0.95 * len(by_text)


def test_odd_rows(documents):
    rows = tf.compare_with_next(documents).collect()
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256) for r in rows), key=str) == \
        sorted(plain_neighbours(documents.collect()), key=str)
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[1] == prints[5] and set(prints[2]) == {"0"}
    assert tf.compare_with_next(documents.where("false")).count() == 0
    alone = tf.compare_with_next(documents.where("doc_id = 1")).first()
    assert alone.near_next == 1.0
