"""Quality measures against a plain computation, and the cascade against applying every rule."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import data_root
from vizframe.llm import quality


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_equal_a_plain_computation(spark):
    choose = random.Random(4)
    texts = [" ".join(choose.choices(["a", "b\n", "c\td", "#"], k=choose.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " \n ", "one two three four five six seven eight " * 3, "long " * 5000]
    texts += [r.text for r in spark.read.parquet(f"{data_root()}/odd/documents.parquet").collect()]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in quality.with_measures(frame).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id])


def test_cascade_equals_all_rules_in_any_order(spark, documents):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    text, names = F.coalesce("text", F.lit("")), list(quality.RULES)
    assert sorted(quality.order_rules(docs)) == sorted(names)
    every = F.lit(False)
    for rule in quality.RULES.values():
        every = every | rule(text)
    for order in (names, names[::-1]):
        verdict = quality.rejected_by(text, order)
        assert docs.where(verdict.isNotNull() != every).count() == 0
    assert quality.with_measures(documents).count() == documents.count()
    assert quality.with_measures(documents.where("false")).count() == 0


def test_good_documents_are_kept(spark):
    folder = f"{data_root()}/sf0.1"
    rows = quality.document_quality(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id").where("not base_failed")
    assert rows.where("kept").count() > 0.98 * rows.count()
