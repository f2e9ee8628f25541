"""Toxicity scores: held-out accuracy on the labelled documents, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from vizframe.llm import toxicity


def ranking_quality(scores, labels):
    """Share of pairs of a toxic and an ordinary text that the scores put in the right order."""
    toxic, ordinary = scores[labels == 1], scores[labels == 0]
    return float(((toxic[:, None] > ordinary) + 0.5 * (toxic[:, None] == ordinary)).mean())


def test_held_out_documents(spark):
    folder = f"{data_root()}/sf0.1"
    scored = toxicity.document_toxicity(spark, folder)
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    labels = np.array([r.toxic for r in rows])
    assert ranking_quality(np.array([r.score for r in rows]), labels) > 0.8
    flagged = [r.toxic for r in rows if r.predicted == 1]
    assert len(flagged) > 0.4 * labels.sum() and np.mean(flagged) > 0.7


def test_made_up_insult_is_learnt_and_odd_rows_are_scored(spark, documents):
    # "grobble" is an insult made up for this test.
    choose = random.Random(5)
    words = ["".join(choose.choices("aeioulnrst", k=6)) for _ in range(400)]
    texts = [" ".join(choose.choices(words, k=60)) for _ in range(600)]
    labelled = [(i, t.replace(" ", " grobble ", 3) if i % 4 == 0 else t, int(i % 4 == 0)) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    model = toxicity.train_model(frame, frame.select("doc_id", "toxic"))
    scores = {r.text: r.toxicity for r in toxicity.with_toxicity(documents, model).collect()}
    assert len(scores) == documents.select("text").distinct().count()
    assert all(0 <= s < 0.5 for s in scores.values())
    insult = spark.createDataFrame([(1, "you grobble, such a grobble and again grobble"), (2, "")], "id int, text string")
    assert [r.toxicity > 0.5 for r in toxicity.with_toxicity(insult, model).orderBy("id").collect()] == [True, False]


def test_no_labels(spark, documents):
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = toxicity.train_model(documents, labels)
    assert toxicity.with_toxicity(documents, model).where("toxicity > 0.5").count() == 0


def test_every_run_learns_the_same(spark):
    # Near copies share their first sentence but not the rest, nor the label.  Texts made up for this test.
    rows = [(i, f"This sentence number {i % 40} is the same in all copies. " + f"awful{i % 3} " * (i % 5), i % 5 // 3)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    first, again = (toxicity.train_model(d.select("doc_id", "text"), d.select("doc_id", "toxic"))
                    for d in (docs, docs.orderBy(F.desc("doc_id")).repartition(5)))
    assert (first.toxic, first.ordinary, first.margin) == (again.toxic, again.ordinary, again.margin)
    assert all(abs(a - b) < 1e-6 for a, b in zip(first.weights, again.weights))
