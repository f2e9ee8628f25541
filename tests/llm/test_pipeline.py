"""The corpus pipeline, stage by stage, on stored and on odd documents."""

import corpus_pipeline
from tests.conftest import data_root
from vizframe.llm.tables import read_corpus, saved


def test_stages_keep_columns_and_clean_documents(spark):
    folder = f"{data_root()}/odd"
    docs, sizes = read_corpus(spark, folder), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), f"test-{name}")
        assert docs.columns == columns, name
        sizes.append(docs.count())
    toxicity, near_duplicates, secrets, _ = sizes
    assert 850 < toxicity < 1000 and near_duplicates == secrets > 600
    assert docs.where("text rlike 'AKIA[A-Z0-9]{12}'").count() == 0
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}


def test_odd_rows_pass_every_stage(spark, documents):
    folder = f"{data_root()}/sf0.001"
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, folder).count() > 0
        assert stage(spark, documents.where("false"), folder).count() == 0


def test_documents_without_an_id_are_mixed_one_by_one(spark):
    rows = [(i if i % 2 else None, f"w{i} " * (50 + 7 * i), "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    words = [w for r in mixed for w in r.text.split()]
    assert len(words) == round(1.5 * sum(50 + 7 * i for i in range(40)))
    # The target is above the size of the source, so nothing is left out.
    assert all(50 + 7 * i <= words.count(f"w{i}") <= 2 * (50 + 7 * i) for i in range(40))


def test_near_copies_go_whatever_their_ids(spark):
    texts = [" ".join(f"{word}{i}" for word in "abcdefghijklmnopqrst") for i in range(6)]
    # Different texts under one id, and copies with other ids or none.
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[3]), (7, texts[4]),
            (5, texts[4]), (None, texts[4]), (2, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(texts, (1, 1, None, None, 5, 2)))
