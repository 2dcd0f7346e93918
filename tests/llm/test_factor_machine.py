"""The quality classifier: scoring against all pairs of features, held-out accuracy, and odd rows."""

from __future__ import annotations

import zlib

import numpy as np

from quire.llm import factor_machine as fm
from quire.sources.tables import read_table


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    model = fm.FactorMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    for row in rng.normal(size=(20, 9)):
        pairs = sum(model.factors[i] @ model.factors[j] * row[i] * row[j] for i in range(9) for j in range(i))
        assert np.isclose(model.raw(row[None])[0], 0.3 + row @ model.weights + pairs)


def test_fit_learns_what_only_a_pair_of_features_tells():
    rng = np.random.default_rng(4)
    x = rng.integers(0, 2, (3000, 2)).astype(float)
    y = (x[:, 0] != x[:, 1]).astype(int)
    model = fm.fit(x[:2000], y[:2000], epochs=60)
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.99


def test_held_out_accuracy_on_the_sample_tables(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    truth = {r.doc_id: r.quality for r in read_table(spark, mid_dir, "labels").collect()}
    rows = fm.quality_scores(spark, mid_dir).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
    judged = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    for label in (0, 1):
        own = [p == t for p, t in judged if t == label]
        assert len(own) > 5 and np.mean(own) > 0.9


def test_scores_depend_on_text_and_metadata_alone(spark, documents):
    texts = [None, "", "   \n", "Plain words make a plain text. " * 20, "| # | " * 90, "x" * 300_000, "word " * 50_000]
    docs = documents(texts * 2, {i: f"s{i}" for i in range(14)}).withColumnRenamed("lang", "score")
    labels = spark.createDataFrame([(3, 1), (4, 0), (4, 0), (4, None), (None, 1), (77, 1)], "doc_id long, label int")
    model = fm.train(docs, labels)
    score = {r.doc_id: r.score for r in fm.score_documents(docs.repartition(3), model).collect()}
    assert [score[i] for i in range(7)] == [score[i + 7] for i in range(7)]
    assert score[3] > 0.5 > score[4]
    again = fm.score_documents(docs, fm.train(docs.repartition(5), labels))
    assert {r.doc_id: r.score for r in again.collect()} == score


def test_tables_without_rows(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, label int")
    model = fm.train(documents(["a"]), labels)
    assert [r.score for r in fm.score_documents(documents(["a", None]), model).collect()] == [0.5, 0.5]
    assert fm.score_documents(documents([]), model).count() == 0
