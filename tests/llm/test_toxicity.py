from __future__ import annotations

import numpy as np

from airq.llm.texts import read_corpus
from airq.llm.toxicity import TOXIC, OrdinalModel, fit_ordinal, fit_toxicity, grade_toxicity


def test_thresholds_rise_and_share_weights():
    pick = np.random.default_rng(0)
    x = pick.random((600, 3)) < 0.4
    grades = np.clip(x @ np.array([0, 1, 2]), 0, 3)
    weights, thresholds = fit_ordinal(*np.nonzero(x), grades, 3)
    assert np.all(np.diff(thresholds) > 0) and len(thresholds) == 3
    assert weights[2] > weights[1] > weights[0]


def test_labels_with_several_grades(spark, make_docs, prose):
    """Made-up words of rising strength; the model learns a threshold for each grade."""
    words = ["", " grob", " grob snarf", " grob snarf vexnik"]
    docs = make_docs([prose(20, i) + words[i % 4] for i in range(120)])
    labels = spark.createDataFrame([(i, i % 4) for i in range(100)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    graded = {r["doc_id"]: r["severity"] for r in grade_toxicity(docs, model).where("doc_id >= 100").collect()}
    assert len(model.thresholds) == 3 and all(abs(severity - i % 4) < 0.5 for i, severity in graded.items())


def test_held_out_accuracy(spark, data_root):
    """Fitted on two thirds of the labels, the grades part toxic from clean texts of the rest."""
    data = f"{data_root}/sf0.1"
    docs, labels = read_corpus(spark, data, "documents"), read_corpus(spark, data, "labels")
    model = fit_toxicity(docs, labels.where("doc_id % 3 <> 0"))
    rest = grade_toxicity(docs.join(labels.where("doc_id % 3 = 0"), "doc_id"), model).select("toxic", "severity").collect()
    toxic = [r["severity"] >= TOXIC for r in rest if r["toxic"]]
    clean = [r["severity"] >= TOXIC for r in rest if not r["toxic"]]
    assert np.mean(toxic) > 0.92 and np.mean(clean) < 0.0075, (np.mean(toxic), np.mean(clean))


def test_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(2, 0, 1), (None, 1, 1), (5, None, None), (4, 1, 0)], "doc_id long, toxic int, quality int")
    model = fit_toxicity(odd_docs, labels)
    assert grade_toxicity(odd_docs, model).count() == 10
    empty = fit_toxicity(odd_docs.limit(0), labels.limit(0))
    assert all(r["severity"] < TOXIC for r in grade_toxicity(odd_docs, empty).collect())
    graded = grade_toxicity(odd_docs.withColumnRenamed("lang", "severity"), OrdinalModel({"x": 9.0}, np.array([3.0, 5.0])))
    assert {r["severity"] > 1 for r in graded.where("text = 'x'").collect()} == {True}
