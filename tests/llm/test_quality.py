"""Grades on held-out documents, and on odd input."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from docketframe.llm import queries
from docketframe.llm.quality import fit_grades, grade_documents, train_quality_model


def test_thresholds_order_made_up_grades():
    rng = np.random.default_rng(0)
    rows, grades = [], []
    for _ in range(1500):
        good = rng.integers(0, 5)
        rows.append(np.unique(np.concatenate([rng.integers(100, 200, 5), 1000 + np.arange(good)])))
        grades.append(min(int(good) // 2, 2))
    model = fit_grades(rows, np.array(grades), 3)
    above = model.above(np.array([model.weights[r].sum() for r in rows]))
    assert model.thresholds[0] < model.thresholds[1]
    assert np.mean((above > 0.5).sum(axis=1) == grades) > 0.95


def test_held_out_documents(spark, data_root):
    documents = queries.read_table(spark, f"{data_root}/sf0.1", "documents")
    ratings = queries.document_grades(queries.read_table(spark, f"{data_root}/sf0.1", "labels"))
    learned = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 0
    model = train_quality_model(documents, ratings.where(learned), queries.GRADES)
    graded = grade_documents(documents.join(ratings.where(~learned), "doc_id"), model, queries.GRADES - 1)
    counts = {(r.grade, r.accepted): r["count"] for r in graded.groupBy("grade", "accepted").count().collect()}
    print(counts)
    for grade in range(queries.GRADES):
        right = counts.get((grade, grade == queries.GRADES - 1), 0)
        assert right / (right + counts.get((grade, grade != queries.GRADES - 1), 0)) > 0.9


def test_odd_input(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", "x"), (4, "fine words", "x"), (4, "fine words", None), (None, "é" * 100_000, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, chance string")
    none = spark.createDataFrame([(None, 1), (4, None), (4, 9)], "doc_id long, grade int")
    graded = grade_documents(documents, train_quality_model(documents, none, 3), 2).collect()
    assert len(graded) == 6 and [r.accepted for r in graded] == [False] * 3 + [True] * 3
    one = spark.createDataFrame([(4, 0), (4, 2), (1, 2)], "doc_id long, grade int")
    assert train_quality_model(documents, one, 3).weights.shape == (1 << 18,)
    assert grade_documents(documents.limit(0), train_quality_model(documents, one, 3), 2).collect() == []
