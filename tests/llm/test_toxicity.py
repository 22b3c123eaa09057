"""Toxicity scores: held-out accuracy and defined results for odd input."""

import os

from starmart.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.93 * len(rows)
    assert sum(r.predicted and not r.toxic for r in rows) <= 0.02 * len(rows)


def test_learns_a_pair_of_terms_and_takes_odd_rows(spark):
    # Made up for the test: "vex" and "group" are harmful only together.
    rows = [("vex group", 1), ("vex", 0), ("group", 0), ("calm", 0)] * 30 + [(None, 0), ("x", None)]
    machine = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    docs = [(1, "vex group"), (2, "vex"), (3, "group"), (4, None), (5, ""), (None, "vex group")]
    got = score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), machine).collect()
    assert [r.predicted for r in got] == [1, 0, 0, 0, 0, 1]


def test_empty_tables(spark):
    machine = fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert score_toxicity(spark.createDataFrame([], "doc_id long, text string"), machine).collect() == []
