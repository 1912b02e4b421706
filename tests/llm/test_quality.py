"""Quality scores on held-out labels and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeline.llm.queries import document_quality
from storeline.llm.quality import score_quality
from tests.llm.test_operators import ODD, documents


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good = rows["quality"] == 1
    assert (rows["predicted"] == rows["quality"]).mean() >= 0.9
    # A good document outranks a bad one in nearly all pairs.
    better = np.subtract.outer(rows["score"][good].to_numpy(), rows["score"][~good].to_numpy()) > 0
    assert better.mean() >= 0.9


def test_scores_of_odd_rows(spark):
    texts = ODD + ["plain words make a text", "### $$$ | |"] * 30 + ["word " * 100_000]
    docs = documents(spark, texts)
    labelled = docs.select("doc_id", F.when(F.col("text").contains("#"), 0).when(F.col("text").contains("plain"), 1).alias("label"))
    scores = {row.doc_id: row.score for row in score_quality(docs, labelled).collect()}
    assert sorted(scores) == list(range(len(texts))) and all(0 <= score <= 1 for score in scores.values())
    assert scores[len(ODD)] > 0.7 > 0.3 > scores[len(ODD) + 1] == pytest.approx(scores[len(ODD) + 3])
    again = {row.doc_id: row.score for row in score_quality(docs.repartition(7), labelled.repartition(5)).collect()}
    assert again == pytest.approx(scores, abs=1e-6)


def test_without_labels_or_documents(spark):
    docs = documents(spark, ODD)
    unlabelled = docs.select("doc_id", F.lit(None).cast("int").alias("label"))
    assert {row.score for row in score_quality(docs, unlabelled).collect()} == {0.5}
    one_label = docs.select("doc_id", F.lit(1).alias("label"))
    assert all(row.score > 0.5 for row in score_quality(docs, one_label).collect())
    assert score_quality(docs.limit(0), one_label).count() == 0
