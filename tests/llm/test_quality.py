"""The line model: probabilities against enumeration, and held-out accuracy."""

from __future__ import annotations

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from encore.llm import quality
from encore.llm.jobs import score_quality
from tests.llm.conftest import ODD


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    scores, links, ends = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([4, 5, 9])
    good, pairs = quality._marginals(scores, ends, links)
    expected, counted = [], np.zeros((2, 2))
    for a, b in zip([0, 4, 5], ends):
        total, ones, seen = 0.0, np.zeros(b - a), np.zeros((2, 2))
        for path in itertools.product([0, 1], repeat=b - a):
            steps = list(zip(path, path[1:]))
            weight = np.exp(np.dot(path, scores[a:b]) + sum(links[s] for s in steps))
            total, ones = total + weight, ones + weight * np.array(path)
            for s in steps:
                seen[s] += weight
        expected += (ones / total).tolist()
        counted += seen / total
    assert np.allclose(good, expected) and np.allclose(pairs, counted)


def test_odd_texts_get_a_score(spark, documents):
    model = quality.fit_lines(["Plain words in a line.\nAnd more of them.", "!!! $$$ ###\n@@@ !!!"], [1, 0])
    scored = documents(ODD + [(9, "ok\n" * 5000)]).select(quality.quality_score(F.col("text"), model).alias("s"))
    assert all(0 <= r["s"] <= 1 for r in scored.collect())
    empty = quality.train_quality(documents([]), spark.createDataFrame([], "doc_id bigint, quality int"))
    assert np.allclose(empty.scores(["any text", None]), 0.5)


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    tested = score_quality(spark, root).where("held_out").join(labels, "doc_id").collect()
    assert len(tested) > 50
    assert np.mean([r["predicted"] == r["quality"] for r in tested]) > 0.95
