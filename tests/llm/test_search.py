"""Ranked search against scoring every document, and the impact grid against plain sums."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from encore.llm.search import ImpactGrid, rank_documents
from tests.llm.conftest import ODD

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, top=50):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    total, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in items:
        scored = []
        for doc, own in counts:
            score = 0
            for term in set(terms(text)):
                tf, df = own[term], sum(1 for _, c in counts if c[term])
                if tf:
                    m = 50 + 50 * sum(own.values()) * total // length
                    score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            if score:
                scored.append((-score, (doc is not None, doc), doc))
        out += [(item, i, doc, -s) for i, (s, _, doc) in enumerate(sorted(scored, key=lambda x: x[:2])[:top], 1)]
    return sorted(out, key=str)


def made_up_texts(n, seed):
    rng = np.random.default_rng(seed)
    vocabulary = ["The", "of", "É", "é", "naïve", "x1", "42", "日本", "a_b", "it's", "\x7f", "e-mail"] + [f"w{i}" for i in range(60)]
    return [" ".join(vocabulary[int(w) % len(vocabulary)] for w in rng.zipf(1.3, int(rng.integers(0, 60)))) for _ in range(n)]


@pytest.mark.parametrize("top, block, chars", [(50, 1 << 15, 10**6), (3, 40, 100)])
def test_matches_scoring_every_document(spark, documents, top, block, chars):
    docs = ODD + [(i, t) for i, t in enumerate(made_up_texts(300, 1), 100)] + [(900 + i, "the same w1 w2 text") for i in range(70)]
    items = list(enumerate(made_up_texts(12, 2))) + [(50, None), (51, "!?"), (52, "unheard-of zzz"), (3, "same text"), (3, "same text")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = rank_documents(documents(docs), queries, top, block, chars).collect()
    assert sorted([tuple(r) for r in got], key=str) == brute(docs, items, top)


def test_empty_tables_and_other_columns(spark, documents):
    queries = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert rank_documents(documents([]), queries).count() == 0
    assert rank_documents(documents(ODD), queries.limit(0)).count() == 0
    docs = spark.createDataFrame([("b", "some", 1, "x"), ("a", "other", 2, "y")], "doc_id string, text string, n int, terms string")
    assert [r["doc_id"] for r in rank_documents(docs, queries.withColumn("score", queries["item_id"])).collect()] == ["b"]


def test_grid_finds_the_best_columns():
    rng = np.random.default_rng(4)
    values = np.where(rng.random((37, 900)) < 0.1, rng.integers(1, 50, (37, 900)), 0)
    rows, columns = np.nonzero(values)
    grid = ImpactGrid(rows, columns, values[rows, columns])
    for size in (1, 5, 37):
        chosen, weights = rng.choice(37, size, False), rng.integers(0, 9, size)
        sums = weights @ values[chosen]
        order = [c for c in np.lexsort((np.arange(900), -sums)) if sums[c] > 0][:20]
        found, scores = grid.best_columns(chosen, weights, 20)
        assert found.tolist() == order and scores.tolist() == sums[order].tolist()
