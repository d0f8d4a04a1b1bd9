"""Benchmark items found in documents, against exact containment of all pairs."""

from __future__ import annotations

import random

from encore.llm.decontaminate import benchmark_matches
from encore.llm.words import PLAIN, shingles, split_words
from tests.llm.conftest import ODD


def test_matches_all_pairs(spark, documents):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([5, 6, 9, 17, 40, 130])))) for i in range(40)]
    items += [(90, None), (91, ""), (92, "short"), (0, items[0][1])]
    rows = list(ODD)
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([0, 3, 50, 3000]))
        for _ in range(rng.randrange(3)):
            passage = rng.choice(items[:40])[1].split()
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() + "," for w in passage]
        rows.append((100 + i, " ".join(words)))
    expected = set()
    for doc, text in rows:
        own = set(shingles(split_words(text, PLAIN), 5))
        for item, passage in items:
            wanted = set(shingles(split_words(passage, PLAIN), 5))
            if wanted and len(wanted & own) / len(wanted) >= 0.8:
                expected.add((doc, item))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block_chars in (20_000_000, 800):
        found = benchmark_matches(documents(rows), benchmark, block_chars=block_chars).collect()
        pairs = [(r["doc_id"], m["item_id"]) for r in found for m in r["matches"]]
        assert set(pairs) == expected and len(found) == len(rows)
    assert (7, 92) in expected and len(expected) > 20
    assert benchmark_matches(documents(rows), benchmark.limit(0)).where("size(matches) > 0").count() == 0


def test_short_items_inside_longer_documents(spark, documents):
    items = [(1, "Who wrote Hamlet?"), (2, "forty two"), (3, "Paris"), (4, "wrote who"), (5, "What is the capital of France?")]
    rows = ODD + [(10, "A quiz asks: who wrote\nHAMLET, and what is six times seven (forty-two)."), (11, "paris"), (12, "forty"),
                  (13, "the comparison of two and forty in many words"), (14, "what is the capital of France? Paris!")]
    found = benchmark_matches(documents(rows), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], m["item_id"], m["containment"]) for r in found for m in r["matches"]} == {
        (10, 1, 1.0), (10, 2, 1.0), (11, 3, 1.0), (14, 3, 1.0), (14, 5, 1.0)}
