"""Collocations and frequent phrases against a plain-Python version."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import phrases
from encore.llm.phrases import collocations, frequent_phrases


def count_all(rows, longest):
    found, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    found[lang, " ".join(words[i:i + size])] += 1
    return found, totals


def brute(rows, longest=3, min_count=10, cover=50, top=2000):
    found, totals = count_all(rows, longest)
    longer = {k: n for k, n in found.items() if n >= min_count and " " in k[1]}
    dropped = set()
    for (lang, phrase), n in longer.items():
        words = phrase.split(" ")
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                inner = lang, " ".join(words[i:i + size])
                if 100 * n >= cover * found[inner]:
                    dropped.add(inner)
    out = []
    for lang in totals:
        scored = []
        for (its, phrase), a in longer.items():
            if its == lang and (its, phrase) not in dropped:
                words = phrase.split(" ")
                cuts = []
                for k in range(1, len(words)):
                    left, right = found[lang, " ".join(words[:k])], found[lang, " ".join(words[k:])]
                    cuts.append((1_000_000 * a * a // (left * right), k, left, right))
                score, _, left, right = min(cuts)
                scored.append((-score, -a, phrase.encode(), phrase, left, right))
        out += [(lang, i, p, -a, left, right, totals[lang], -s) for i, (s, a, _, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return out


def made_up_rows(seed=3, n=150):
    """Invented texts in which some words like to stand together, with odd rows."""
    rng = np.random.default_rng(seed)
    words = ["new", "York", "city", "é", "É", "São", "a", "b", "c-d", "\xa0", "x\x00y", "the"]
    rows = [(None, "new york city"), ("en", None), ("en", ""), ("en", " .. ,\t\n"), ("", "new york " * 12)]
    for i in range(n):
        text = "".join(words[int(w)] + str(rng.choice([" ", "  ", "\t", ", ", ". ", "\n", " "], p=[.6, .1, .1, .05, .05, .05, .05]))
                       for w in rng.zipf(1.4, 40) % len(words))
        rows.append((str(rng.choice(["en", "fr"])) if i % 7 else None, text))
    return rows + rows[20:30]


@pytest.mark.parametrize("longest, shards, chunk", [(3, 3, 1 << 22), (4, 2, 50), (2, 1, 9)])
def test_matches_brute_force(spark, monkeypatch, longest, shards, chunk):
    rows = made_up_rows()
    whole = phrases.word_chunks
    monkeypatch.setattr(phrases, "word_chunks", lambda t, a, b: whole(t, a, b, chunk))
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = collocations(df, longest=longest, shards=shards).collect()
    assert sorted(tuple(r) for r in got) == sorted(brute(rows, longest))
    assert len(got) > 20


def test_counts_and_top(spark):
    rows = made_up_rows(5)
    df = spark.createDataFrame(rows, "lang string, text string")
    found, totals = count_all(rows, 3)
    expected = {k: n for k, n in found.items() if n >= 10} | {(lang, ""): n for lang, n in totals.items() if n}
    assert {(r["lang"], r["phrase"]): r["n"] for r in frequent_phrases(df).collect()} == expected
    assert sorted(tuple(r) for r in collocations(df, top=3).collect()) == sorted(brute(rows, top=3))


def test_no_phrase_starts_before_its_parts():
    """Slots that other phrases took earlier must not let a longer phrase skip a part of its cycle."""
    chunk = next(phrases.word_chunks(pa.array(["a b c"]), phrases.BLANKS, phrases.BREAKS))
    langs = phrases.string_hashes(pa.array(["en"]))
    since = np.full(1 << 16, 1, np.uint8)
    since[phrases._slots(phrases.mix(phrases.string_hashes(chunk.words), langs[chunk.rows]), since)] = 3
    assert [ready.tolist() for _, _, ready in phrases._ends(chunk, langs, since, 3)] == [[0, 0, 0], [3, 3], [3]]


def test_phrases_that_share_slots_are_counted_in_full(spark):
    rows = made_up_rows(7)
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found, totals = count_all(rows, 3)
    expected = {k: n for k, n in found.items() if n >= 10} | {(lang, ""): n for lang, n in totals.items() if n}
    for slots in (16, 64):
        assert {(r["lang"], r["phrase"]): r["n"] for r in frequent_phrases(df, slots=slots).collect()} == expected


def test_empty_table_and_other_columns(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    rows = [("en", "big deal", i, "h", 1) for i in range(12)]
    got = collocations(spark.createDataFrame(rows, "lang string, text string, n int, shard string, words int"))
    assert [tuple(r) for r in got.collect()] == [("en", 1, "big deal", 12, 12, 12, 24, 1_000_000)]


def test_large_counts_stay_exact(spark):
    big = 3_000_000_019
    found = spark.createDataFrame([("en", "", 0, 9 * big), ("en", "a", 1, big + 7), ("en", "b", 1, big + 1), ("en", "a b", 2, big)],
                                  "lang string, phrase string, words int, n long")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrases, "frequent_phrases", lambda *args: found)
        row = collocations(found).first()
    assert row["score"] == 1_000_000 * big * big // ((big + 7) * (big + 1))


def test_counts_are_handed_on_in_small_batches():
    """A task that hands on all its counts at once holds them several times over."""
    words = " ".join(f"w{i}" for i in range(70_000))
    batch = pa.record_batch([pa.array(["en"]), pa.array([words])], ["lang", "text"])
    shared = SimpleNamespace(value=np.full(1 << 10, 255, np.uint8))
    sent = list(phrases._count_hashes(shared, 0, 3, 1)(iter([batch])))
    assert max(b.num_rows for b in sent) <= 1 << 16
    assert sum(b.num_rows for b in sent) == 70_001
    assert sum(sum(b.column("n").to_pylist()) for b in sent) == 140_000


def test_counting_takes_little_memory():
    """Several tasks share an executor, so each must stay small however many phrases its texts hold."""
    words = " ".join(map(str, np.random.default_rng(3).integers(0, 1 << 40, 1_200_000)))
    batch = pa.record_batch([pa.array(["en"]), pa.array([words])], ["lang", "text"])
    shared = SimpleNamespace(value=np.ones(1 << 16, np.uint8))
    tracemalloc.start()
    try:
        found = sum(b.num_rows for b in phrases._count_hashes(shared, 1, 3, 3)(iter([batch])))
        assert tracemalloc.get_traced_memory()[1] < 100_000_000
    finally:
        tracemalloc.stop()
    assert found > 3_500_000
