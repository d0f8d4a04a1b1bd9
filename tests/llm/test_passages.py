"""Repeated passages against a plain-Python version."""

from __future__ import annotations

import random

from encore.llm.passages import _located, drop_repeated_passages
from tests.llm.conftest import ODD


def brute(rows, size=13):
    first, out = {}, []
    split = [(-1 if d is None else d, (t or "").encode().split()) for d, t in rows]
    for doc, words in split:
        for i in range(len(words) - size + 1):
            key = tuple(words[i:i + size])
            first[key] = min(doc, first.get(key, doc))
    for (doc_id, _), (doc, words) in zip(rows, split):
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            if first[tuple(words[i:i + size])] < doc:
                gone[i:i + size] = [True] * size
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out.append((doc_id, kept, len(words), sum(gone)))
    return out


def test_matches_brute_force(documents):
    rng = random.Random(4)
    shared = [[f"p{k}w{i}" for i in range(rng.randrange(12, 60))] for k in range(6)]
    rows = list(ODD)
    for doc in range(100, 140):
        words = []
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 3)
            words += [f"own{rng.randrange(10**6)}" for _ in range(rng.randrange(9))] + passage[cut:]
        rows.append((doc, rng.choice([" ", "\n", "\t "]).join(words)))
    rows.append((99, " ".join(" ".join(p) + f" gap{i}" for i, p in enumerate(shared))))  # every passage first stands here
    rows += [(150, "one " * 40), (151, "two " * 5 + "one " * 20), (139, rows[-1][1]), (152, rows[20][1])]
    got = sorted((tuple(r) for r in drop_repeated_passages(documents(rows)).collect()), key=str)
    assert got == sorted(brute(rows), key=str)
    assert sum(r[3] for r in got) > 300
    assert drop_repeated_passages(documents([])).count() == 0


def test_located_words_match_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        size, letters = rng.choice([1, 2, 3, 4, 5, 13]), "abcdefgh"[:rng.choice([1, 2, 3, 8])]
        passages = {" ".join(rng.choices(letters, k=rng.randint(size, 5 * size))): rng.randrange(6) for _ in range(4)}
        texts = []
        for _ in range(4):
            own, copied = rng.choices(letters, k=rng.randrange(40)), rng.choice(list(passages)).split()
            texts.append((rng.randrange(7), " ".join(own[:5] + copied[rng.randrange(3):] + own[5:]).encode().split()))
        for (doc, words), gone in zip(texts, _located(texts, passages, size)):
            earlier = [p.encode().split() for p, owner in passages.items() if owner < doc]
            known = {tuple(p[i:i + size]) for p in earlier for i in range(len(p) - size + 1)}
            wanted = [False] * len(words)
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in known:
                    wanted[i:i + size] = [True] * size
            assert gone.tolist() == wanted
