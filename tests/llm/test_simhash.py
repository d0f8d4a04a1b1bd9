"""SimHash groups against all pairs compared in plain Python."""

from __future__ import annotations

import random

import pytest
import xxhash

from encore.llm.simhash import keep_one_per_group, near_duplicates, near_fingerprints, simhash
from tests.llm.conftest import ODD


def plain_simhash(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(values, distance):
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


@pytest.mark.parametrize("text", ["", None, "one", "One two", "a b c d e", "x " * 500, "É é ß\x0b tab\tnew\nline"])
def test_fingerprint(text):
    assert simhash(text) % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("bits", [1, 2])
def test_links_match_all_pairs(spark, bits):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):  # chains of near values, two or three bits apart
        for _ in range(rng.randrange(4)):
            for _ in range(rng.randrange(1, 4)):
                v ^= 1 << rng.randrange(64)
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    expected = {v: c for v, c in components(signed_xor(signed), bits).items() if v != c}
    df = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    assert {r["fp"]: r["component"] for r in near_fingerprints(df, bits).collect()} == expected


class _Bits(int):
    """A signed value whose distance is that of its 64-bit pattern."""

    def __xor__(self, other):
        return (int(self) ^ int(other)) & ((1 << 64) - 1)


def signed_xor(values):
    return [_Bits(v) for v in values]


def test_documents(documents):
    text = " ".join(f"word{i}" for i in range(300))
    rows = ODD + [(20, text), (21, text), (22, text + " more"), (23, "another text altogether, on its own")]
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates(documents(rows)).collect()}
    assert {(1, 1), (2, 1), (3, 1), (7, 7), (20, 20), (21, 20), (23, 23), (None, None)} <= got
    kept = [r["doc_id"] for r in keep_one_per_group(documents(rows)).collect()]
    assert kept.count(7) == 2 and kept.count(None) == 1 and not {2, 3, 21} & set(kept) and {1, 20, 23} <= set(kept)
    assert near_duplicates(documents([])).count() == 0
