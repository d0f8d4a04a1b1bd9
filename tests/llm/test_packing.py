"""Packing: exact tokens, no gaps, no overlaps, few sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from encore.llm.packing import best_fit, pack_documents, pack_pieces, token_ids
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("text", ["", "Hello  World", "it's a test\r\n\tx", "é ́x 'S don't<|endoftext|>!",
                                  "Ünïcode 123 ..!? ΑΣ ΣΑΣ", "\x1c\x1d a\x85b", "emoji 👩‍👩‍👧 字漢", "İstanbul ŉa Éa'' it'S! ß?. ...x ª2 a1.",
                                  "a×b ÷ ǅ ƻa «quoted» 3rd x<|ENDOFTEXT|> é…. ok.... e\u0301. <\u0338 a=\u0338 I'LL \x00a\x00 Ȧb' end\u00a0x"])
def test_ids_equal_the_tokenizer(tokenizer, text):
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids + [1]
    assert np.frombuffer(next(token_ids([text], tokenizer)), "<u4").tolist() == ids


def check(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_best_fit_fills_the_least_room():
    assert best_fit([6, 3, 4, 7], 10) == [(0, 0), (3, 7), (0, 6), (3, 0)]


def test_documents(documents, tokenizer):
    rows = ODD + [(50 + i, "word " * n) for i, n in enumerate([99, 100, 250, 31, 5, 5, 64])]
    out = pack_documents(documents(rows), tokenizer, capacity=100).collect()
    check(out, 100)
    pieces = sorted((r["piece"], r["start"], r["length"]) for r in out if r["doc_id"] == 52)
    assert pieces == [(0, 0, 100), (1, 100, 100), (2, 200, 51)]
    ids = next(token_ids(["word " * 250], tokenizer))
    assert [r["ids_crc32"] for r in out if r["doc_id"] == 52 and r["piece"] == 2] == [zlib.crc32(ids[800:])]
    assert sum(r["doc_id"] == 7 for r in out) == 2 and len(out) == len(rows) + 3
    assert pack_documents(documents([]), tokenizer).count() == 0


def test_rounds_reach_the_least_number_of_sequences(spark):
    rng = random.Random(3)
    lengths = [rng.randrange(1, 400) for _ in range(3000)]
    pieces = spark.createDataFrame([(n,) for n in lengths], "length bigint")
    used = check(pack_pieces(pieces, 1000, group_items=200, fan_in=4).collect(), 1000)
    assert used <= -(-sum(lengths) // 1000) + 2
    large = spark.createDataFrame([(600,)] * 500, "length bigint")  # none fits with another
    assert check(pack_pieces(large, 1000, group_items=50).collect(), 1000) == 500
