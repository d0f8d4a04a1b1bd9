"""Finding benchmark items inside documents: size-partitioned MinHash containment search.

A short item inside a long document hardly changes the document's MinHash.  Items are therefore
grouped by size (their number of shingles, in powers of two), and for each group every document is
covered with windows twice as long as the group's longest item, so an item lies whole in some window of
a like size.  A window and an item that share a minimum under any of the hash functions are a
candidate pair, whose share of common shingles is then computed exactly.  Items shorter than a shingle are
looked up among the documents' runs of as many words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.words import PLAIN, run_hashes, shingles, split_words, text_blocks, word_hashes

HASHES = 48
_MIX = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK_CHARS = 1 << 19


class ItemIndex:
    """Benchmark items by size group, with their MinHashes."""

    def __init__(self, items: list, n_words: int, threshold: float):
        """``items``: (item_id, text) pairs."""
        self.n_words, self.threshold = n_words, threshold
        self.ids = [item for item, _ in items]
        self.shingles: dict[int, set[bytes]] = {}
        groups: dict[int, list[tuple[np.uint64, int]]] = {}
        short: dict[int, list[tuple[np.uint64, int]]] = {}
        for number, (_, text) in enumerate(items):
            words = split_words(text, PLAIN)
            if words:
                self.shingles[number] = set(shingles(words, n_words))
                hashes = run_hashes(word_hashes([text], PLAIN)[0], n_words)
                if len(words) < n_words:
                    short.setdefault(len(words), []).append((hashes[0], number))
                    continue
                size = 1 << (len(hashes) - 1).bit_length()
                groups.setdefault(size, []).extend(((hashes * m).min(), number) for m in _MIX)
        self.groups = []
        for size, rows in sorted(groups.items()):
            rows.sort()
            values = np.array([v for v, _ in rows], np.uint64)
            likely = np.zeros(1 << 20, bool)
            likely[values >> np.uint64(44)] = True
            self.groups.append((size, values, np.array([n for _, n in rows]), likely))

        #: items shorter than a shingle, by number of words: sorted hashes and the items
        self.short = {n: (np.array([v for v, _ in sorted(rows)], np.uint64), np.array([i for _, i in sorted(rows)]))
                      for n, rows in short.items()}

    def short_items(self, words: np.ndarray, text: str) -> list[int]:
        """The items shorter than a shingle that stand in the text, whose word hashes are given."""
        found = []
        for n, (values, numbers) in self.short.items():
            if len(words) >= n:
                likely = numbers[np.isin(values, run_hashes(words, n))].tolist()
                own = set(shingles(split_words(text, PLAIN), n)) if likely else set()
                found += [i for i in likely if self.shingles[i] <= own]
        return found

    def candidates(self, texts: list[np.ndarray]) -> list[set[int]]:
        """For each text's shingle hashes, the items that share a minimum with a window of their size group."""
        found: list[set[int]] = [set() for _ in texts]
        if not self.groups or not texts:
            return found
        largest, size = self.groups[-1][0], self.groups[0][0]
        # each text is filled up with its last hash, which changes no minimum, to whole windows of its own
        tails = [2 * largest - len(h) % largest for h in texts]
        row = np.concatenate([part for h, n in zip(texts, tails) for part in (h, np.repeat(h[-1:], n))])
        ends = np.cumsum([len(h) + n for h, n in zip(texts, tails)])
        starts = np.arange(0, len(row), size)
        minima = np.stack([np.minimum.reduceat(row * m, starts) for m in _MIX])
        for group, values, numbers, likely in self.groups:
            if group > size:
                minima = np.minimum.reduceat(minima, np.arange(0, minima.shape[1], group // size), axis=1)
                size = group
            windows = np.minimum(minima[:, :-1], minima[:, 1:])
            function, at = np.nonzero(likely[windows >> np.uint64(44)])
            seen = windows[function, at]
            low, high = np.searchsorted(values, seen), np.searchsorted(values, seen, "right")
            hit = np.flatnonzero(high > low)
            owner = np.searchsorted(ends, at[hit] * size, "right")
            for text, lo, hi in set(zip(owner.tolist(), low[hit].tolist(), high[hit].tolist())):
                found[text].update(numbers[lo:hi].tolist())
        return found

    def matches(self, texts: list) -> list[list[dict]]:
        """For each text, the items it contains by exact comparison of shingles."""
        out: list[list[dict]] = []
        for block in text_blocks(texts, _BLOCK_CHARS):
            words = word_hashes(block, PLAIN)
            hashes = [run_hashes(h, self.n_words) for h in words]
            filled = [i for i, h in enumerate(hashes) if len(h)]
            found: list[list[dict]] = [[] for _ in block]
            for i, items in zip(filled, self.candidates([hashes[i] for i in filled])):
                if items:
                    own = set(shingles(split_words(block[i], PLAIN), self.n_words))
                    shares = [(n, len(self.shingles[n] & own) / len(self.shingles[n])) for n in sorted(items)]
                    found[i] = [{"item_id": self.ids[n], "containment": s} for n, s in shares if s >= self.threshold]
            if self.short:
                for own, text, matched in zip(words, block, found):
                    matched += [{"item_id": self.ids[n], "containment": 1.0} for n in self.short_items(own, text)]
            out += found
        return out


def _item_blocks(benchmark: DataFrame, block_chars: int):
    """(item_id, text) pairs in lists of at most ``block_chars`` characters (or one longer item)."""
    block, used = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        size = len(row["text"] or "")
        if block and used + size > block_chars:
            yield block
            block, used = [], 0
        block.append((row["item_id"], row["text"]))
        used += size
    if block:
        yield block


def _matcher(shared: Broadcast, kind: str):
    @F.pandas_udf(kind)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.matches(list(texts)), dtype=object)

    return of


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, n_words: int = 5, threshold: float = 0.8,
                      block_chars: int = 20_000_000) -> DataFrame:
    """``documents`` plus ``matches``: array of (item_id, containment) for the benchmark items they contain.

    Containment is the share of an item's distinct ``n_words``-word shingles that stand in the document,
    ignoring case of A-Z, ASCII punctuation and white space.  An item shorter than ``n_words`` words is
    contained if all its words stand in the document in a row.  Null and wordless texts and items match nothing; repeated items
    count once.  Every task holds the benchmark in blocks of at most ``block_chars`` characters, each
    compared with all documents.  A column named ``matches`` is replaced.
    """
    context = documents.sparkSession.sparkContext
    kind = f"array<struct<item_id:{benchmark.schema['item_id'].dataType.simpleString()},containment:double>>"
    found = [F.array().cast(kind)]
    for block in _item_blocks(benchmark, block_chars):
        found.append(_matcher(context.broadcast(ItemIndex(block, n_words, threshold)), kind)(F.col("text")))
    return documents.withColumn("matches", F.array_distinct(F.concat(*found)))
