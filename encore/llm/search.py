"""Ranked lexical search: the best documents for each of a set of query texts.

The occurrences of the queries' terms form a grid of terms by documents, whose cells hold each term's impact
on the score of a document.  Every task keeps its documents' grid as a K2-treap, a quadtree without its
empty cells in which each cell stores the largest impact below it.  A query descends along the rows of all
its terms at once: it halves the range of documents whose largest possible score is highest, until no
range can hold a better document than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tokens import word_chunks
from encore.sources.workspace import stored

#: Bytes between terms: ASCII characters other than letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_RANGES = 256
_CHILD = np.array([[bin(mask & ((1 << q) - 1)).count("1") if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)])


def _spread(x: np.ndarray) -> np.ndarray:
    """The bits of 31-bit numbers, moved to the even places."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << shift)) & mask
    return x


class ImpactGrid:
    """A K2-treap over (row, column) cells with positive values."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(int(max(rows.max(), columns.max())).bit_length(), 1) if len(rows) else 1
        codes = _spread(rows.astype(np.int64)) << 1 | _spread(columns.astype(np.int64))
        order = np.argsort(codes)
        codes, best = codes[order], values[order].astype(np.int64)
        #: from single cells up: largest value in each cell, its filled quarters, and where they begin one level below
        self.levels = [(best, None, None)]
        for _ in range(self.height):
            begins = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            quarters = np.bitwise_or.reduceat(1 << (codes & 3), begins) if len(codes) else codes
            best = np.maximum.reduceat(best, begins) if len(codes) else best
            codes = codes[begins] >> 2
            self.levels.append((best, quarters, begins))

    def _halves(self, level: int, cells: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The cells one level below of each row (second axis), for the left and the right half of each range."""
        _, quarters, begins = self.levels[level]
        lower = (rows >> (level - 1) & 1) * 2
        inside = np.maximum(cells, 0)
        masks = np.where(cells < 0, 0, quarters[inside])
        places = [_CHILD[masks, lower + side] for side in (0, 1)]
        return np.concatenate([np.where(p < 0, -1, begins[inside] + p) for p in places])

    def best_columns(self, rows: np.ndarray, weights: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` columns with the highest positive weighted sums over ``rows``, and the sums; ties go to lower columns."""
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.levels[0][0]) or not len(rows):
            return found, scores
        least = 1
        root = np.zeros((1, len(rows)), np.int64)
        ranges = {self.height: (np.array([self.levels[-1][0][0] * weights.sum()]), np.zeros(1, np.int64), root)}
        while ranges:
            level = max(ranges, key=lambda k: ranges[k][0].max())
            bounds, starts, cells = ranges.pop(level)
            if bounds.max() < least:
                break
            likely = np.flatnonzero(bounds >= least)
            if len(likely) > _RANGES:
                chosen = np.argpartition(-bounds[likely], _RANGES)
                later = likely[chosen[_RANGES:]]
                ranges[level] = bounds[later], starts[later], cells[later]
                likely = likely[chosen[:_RANGES]]
            below = self._halves(level, cells[likely], rows)
            starts = np.concatenate([starts[likely] * 2, starts[likely] * 2 + 1])
            bounds = np.where(below < 0, 0, self.levels[level - 1][0][np.maximum(below, 0)]) @ weights
            good = np.flatnonzero(bounds >= least)
            bounds, starts, below = bounds[good], starts[good], below[good]
            if level == 1:
                found, scores = np.r_[found, starts], np.r_[scores, bounds]
                order = np.lexsort((found, -scores))[:top]
                found, scores = found[order], scores[order]
                least = int(scores[-1]) if len(scores) == top else 1
            elif len(good):
                if level - 1 in ranges:
                    old = ranges[level - 1]
                    bounds, starts, below = (np.concatenate([a, b]) for a, b in zip(old, (bounds, starts, below)))
                ranges[level - 1] = bounds, starts, below
        return found, scores


def _terms(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for chunk in word_chunks(texts, BETWEEN):
        yield chunk.words, chunk.rows


def _find_terms(vocabulary: Broadcast):
    """A task that gives, for each document, its number of terms, and which of the vocabulary it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = vocabulary.value
        for batch in batches:
            n = np.zeros(batch.num_rows, np.int64)
            parts, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for words, rows in _terms(batch.column("text")):
                n += np.bincount(rows, minlength=len(n))
                known = pc.index_in(words, value_set=terms).fill_null(-1).to_numpy(zero_copy_only=False)
                hit = known >= 0
                part, count = np.unique(rows[hit] * len(terms) + known[hit], return_counts=True)
                parts.append(part)
                counts.append(count)
            cells, which = np.unique(np.concatenate(parts), return_inverse=True)
            times = np.bincount(which, np.concatenate(counts), len(cells)).astype(np.int64)
            rows = cells // max(len(terms), 1)
            ends = pa.array(np.searchsorted(rows, np.arange(len(n) + 1)).astype(np.int32))
            yield pa.record_batch([batch.column("doc_id"), pa.array(n),
                                   pa.ListArray.from_arrays(ends, pa.array((cells - rows * len(terms)).astype(np.int32))),
                                   pa.ListArray.from_arrays(ends, pa.array(times))], ["doc_id", "n", "terms", "times"])
    return run


def _search(shared: Broadcast, documents: int, length: int, top: int, block: int):
    """A task that finds the best of its documents for each query, ``block`` documents at a time."""
    def best(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, weights, queries = shared.value
        table = pa.Table.from_batches(batches).combine_chunks()
        table = table.take(pc.sort_indices(table, sort_keys=[("doc_id", "ascending")], null_placement="at_start"))
        terms, times = (table.column(name).combine_chunks() for name in ("terms", "times"))
        n = np.repeat(table.column("n").to_numpy(), np.diff(terms.offsets))
        norms = {k: 50 + 50 * k * documents // length for k in np.unique(n).tolist()}
        sizes, which = np.unique(n, return_inverse=True)
        m = np.array([norms[k] for k in sizes.tolist()], np.int64)[which]
        tf = times.flatten().to_numpy()
        columns = np.repeat(np.arange(len(terms)), np.diff(terms.offsets))
        grid = ImpactGrid(place[terms.flatten().to_numpy()], columns, 1_000_000_000 * tf // (1000 * tf + 20 * m))
        for number, query in enumerate(queries):
            found, scores = grid.best_columns(place[query], weights[query], top)
            if len(found):
                yield pa.record_batch([pa.array(np.full(len(found), number, np.int32)), table.column("doc_id").take(pa.array(found)).combine_chunks(),
                                       pa.array(scores)], ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= block:
                yield from best(held)
                held, rows = [], 0
        if rows:
            yield from best(held)
    return run


def _query_blocks(queries: DataFrame, size: int) -> Iterator[list[tuple]]:
    """(item_id, text) pairs in lists of about ``size`` characters."""
    block, held = [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        held += len(row["text"] or "")
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block


def _rank_block(documents: DataFrame, block: list[tuple], kind: str, top: int, block_documents: int) -> DataFrame:
    spark = documents.sparkSession
    found = list(_terms(pa.array([text for _, text in block], pa.string())))
    words = pa.chunked_array([w for w, _ in found], pa.string()).combine_chunks().dictionary_encode()
    rows = np.concatenate([r for _, r in found]) if found else np.empty(0, np.int64)
    queries = [np.unique(np.asarray(words.indices)[rows == i]) for i in range(len(block))]
    vocabulary = spark.sparkContext.broadcast(words.dictionary)
    doc = documents.schema["doc_id"].dataType.simpleString()
    held = stored(documents.select("doc_id", "text").mapInArrow(
        _find_terms(vocabulary), f"doc_id {doc}, n bigint, terms array<int>, times array<bigint>"), "search-terms")
    size = held.where("n > 0").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("length")).first()
    holders = np.zeros(len(words.dictionary), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
    place = np.argsort(np.argsort(holders, kind="stable"))  # terms alike in frequency share cells, which keeps bounds tight
    shared = spark.sparkContext.broadcast((place, weights, queries))
    best = held.where(F.size("terms") > 0).mapInArrow(
        _search(shared, size["documents"], size["length"] or 1, top, block_documents), f"query int, doc_id {doc}, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query int, item_id {kind}")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 50, block_documents: int = 1 << 15,
                   query_chars: int = 5_000_000) -> DataFrame:
    """The ``top`` documents for each row of ``queries`` (``item_id``, ``text``): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all non-ASCII characters, A-Z in lower case.  A document
    scores, for each distinct term of the query that it holds, the term's weight (the logarithm of its rarity)
    times an impact that grows with the term's occurrences and falls with the document's length.  Only
    positive scores are ranked; equal ones by ascending ``doc_id``, null first.  Null and wordless texts match
    nothing.  Every row of either table counts on its own, repeated ones too.  Queries are taken in blocks of
    about ``query_chars`` characters, each searched in one go over all documents.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    doc = documents.schema["doc_id"].dataType.simpleString()
    parts = [_rank_block(documents, block, kind, top, block_documents) for block in _query_blocks(queries, query_chars)]
    empty = documents.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id {doc}, score bigint")
    return reduce(DataFrame.unionByName, parts) if parts else empty
