"""Removing passages that an earlier document already holds, located by Aho-Corasick automata.

1. Confirm recurring passages.  Two texts that share a window of words also share its anchor, the
   smallest hash among the shorter runs inside it.  So only windows whose anchor occurs in several
   documents are hashed and counted, and each recurring window gets its first document.
2. Hand each document the single passages, from the first documents that hold them, that its windows stand in.
3. Compile automata over those passages, one for each small batch of documents, and stream the batch through
   it.  A batch's automaton holds only what its documents can contain, so the work grows with the
   input, and every match compares the words themselves.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, compress, islice

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import run_hashes, split_words, text_blocks, word_hashes
from encore.sources.workspace import brief_shuffles, fresh_dir, remove_own_dir, stored

#: Words of the passages that one automaton is made from at most, unless a single document needs more.
_AUTOMATON_WORDS = 500_000
_BLOCK_CHARS = 1 << 19
#: Found blocks whose surroundings are compared at a time.
_COMPARED = 1 << 17
_LETTERS = np.random.default_rng(5).integers(0, 64, 1 << 16)
_NO_ID = -(1 << 63)


def _hashed(texts: list):
    """The word hashes of each text."""
    for block in text_blocks(texts, _BLOCK_CHARS):
        yield from word_hashes(block, None)


def _windows(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each window of ``size`` words."""
    return run_hashes(words, size).view(np.int64) if len(words) >= size else np.empty(0, np.int64)


def _window_anchors(words: np.ndarray, size: int) -> np.ndarray:
    """The anchor of each window of ``size`` words."""
    if len(words) < size:
        return np.empty(0, np.int64)
    inner = (size + 1) // 2
    least, runs = run_hashes(words, inner), 1
    while runs < size - inner + 1:
        step = min(runs, size - inner + 1 - runs)
        least, runs = np.minimum(least[:-step], least[step:]), runs + step
    return least.view(np.int64)


def _anchors(text: Column, size: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(_window_anchors(words, size)) for words in _hashed(list(texts))], dtype=object)

    return of(text)


def _anchored_windows(text: Column, anchors: Column, size: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def of(texts: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([np.unique(_windows(words, size)[np.isin(_window_anchors(words, size), wanted)])
                          for words, wanted in zip(_hashed(list(texts)), shared)], dtype=object)

    return of(text, anchors)


def _passages(text: Column, windows: Column, size: int) -> Column:
    """The stretches of a text that its given windows cover, words joined by a space, each with its windows."""
    @F.pandas_udf("array<struct<text:string,windows:array<bigint>>>")
    def of(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        out = []
        for text, keep, hashes in zip(texts, wanted, _hashed(list(texts))):
            found = _windows(hashes, size)
            starts = np.flatnonzero(np.isin(found, keep))
            words = split_words(text, None)
            # windows that follow one another make one passage; others overlap without joining into new windows
            cuts = np.flatnonzero(np.diff(starts) > 1) + 1
            out.append([{"text": b" ".join(words[run[0]:run[-1] + size]).decode(), "windows": found[run]}
                        for run in np.split(starts, cuts) if len(run)])
        return pd.Series(out, dtype=object)

    return of(text, windows)


def _numbered(parts: list[list[int]], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """All parts in one array, a ``gap`` after each, and where each part starts."""
    lengths = np.array([len(p) + 1 for p in parts])
    return np.fromiter(chain.from_iterable(chain(p, (gap,)) for p in parts), np.int64, lengths.sum()), np.cumsum(lengths) - lengths


def _letters(numbers: np.ndarray) -> str:
    """One of 64 characters for each number, and another for all negative ones.

    An automaton's state searches its next characters one by one, so they must be few.
    """
    return np.where(numbers < 0, 64, _LETTERS[numbers & (len(_LETTERS) - 1)]).astype(np.uint8).tobytes().decode("ascii")


def _located(texts: list[tuple[int, list[bytes]]], passages: dict[str, int], size: int) -> list[np.ndarray]:
    """For each (doc, words), which words stand in a window of a passage that an earlier document owns.

    The automaton holds the passages cut into blocks so short that every window has a whole one.  Where a
    block is found, the words around it are compared with those around it in the passage.
    """
    step = (size + 1) // 2
    around = size - step
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    known, heads = _numbered([list(map(numbers.__getitem__, split_words(p, None))) for p in passages], -1)
    owners = np.repeat(np.fromiter(passages.values(), np.int64, len(passages)), np.diff(heads, append=len(known)))
    heads = np.repeat(heads, np.diff(heads, append=len(known)))
    at = np.arange(len(known))
    known = np.pad(known, (around, size), constant_values=-1)
    blocks = at[(at - heads) % step == 0]
    blocks = blocks[(np.lib.stride_tricks.sliding_window_view(known, step)[around + blocks] >= 0).all(axis=1)]
    # equal surroundings count once, for their first owner
    blocks = blocks[np.argsort(owners[blocks], kind="stable")]
    places = np.lib.stride_tricks.sliding_window_view(known, size + around)
    contexts = np.sort(np.unique(places[blocks], axis=0, return_index=True)[1])
    owners, places = owners[blocks[contexts]], places[blocks[contexts]]

    letters = _letters(places[:, around:size].ravel())
    holding: dict[str, list[int]] = {}
    for i in range(len(places)):
        holding.setdefault(letters[i * step:(i + 1) * step], []).append(i)
    automaton = ahocorasick.Automaton()
    for block, where in holding.items():
        automaton.add_word(block, where)
    automaton.make_automaton()

    data, heads = _numbered([[numbers.get(w, -2) for w in words] for _, words in texts], -3)
    docs = np.repeat(np.array([doc for doc, _ in texts], np.int64), np.diff(heads, append=len(data)))
    around_hit = np.lib.stride_tricks.sliding_window_view(np.pad(data, (around, size), constant_values=-3), size + around)
    found = np.zeros(len(data) + around + size, bool)
    hits = ((end - step + 1, i) for end, where in automaton.iter(_letters(data)) for i in where)
    while some := list(islice(hits, _COMPARED)):
        start, context = np.array(some, np.int64).T
        earlier = owners[context] < docs[start]
        start, context = start[earlier], context[earlier]
        differ = np.pad(np.cumsum(around_hit[start] != places[context], axis=1), ((0, 0), (1, 0)))
        hit, shift = np.nonzero(differ[:, size:] == differ[:, :around + 1])
        found[start[hit] + shift] = True  # shifted by ``around``
    starts = np.cumsum(found)
    covered = starts[around:around + len(data)] > np.pad(starts, (size, 0))[around:around + len(data)]
    return [covered[head:head + len(words)] for head, (_, words) in zip(heads, texts)]


def _without(doc: Column, text: Column, passages: Column, size: int) -> Column:
    @F.pandas_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def of(docs: pd.Series, texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows: list = [None] * len(texts)
        block: list[tuple[int, int, list[bytes]]] = []
        shared: dict[str, int] = {}
        held = 0

        def locate():
            for (row, _, words), gone in zip(block, _located([b[1:] for b in block], shared, size)):
                kept = b" ".join(compress(words, (~gone).tolist()))
                rows[row] = (kept.decode(), len(words), int(gone.sum()))

        for row, (doc, text, own) in enumerate(zip(docs, texts, known)):
            words = split_words(text, None)
            if own is None or not len(own):  # it shares no window with an earlier document
                rows[row] = (b" ".join(words).decode(), len(words), 0)
                continue
            block.append((row, doc, words))
            for passage in own:
                if passage["text"] not in shared:
                    shared[passage["text"]] = passage["first"]
                    held += passage["text"].count(" ") + 1
                shared[passage["text"]] = min(shared[passage["text"]], passage["first"])
            if held >= _AUTOMATON_WORDS:
                locate()
                block, shared, held = [], {}, 0
        if block:
            locate()
        return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])

    return of(doc, text, passages)


def drop_repeated_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """doc_id, text, n_words, n_removed: texts without words that an earlier document's passage covers.

    A word goes if it lies in a window of ``size`` words whose sequence also stands in a document with a
    smaller ``doc_id``.  Words are cut at ASCII white space and compared unchanged; the kept ones are
    joined by a space.  Null and wordless texts become empty.  Repeated rows of a document are treated alike.
    """
    docs = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id"))

    def recurring(pairs: DataFrame) -> DataFrame:
        return (pairs.groupBy("h").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                .where("first < last").select("h", "first"))

    spark, root = documents.sparkSession, fresh_dir(documents.sparkSession, "passages")

    def written(df: DataFrame, name: str) -> DataFrame:
        """``df`` as a table that is removed once the next one is made from it."""
        with brief_shuffles(spark):
            df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    anchors = written(docs.select("id", _anchors(F.col("text"), size).alias("own")), "anchors").select("id", F.explode("own").alias("h"))
    shared = written(anchors.join(recurring(anchors), "h").groupBy("id").agg(F.collect_set("h").alias("anchors")), "shared")
    remove_own_dir(spark, f"{root}/anchors")
    windows = written(docs.join(shared, "id").select("id", F.explode(_anchored_windows(F.col("text"), F.col("anchors"), size))
                                                     .alias("h")), "windows")
    remove_own_dir(spark, f"{root}/shared")
    origins = written(recurring(windows).groupBy("first").agg(F.collect_set("h").alias("windows")), "origins")
    passages = written(docs.join(origins, docs["id"] == origins["first"])
                       .select("first", F.posexplode(_passages(F.col("text"), F.col("windows"), size)).alias("place", "passage"))
                       .select("first", "place", "passage.*"), "passages")
    remove_own_dir(spark, f"{root}/origins")
    homes = (passages.select(F.explode("windows").alias("h"), F.struct("first", "place").alias("home"))
             .groupBy("h").agg(F.min("home").alias("home")))
    wanted = written(windows.join(homes, "h").where("home.first < id").select("id", "home.*").distinct(), "wanted")
    remove_own_dir(spark, f"{root}/windows")
    needed = stored(wanted.join(passages.select("first", "place", "text").distinct(), ["first", "place"])
                    .groupBy("id").agg(F.collect_list(F.struct("first", "text")).alias("passages")), "passages")
    remove_own_dir(spark, root)
    result = docs.join(needed, "id", "left").select("doc_id", _without(F.col("id"), F.col("text"), F.col("passages"), size).alias("r"))
    return result.select("doc_id", "r.*")
