"""Phrases whose words stand together more often than their parts suggest, per language.

Frequent phrases are found by dynamic itemset counting.  The documents are dealt into shards that are
scanned in turn, over and over.  Words are counted from the start; a longer phrase joins as soon as both
phrases that it is made of (all but its last word, all but its first) are known to be frequent, and
it is done after one full cycle from there.  So short and long phrases are counted in the same scans.
A phrase is known to be frequent once some chunk of text holds it often enough, or else when its cycle is
over and its counts are added up.
Phrases are counted by a 64-bit hash and named at the end.  What is frequent is kept as one step number per
hash slot, a table of fixed size; phrases that share a slot only cost some counting.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tokens import Words, byte_set, mix, string_hashes, word_chunks
from encore.sources.workspace import brief_shuffles, fresh_dir, remove_own_dir, stored

BREAKS = byte_set(".,;:!?\n\x0b\x0c\r")
BLANKS = BREAKS | byte_set(" \t")
SLOTS = 1 << 24
_BITMAP = 1 << 15
_NEVER = 255
#: Counts that a task holds by hash before it hands them on, and phrases that it remembers to have named.
_HELD, _NAMED = 1 << 20, 1 << 22
#: Counts that are handed on at once, as both sides hold them twice meanwhile.
_SENT = 1 << 16
#: The parts of the texts, in percent, that are searched for names one after the other.
_NAMING = ((0, 10), (10, 40), (40, 100))
#: A part that makes up at least one in this many of all words is looked up in a table sent to every task.
_COMMON = 10_000


def _runs(texts: pa.Array, longest: int) -> Iterator[tuple[Words, int]]:
    """The words of each chunk after the last few of the chunk before, and how many those are."""
    tail = Words(pa.array([], pa.string()), np.empty(0, np.int64), np.empty(0, bool))
    for chunk in word_chunks(texts, BLANKS, BREAKS):
        carried = len(tail.rows)
        whole = Words(pa.concat_arrays([tail.words, chunk.words]), np.r_[tail.rows, chunk.rows], np.r_[tail.fresh, chunk.fresh])
        yield whole, carried
        keep = max(0, len(whole.rows) - longest + 1)
        tail = Words(whole.words[keep:], whole.rows[keep:], whole.fresh[keep:])


def _ends(chunk: Words, langs: np.ndarray, since: np.ndarray, longest: int):
    """For each length, the phrases whose parts are frequent: their last words' places, hashes, and since which step."""
    words = mix(string_hashes(chunk.words), langs[chunk.rows])
    at, hashes, ready = np.arange(len(words)), words, np.zeros(len(words), np.uint8)
    for length in range(1, longest + 1):
        yield at, hashes, ready
        if length < longest:
            known, parts = np.full(len(words), _NEVER, np.uint8), np.zeros(len(words), np.uint64)
            # a slot may be taken by another phrase before this one is counted
            known[at], parts[at] = np.maximum(since[_slots(hashes, since)], ready), hashes
            both = np.maximum(known[:-1], known[1:])
            both[chunk.fresh[1:]] = _NEVER
            at = np.flatnonzero(both < _NEVER) + 1
            hashes, ready = mix(parts[at - 1], words[at]), both[at - 1]


def _slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes & np.uint64(len(table) - 1)


def _tally(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes and how often each occurs."""
    which, distinct = pd.factorize(hashes)
    return distinct, np.bincount(which, minlength=len(distinct))


def _summed(tallies: Iterator[tuple[int, int, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The same (words, start, hashes, counts), with the counts of a task added up as far as ``_HELD`` of them allow."""
    held: defaultdict[tuple[int, int], list] = defaultdict(list)
    rows = 0
    for words, start, hashes, n in tallies:
        held[words, start].append((hashes, n))
        rows += len(n)
        if rows >= _HELD:
            for key, parts in held.items():
                hashes, n = map(np.concatenate, zip(*parts))
                which, distinct = pd.factorize(hashes)
                held[key] = [(distinct, np.bincount(which, n, len(distinct)).astype(np.int64))]
            rows = sum(len(parts[0][1]) for parts in held.values())
            if rows * 2 >= _HELD:
                while held:
                    key, parts = held.popitem()
                    yield *key, *parts[0]
                rows = 0
    while held:
        key, parts = held.popitem()
        hashes, n = map(np.concatenate, zip(*parts))
        parts.clear()
        which, distinct = pd.factorize(hashes)
        yield *key, distinct, np.bincount(which, n, len(distinct)).astype(np.int64)


def _count_hashes(shared: Broadcast, step: int, shards: int, longest: int):
    """A task that counts, by hash, the phrases that are in their cycle at this step."""
    def tallies(batches: Iterator[pa.RecordBatch]):
        since = shared.value
        for batch in batches:
            langs = string_hashes(batch.column("lang"))
            for chunk, carried in _runs(batch.column("text"), longest):
                if step < shards:
                    total = np.bincount(chunk.rows[carried:], minlength=len(langs))
                    yield 0, 0, langs[total > 0], total[total > 0]
                for length, (at, hashes, ready) in enumerate(_ends(chunk, langs, since, longest), 1):
                    due = (at >= carried) & (step < ready.astype(int) + shards)
                    for start in np.flatnonzero(np.bincount(ready[due])):
                        yield length, int(start), *_tally(hashes[due & (ready == start)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, start, hashes, n in _summed(tallies(batches)):
            for at in range(0, len(n), _SENT):
                part = n[at:at + _SENT]
                yield pa.record_batch([pa.array(np.full(len(part), length, np.int32)), pa.array(np.full(len(part), start, np.int32)),
                                       pa.array(hashes[at:at + _SENT].view(np.int64)), pa.array(part)], ["words", "start", "h", "n"])
    return run


def _name_phrases(shared: Broadcast, longest: int):
    """A task that names, by hash, the phrases in wanted slots; each once, as far as ``_NAMED`` of them allow."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since, wanted = shared.value
        done = np.empty(0, np.uint64)
        for batch in batches:
            langs = batch.column("lang")
            lang_hashes = string_hashes(langs)
            for chunk, carried in _runs(batch.column("text"), longest):
                for length, (at, hashes, _) in enumerate(_ends(chunk, lang_hashes, since, longest), 1):
                    due = (at >= carried) & wanted[_slots(hashes, wanted)]
                    found, first = np.unique(hashes[due], return_index=True)
                    place = np.searchsorted(done, found)
                    new = np.r_[done, np.uint64(0)][place] != found
                    new |= place == len(done)
                    if new.any():
                        last = at[due][first[new]]
                        parts = [chunk.words.take(pa.array(last - back)) for back in range(length - 1, -1, -1)]
                        yield pa.record_batch([pa.array(found[new].view(np.int64)), pa.array(np.full(len(last), length, np.int32)),
                                               langs.take(pa.array(chunk.rows[last])), pc.binary_join_element_wise(*parts, " ")],
                                              ["h", "words", "lang", "phrase"])
                        done = np.insert(done, place[new], found[new]) if len(done) < _NAMED else found[new]
    return run


def _name_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([pa.array(string_hashes(batch.column("lang")).view(np.int64)), batch.column("lang")], ["h", "lang"])


def _filled_slots(hashes: DataFrame, slots: int) -> np.ndarray:
    """The slots of all hashes ``h``; at most ``slots`` bits reach the driver."""
    slot = F.col("h").bitwiseAND(F.lit(slots - 1))
    bits = (hashes.groupBy((slot / _BITMAP).cast("int").alias("part"))
            .agg(F.bitmap_construct_agg(slot % _BITMAP).alias("bits")))
    found = [np.empty(0, np.int64)]
    with brief_shuffles(hashes.sparkSession):
        rows = bits.collect()
    for row in rows:
        found.append(np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")) + row["part"] * _BITMAP)
    return np.concatenate(found)


def frequent_phrases(documents: DataFrame, longest: int = 3, min_count: int = 10, shards: int = 3, slots: int = SLOTS) -> DataFrame:
    """(lang, phrase, words, n) of every phrase of up to ``longest`` words found at least ``min_count`` times.

    Texts are cut into pieces at ``.,;:!?`` and line ends, pieces into words at spaces and tabs, A-Z in lower
    case; phrases never cross a piece.  A null ``lang`` counts as ``und``, a null text as empty.  For each
    language one more row, with an empty phrase and 0 words, holds the number of all its words.  Texts of
    any length are read in chunks.  ``documents`` is read anew in every scan, so it should be a stored table;
    ``slots``, a power of two, is the size of the table of frequent phrases.
    """
    spark = documents.sparkSession
    root = fresh_dir(spark, "phrases")
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce("text", F.lit("")).alias("text"))
    deal = F.xxhash64("text")
    tasks = max(-(-texts.rdd.getNumPartitions() // shards), spark.sparkContext.defaultParallelism)
    since = np.full(slots, _NEVER, np.uint8)
    step, until = 0, shards
    while step < until:
        shared = spark.sparkContext.broadcast(since)
        (texts.where(F.pmod(deal, F.lit(shards)) == step % shards).coalesce(tasks)
         .mapInArrow(_count_hashes(shared, step, shards, longest), "words int, start int, h long, n long")
         .write.partitionBy("words", "start").parquet(f"{root}/counts/step={step}"))
        shared.destroy()
        counted = spark.read.schema("h long, n long, step int, words int, start int").parquet(f"{root}/counts")
        over = step - shards + 1  # phrases counted since that step have had their full cycle
        with brief_shuffles(spark):
            (counted.where(F.col("start") == over).groupBy("words", "h").agg(F.sum("n").alias("n"))
             .where((F.col("n") >= min_count) | (F.col("words") == 0)).write.parquet(f"{root}/settled/cycle={step}"))
        for past in range(step + 1):
            for words in range(longest + 1):
                remove_own_dir(spark, f"{root}/counts/step={past}/words={words}/start={over}")
        settled = spark.read.schema("words int, h long, n long, cycle int").parquet(f"{root}/settled")
        often = (counted.where((F.col("step") == step) & (F.col("start") != over) & (F.col("n") >= min_count)).select("words", "h")
                 .unionByName(settled.where(F.col("cycle") == step).select("words", "h")))
        found = _filled_slots(often.where(F.col("words").between(1, longest - 1)), slots)
        fresh = found[since[found] == _NEVER]
        since = since.copy()
        step += 1
        since[fresh] = step
        until = step + shards if len(fresh) else until
    remove_own_dir(spark, f"{root}/counts")
    langs = texts.select("lang").distinct().mapInArrow(_name_languages, "h long, lang string")
    named = [settled.where("words = 0").join(langs, "h").select("lang", F.lit("").alias("phrase"), "words", "n")]
    left = settled.where("words > 0").select("words", "h", "n")
    for low, high in _NAMING:  # a small part of the texts names most phrases, so that few are named more than once
        wanted = np.zeros(slots, bool)
        wanted[_filled_slots(left, slots)] = True
        if not wanted.any():
            break
        shared = spark.sparkContext.broadcast((since, wanted))
        names = (texts.where(F.pmod(F.shiftright(deal, 8), F.lit(100)).between(low, high - 1))
                 .mapInArrow(_name_phrases(shared, longest), "h long, words int, lang string, phrase string"))
        with brief_shuffles(spark):
            names = stored(left.join(names, ["words", "h"]).distinct(), "phrase-names")
            left = stored(left.join(names, ["words", "h"], "left_anti"), "unnamed-phrases")
        shared.destroy()
        named.append(names.select("lang", "phrase", "words", "n"))
    with brief_shuffles(spark):
        result = stored(reduce(DataFrame.unionByName, named), "frequent-phrases")
    remove_own_dir(spark, root)
    return result


def _part_counts(parts: DataFrame, phrases: DataFrame, total: int) -> DataFrame:
    """``parts`` with the count ``n`` of each ``part``.

    Common parts stand in very many phrases; there are few of them, as the counts of all words add up
    to ``total``, so they are sent to every task.  The others are joined by name.
    """
    named = phrases.select("lang", F.col("phrase").alias("part"), "n")
    common = F.broadcast(named.where(F.col("n") * _COMMON >= total))
    return (parts.join(common, ["lang", "part"])
            .unionByName(parts.join(common, ["lang", "part"], "left_anti").join(named, ["lang", "part"])))


def collocations(documents: DataFrame, longest: int = 3, min_count: int = 10, cover_percent: int = 50, top: int = 2000,
                 shards: int = 3) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how strongly their parts attract each other.

    A phrase found ``a`` times is cut in two, the parts being found ``l`` and ``r`` times, where
    ``floor(1000000 a a / (l r))`` is lowest (the earliest such cut); that is its ``score``.  Phrases
    that stand inside a longer frequent phrase for at least ``cover_percent`` percent of their count are left
    out.  Returns lang, rank, phrase, a, l, r, n (all words of the language), score; equal scores are ranked
    by ``a``, then by phrase.  A table without frequent phrases gives no rows.
    """
    found = frequent_phrases(documents, longest, min_count, shards)
    totals, phrases = found.where("words = 0").select("lang", "n"), found.where("words > 0")
    total = totals.agg(F.sum("n")).first()[0] or 0
    longer = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    each = F.split("phrase", " ")

    def joined(start, length):
        return F.array_join(F.slice(each, start, length), " ")

    cuts = F.flatten(F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.array(
        F.struct(k.alias("k"), F.lit(True).alias("first"), joined(F.lit(1), k).alias("part")),
        F.struct(k.alias("k"), F.lit(False).alias("first"), joined(k + 1, F.col("words") - k).alias("part")))))
    parts = longer.select("lang", "phrase", "a", F.explode(cuts).alias("c")).select("lang", "phrase", "a", "c.*")
    wide = "decimal(19,0)"
    score = F.expr(f"cast((cast(a as {wide}) * cast(a as {wide}) * 1000000) div (cast(l as {wide}) * cast(r as {wide})) as bigint)")
    scored = (_part_counts(parts, phrases, total).groupBy("lang", "phrase", "a", "k")
              .agg(F.max(F.when(F.col("first"), F.col("n"))).alias("l"), F.max(F.when(~F.col("first"), F.col("n"))).alias("r"))
              .withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: joined(start, size))))
    covers = (longer.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("cover")))
    kept = (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("cover") * 100 < F.col("a") * cover_percent, F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(16))], ["lang"]):  # a large language is first ranked in parts
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
        kept = kept.withColumn("rank", place).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
