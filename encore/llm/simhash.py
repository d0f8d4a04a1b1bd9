"""Near-duplicate documents by SimHash, with pigeonring filtering before the bit check.

A fingerprint's 64 bits form a ring of ``2 * max_bits + 1`` segments.  If two fingerprints differ
in at most ``max_bits`` bits, the pigeonring principle gives a start from which every run of
consecutive segments holds at most its proportional share of the differences.  For two segments
that share is below one bit, so the pair agrees on two neighbouring segments.  Fingerprints that
share no such chain with another one are dropped before any bit is compared.

The survivors are linked without forming pairs: fingerprints that differ in up to two bits meet at
a value at most one bit away from both, and at most 65 fingerprints meet at one value, however
many copies a document has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.words import shingles, split_words
from encore.operators.components import component_links
from encore.sources.workspace import stored

SEED = 42
_BLOCK = 1 << 16


def simhash(text: str | None, n_words: int = 3) -> int:
    """Signed 64-bit SimHash over all ``n_words``-word shingles, repeats included; 0 without words."""
    hashes = [xxhash.xxh64_intdigest(s, SEED) for s in shingles(split_words(text), n_words)]
    if not hashes:
        return 0
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        block = np.array(hashes[at:at + _BLOCK], dtype="<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, n_words: int = 3) -> Column:
    """SimHash of a text column; null and wordless texts give 0."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, n_words) for t in texts], dtype="int64")

    return of(text)


def _chains(max_bits: int) -> Column:
    """The chain keys of ``fp``: for each start on the ring, two consecutive segments and the start."""
    n = 2 * max_bits + 1
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [((1 << cuts[i + 1]) - 1) ^ ((1 << cuts[i]) - 1) for i in range(n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (masks[i] | masks[(i + 1) % n] for i in range(n))]
    return F.array(*[F.struct(F.lit(i).alias("start"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])


def near_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fp, component): fingerprints of ``prints`` (distinct ``fp``) linked, step by step, to a smaller one.

    ``component`` is the smallest fingerprint reachable over links of at most ``max_bits`` (1 or 2)
    differing bits.  Fingerprints without such a link, and the smallest of each component, have no row.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    chains = prints.select("fp", F.explode(_chains(max_bits)).alias("chain"))
    shared = (chains.groupBy("chain").agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
              .where("low < high").select("chain"))
    left = chains.join(shared, "chain", "left_semi").select("fp").distinct()
    bits = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    if max_bits == 2:  # values one bit away, and the fingerprint itself
        meet = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(b)) for b in bits])
        meeting = left.select("fp", F.explode(meet).alias("at"), F.lit(0).alias("bit"))
    else:  # the fingerprint with one bit left open
        meet = F.array(*[F.struct(F.col("fp").bitwiseAND(F.lit(~b)).alias("at"), F.lit(i).alias("bit"))
                         for i, b in enumerate(bits)])
        meeting = left.select("fp", F.explode(meet).alias("m")).select("fp", "m.at", "m.bit")
    groups = meeting.groupBy("at", "bit").agg(F.sort_array(F.collect_set("fp")).alias("fps")).where(F.size("fps") > 1)
    edges = groups.select(F.col("fps")[0].alias("b"), F.explode(F.slice("fps", 2, 64)).alias("a"))
    return component_links(edges).select(F.col("node").alias("fp"), "component")


def near_duplicates(documents: DataFrame, n_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``documents``: doc_id, fingerprint (bigint), component_id.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``max_bits`` differing
    bits, the document's own included.  Texts without words have fingerprint 0 and are linked like
    any other.  A null ``doc_id`` is never the smallest unless its group holds no other.
    """
    docs = documents.select("doc_id", fingerprint(F.col("text"), n_words).alias("fp"))
    docs = stored(docs, "simhash")
    firsts = docs.groupBy("fp").agg(F.min("doc_id").alias("first"))
    firsts = stored(firsts, "simhash")
    links = near_fingerprints(firsts.select("fp"), max_bits)
    grouped = firsts.join(links, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = grouped.join(smallest, "root").select("fp", "component_id")
    return docs.join(by_print, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def keep_one_per_group(documents: DataFrame, n_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``documents`` without near copies: each group keeps its smallest ``doc_id``.

    Repeated rows of the kept document stay as they are; rows with a null ``doc_id`` stay if their
    group holds no other document.
    """
    groups = near_duplicates(documents, n_words, max_bits)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")
