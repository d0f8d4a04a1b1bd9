"""Document fingerprints that follow edit distance: Order MinHash, with DataFrame functions only.

Every run of ``k`` words is numbered by its occurrence in the text, so repeats count.  The numbered
runs are hashed once and dealt into two bins per fingerprint entry; each bin keeps its smallest hash
and where that run stands.  An entry hashes its two minima in text order, so it changes when words are
replaced and also when they move.  The share of equal entries estimates how alike two texts are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRIES = 64
#: Low bits that hold a run's place in the text; beyond 2^27 words places are equal.
_PLACES = (1 << 27) - 1


def order_minhash(texts: DataFrame, keys: list[str], k: int = 5, entries: int = ENTRIES) -> DataFrame:
    """``keys`` and ``signature`` (array of ``entries`` numbers, null where the text gave no run).

    ``texts`` has ``text`` and ``keys``, which tell its rows apart.  If it is already partitioned by some of
    the keys nothing is shuffled.  A text's last runs are shorter than ``k`` words; null and empty texts
    are one empty word.  Columns named like the working ones are not carried.
    """
    words = F.split(F.replace(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit(" ")), " ")
    listed = texts.select(*keys, words.alias("_words"))
    runs = listed.select(*keys, "_words", F.posexplode_outer("_words").alias("_at", "_word"))
    run = F.xxhash64("_word", *[F.get("_words", F.col("_at") + i) for i in range(1, k)])
    runs = runs.select(*keys, "_at", run.alias("_run"))
    # the run's hash leads the sort, which almost always settles the order by itself
    nth = F.row_number().over(Window.partitionBy("_run", *keys).orderBy("_at"))
    hashed = runs.select(*keys, "_at", F.xxhash64("_run", nth).alias("_hash"))
    placed = F.col("_hash").bitwiseAND(F.lit(~_PLACES)).bitwiseOR(F.least(F.col("_at"), F.lit(_PLACES)).cast("bigint"))
    entry, half = F.pmod("_hash", F.lit(entries)), F.pmod(F.shiftright("_hash", 20), F.lit(2))
    minima = hashed.groupBy(*keys, entry.cast("int").alias("_entry")).agg(
        F.min(F.when(half == 0, placed)).alias("_a"), F.min(F.when(half == 1, placed)).alias("_b"))
    a, b = (F.col(c).bitwiseAND(F.lit(~_PLACES)) for c in ("_a", "_b"))
    in_order = F.col("_a").bitwiseAND(F.lit(_PLACES)) <= F.col("_b").bitwiseAND(F.lit(_PLACES))
    joined = F.when(F.coalesce(in_order, F.lit(True)), F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
    joined = joined.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
    found = minima.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_entry", joined))).alias("_found"))
    return found.select(*keys, F.transform(F.sequence(F.lit(0), F.lit(entries - 1)),
                                           lambda i: F.try_element_at("_found", i)).alias("signature"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries among those filled in either signature (0 to 1)."""
    pairs = F.zip_with(a, b, lambda x, y: F.when(x.isNull() & y.isNull(), None).otherwise(x.eqNullSafe(y).cast("int")))
    filled = F.filter(pairs, lambda x: x.isNotNull())
    return F.aggregate(filled, F.lit(0), lambda s, x: s + x) / F.greatest(F.size(filled), F.lit(1))


def with_next_text(documents: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """doc_id, text, next_text, block, place, guest: each document beside the next one by descending ``doc_id``.

    After the last comes the first.  Documents are dealt by ``doc_id`` into blocks of about ``block_bytes`` of
    text, each one partition; a block also holds, as a ``guest``, the document that follows its last one.
    So texts are shuffled once, however many there are.  Only one number per block reaches the driver.
    A null ``doc_id`` counts as the smallest; repeated rows follow one another.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("_id"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    cuts = sorted({int(c) for c in rows.agg(F.percentile_approx("_id", [i / blocks for i in range(1, blocks)], 100 * blocks)
                                            ).first()[0] or []}) if blocks > 1 else []
    block = F.lit(0)
    if cuts:
        block = F.size(F.filter(F.lit(cuts), lambda c: c < F.col("_id")))
    rows = rows.withColumn("block", block)
    tops = sorted((r["block"], r["top"]) for r in rows.groupBy("block").agg(F.max("_id").alias("top")).collect())
    guests = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    visits = spark.createDataFrame(guests, "_id bigint, _visits int")
    dealt = (rows.join(F.broadcast(visits), "_id", "left")
             .withColumn("_to", F.explode(F.array_compact(F.array(F.struct("block", F.lit(False).alias("guest")),
                                                                  F.when(F.col("_visits").isNotNull(), F.struct(
                                                                      F.col("_visits").alias("block"), F.lit(True).alias("guest")))))))
             .select("doc_id", "text", "_id", "_to.block", "_to.guest")
             .repartitionById(max(len(cuts) + 1, 1), F.col("block")))
    order = Window.partitionBy("block").orderBy("guest", F.desc("_id"), "text")
    return dealt.select("doc_id", "text", F.lead("text").over(order).alias("next_text"), "block",
                        F.row_number().over(order).alias("place"), "guest")


def compare_edited(documents: DataFrame, k: int = 5, entries: int = ENTRIES, block_bytes: int = 8 << 20) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The copy's second half is replaced by the start of the next document's text, which shows how far
    the fingerprints tell an edited text from an unrelated one.  Returns doc_id, n_chars, edited (the
    text), signature, edited_signature, near_edited, near_next, one row per row of ``documents``.
    """
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    pairs = with_next_text(documents, block_bytes).withColumn(
        "edited", F.concat(F.left("text", n - half), F.left(F.coalesce("next_text", F.lit("")), half)))
    both = F.array(F.struct(F.lit(0).alias("edit"), F.col("text")), F.struct(F.lit(1).alias("edit"), F.col("edited").alias("text")))
    texts = pairs.select("block", "place", F.explode_outer(both).alias("t")).select("block", "place", "t.*")
    signed = order_minhash(texts, ["block", "place", "edit"], k, entries)
    sides = signed.groupBy("block", "place").agg(
        F.first(F.when(F.col("edit") == 0, F.col("signature")), True).alias("signature"),
        F.first(F.when(F.col("edit") == 1, F.col("signature")), True).alias("edited_signature"))
    following = F.lead("signature").over(Window.partitionBy("block").orderBy("place"))
    compared = sides.select("block", "place", "signature", "edited_signature",
                            likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
                            likeness(F.col("signature"), following).alias("near_next"))
    facts = pairs.where(~F.col("guest")).select("block", "place", "doc_id", n.cast("bigint").alias("n_chars"), "edited")
    return facts.join(compared, ["block", "place"]).drop("block", "place")
