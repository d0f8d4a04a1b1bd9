"""Runnable jobs over a folder of corpus tables: ``documents``, ``labels``, ``benchmark``, ``pages``.

Each takes a session and the folder, applies one operator to the whole table, and returns one row per
document, page, piece or match.  Texts and spans that may be large are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (
    decontaminate,
    fingerprints,
    language,
    licences,
    lines,
    packing,
    passages,
    personal,
    phrases,
    quality,
    search,
    simhash,
)
from encore.sources.workspace import shared_dir

QUALITY_CUT = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    shared_dir(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def _digest(text) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: fingerprints of its text and of a half-replaced copy, and their likeness."""
    found = fingerprints.compare_edited(_table(spark, root, "documents"))

    def written(signature: str) -> Column:
        return F.array_join(F.transform(signature, lambda x: F.coalesce(F.lpad(F.hex(x), 8, "0"), F.lit("-"))), "")

    return found.select("doc_id", "n_chars", _digest(F.col("edited")).alias("edited_sha256"),
                        F.lower(written("signature")).alias("fingerprint"),
                        F.lower(written("edited_signature")).alias("edited_fingerprint"), "near_edited", "near_next")


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many of them other documents repeat, and a digest of what stays."""
    done = lines.drop_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", _digest(F.col("text")).alias("kept_sha256"))


def find_licences(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licence notices in it, with coefficient and line range."""
    return licences.find_licences(_table(spark, root, "documents")).select("doc_id", "licences")


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many an earlier document's passages cover, and a digest of the rest."""
    done = passages.drop_repeated_passages(_table(spark, root, "documents"))
    return done.select("doc_id", "n_words", "n_removed", _digest(F.col("text")).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many entities of each kind, a digest of their places, and all places with revealing terms."""
    found = personal.find_personal_data(_table(spark, root, "documents"))

    def count(rank: int) -> Column:  # a filter with two parameters would get each span's place in the second
        return F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("bigint").alias(f"n_{personal.KINDS[rank]}")

    counts = map(count, range(4))
    return found.select("doc_id", *counts, _digest(personal.written_spans(F.col("base"))).alias("base_sha256"),
                        personal.written_spans(F.col("spans")).alias("spans"))


def find_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, item_id, containment) for every benchmark item that stands in a document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_matches(docs, _table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.item_id", "m.containment")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: quality score, the decision at the cut, and whether its label is held out for testing."""
    docs = _table(spark, root, "documents")
    model = quality.train_quality(docs, _table(spark, root, "labels"))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"),
                         quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its SimHash and the smallest document it is linked to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each tokenised document stands in the training sequences."""
    return packing.pack_documents(_table(spark, root, "documents"))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Per language: the phrases of two or three words that stand together more often than their parts suggest."""
    return phrases.collocations(_table(spark, root, "documents").select("lang", "text"))


def rank_benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per benchmark item: the fifty documents that match its words best."""
    return search.rank_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its log10 probability by word counts alone and by the language model; one text in five is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = language.score_texts(_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
