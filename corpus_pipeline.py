"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept.  All but the last return documents with their columns; the
last returns where each piece of each remaining document stands in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontaminate, lines, packing, quality, simhash
from encore.llm.jobs import QUALITY_CUT
from encore.sources.workspace import shared_dir, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose lines are mostly bad; the model is fitted on the labelled ones."""
    shared_dir(spark)
    model = quality.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= QUALITY_CUT)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take long lines that many documents repeat out of all but one of them; ``n_chars`` follows the text."""
    shared_dir(spark)
    done = lines.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        done = done.withColumn("n_chars", F.char_length("text").cast(kind))
    return done.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    shared_dir(spark)
    return simhash.keep_one_per_group(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in which a benchmark item stands.

    Items of fewer than five words, such as the name of a town, are no sign of a leak and drop nothing.
    """
    shared_dir(spark)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").where(F.regexp_count("text", F.lit(r"[^\s\p{Punct}]+")) >= 5)
    found = decontaminate.benchmark_matches(docs.select(F.struct("*").alias("row"), "text"), items)
    return found.where(F.size("matches") == 0).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    shared_dir(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_items", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    shared_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
