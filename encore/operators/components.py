"""Connected components of graphs too large for one machine, in few rounds.

Edges are rewired by alternating two steps (large star, small star) until every node points at
the smallest node of its component.  Each round roughly halves the distance to that node, so a
chain of a million nodes needs about twenty rounds, not a million.  Every round is written to the
shared working folder, so a lost executor costs one round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.workspace import fresh_dir, remove_own_dir

log = logging.getLogger("encore")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hubs = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where(F.col("b") > F.col("a")).join(hubs, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    hubs = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(hubs, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(hubs.select("a", F.col("m").alias("b"))).distinct()


def component_links(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(node, component): the smallest node reachable from each node that is not itself the smallest.

    ``edges`` has ``a`` and ``b`` of one type; null ends and self-links are ignored.  Raises if the
    links have not settled after ``max_rounds`` rounds instead of returning unfinished labels.
    """
    spark = edges.sparkSession
    root = fresh_dir(spark, "components")

    def written(df: DataFrame, step: int) -> tuple[DataFrame, tuple]:
        path = f"{root}/round={step:05d}"
        df.write.parquet(path)
        table = spark.read.schema(df.schema).parquet(path)
        mark = table.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        return table, tuple(mark)

    links, mark = written(edges.where(F.col("a") != F.col("b"))
                          .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    for step in range(1, max_rounds + 1):
        if not mark[0]:
            break
        fresh, seen = written(_small_star(_large_star(links)), step)
        remove_own_dir(spark, f"{root}/round={step - 1:05d}")
        links, before, mark = fresh, mark, seen
        if before == mark:
            log.info("components settled after %d rounds", step)
            break
    else:
        raise RuntimeError(f"components have not settled after {max_rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every row of ``nodes`` (column ``node``) with the smallest node of its component."""
    links = component_links(edges, max_rounds)
    return (nodes.join(links, "node", "left")
            .select("node", F.coalesce("component", "node").alias("label")))
