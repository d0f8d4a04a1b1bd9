"""Passing values between items and the groups that hold them, over and over, without moving the links.

The links between listeners and artists, say, are far more numerous than either.  They are dealt into blocks
once, by group, and kept there.  Each step sends a block one value per item that it holds, however many of its
groups hold the item, and gets one sum per item back.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.workspace import stored

#: About how many links a block holds.
LINKS_PER_BLOCK = 1_000_000


def flat_links(links: pa.Table) -> tuple[np.ndarray, pa.StructArray]:
    """All links of a block: the number of each one's group within the block, and its fields."""
    lists = pa.concat_arrays([pa.array([], links.schema.field("links").type), *links.column("links").chunks])
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten()


class GroupBlocks:
    """Groups of items, one row each: ``links`` is an array of structs with ``node``, a whole number, and perhaps more."""

    def __init__(self, groups: DataFrame):
        spark = groups.sparkSession
        size = groups.agg(F.sum(F.size("links"))).first()[0] or 0
        self.blocks = max(spark.sparkContext.defaultParallelism, size // LINKS_PER_BLOCK)
        block = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(self.blocks)).cast("int")
        self.groups = stored(groups.withColumn("block", block), "groups").repartition(self.blocks, "block").persist(StorageLevel.DISK_ONLY)
        self.places = stored(self.groups.select("block", F.explode("links.node").alias("node")).distinct()
                             .groupBy("node").agg(F.collect_list("block").alias("blocks")), "block-nodes")

    def pass_on(self, values: DataFrame, step: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """The rows that ``step`` makes of each block's groups and the ``values`` (by ``node``) of its items."""
        sent = self.places.join(values, "node").withColumn("block", F.explode("blocks")).drop("blocks").repartition(self.blocks, "block")
        return self.groups.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(step, schema)

    def close(self) -> None:
        self.groups.unpersist()
