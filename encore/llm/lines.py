"""Removing lines that many documents repeat, with levelled sorted runs of line hashes.

Each batch of documents is reduced to one row per distinct long line: its 128-bit hash, in how many
documents it stands and the last (largest) of them.  These rows, sorted by hash, form a run.  Once a
level holds ``fanout`` runs they are merged into one run of the next level, so few runs are ever read
and a row is rewritten only a logarithmic number of times.  Once all batches are in, the runs are merged
and joined with the lines of all documents, as only then is it known how many documents hold a line and
which is the last.  Everything uses DataFrame functions; whole lines never leave their document's row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.workspace import fresh_dir, remove_own_dir, stored

#: Space and the control characters tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_ID = -(1 << 63)


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case (other letters unchanged)."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def _hashes(lines: Column, min_chars: int) -> Column:
    """For each line a 128-bit hash of its key, or null if the key is shorter than ``min_chars``."""
    def of(line: Column) -> Column:
        return F.when(F.char_length(line) >= min_chars, F.struct(
            F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2")))

    # the outer transform binds each key once, so it is computed once
    return F.transform(F.transform(lines, line_key), of)


class LineRuns:
    """The line statistics of all documents added so far, as levelled sorted runs."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.root = fresh_dir(spark, "line-runs")
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.root}/run={self.written:05d}"
        self.written += 1
        rows.sortWithinPartitions("h1", "h2").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            old, self.levels[level] = self.levels[level], []
            self._write(self._merged(old), level + 1)
            for gone in old:
                remove_own_dir(self.spark, gone)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.unionByName, [self.spark.read.schema("h1 long, h2 long, docs long, last long").parquet(p)
                                              for p in paths])
        return runs.groupBy("h1", "h2").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``id``, ``h1``, ``h2``, once per document and line.  A document belongs to one batch."""
        self._write(lines.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last")), 0)

    def repeated(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """The rows of ``lines`` that a later document repeats, if at least ``min_docs`` documents hold the line."""
        paths = [p for level in self.levels for p in level]
        if not paths:
            return lines.limit(0)
        common = self._merged(paths).where(F.col("docs") >= min_docs)
        return lines.join(common, ["h1", "h2"]).where(F.col("id") < F.col("last")).select("id", "h1", "h2")


def drop_repeated_lines(documents: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4,
                        fanout: int = 4) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends, A-Z in lower case.  Keys of at least
    ``min_chars`` characters found in at least ``min_docs`` documents lose their lines everywhere
    except in the document with the largest ``doc_id``.  Null and empty texts are one empty line
    (null becomes an empty text).  Repeated rows of a document count once and are treated alike.
    Columns named ``n_lines`` or ``n_dropped`` are replaced; all others are carried.
    """
    spark = documents.sparkSession
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    rows = documents.select(F.struct(*documents.columns).alias("row"),
                            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("id"), lines.alias("lines"))
    long_lines = rows.select("id", F.explode(F.array_distinct(F.filter(
        _hashes(F.col("lines"), min_chars), lambda h: h.isNotNull()))).alias("h")).select("id", "h.h1", "h.h2")
    repeated_rows = documents.groupBy("doc_id").count().where("count > 1").limit(1).count()
    if repeated_rows:
        long_lines = long_lines.distinct()
    long_lines = stored(long_lines.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches))), "lines")
    runs = LineRuns(spark, fanout)
    for batch in range(batches):
        runs.add(long_lines.where(F.col("batch") == batch))
    gone = (runs.repeated(long_lines, min_docs).groupBy("id")
            .agg(F.collect_set(F.struct("h1", "h2")).alias("gone")))
    marked = rows.join(gone, "id", "left")
    hashed = F.arrays_zip(F.col("lines").alias("line"), _hashes(F.col("lines"), min_chars).alias("h"))
    kept = F.transform(F.filter(hashed, lambda x: x["h"].isNull() | ~F.array_contains(F.col("gone"), x["h"])),
                       lambda x: x["line"])
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept)
    result = marked.select("row", F.size("lines").cast("bigint").alias("n"), kept.alias("kept"))
    carried = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    return result.select(*[F.array_join("kept", "\n").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in carried],
                         F.col("n").alias("n_lines"), (F.col("n") - F.size("kept")).alias("n_dropped"))
