"""Comparing two DataFrames as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """A one-row DataFrame with the size of the multiset intersection of two same-schema frames.

    Rows match when equal in every column (nulls equal); each row matches at most once.
    """
    cols = left.columns
    a = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    b = right.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    b = b.select(*[F.col(c).alias(f"_r_{c}") for c in cols], "_nb")
    cond = [a[c].eqNullSafe(b[f"_r_{c}"]) for c in cols]
    return a.join(b, cond, "inner").agg(F.coalesce(F.sum(F.least("_na", "_nb")), F.lit(0)).alias("rows_equal"))
