"""Steps that turn a summary into rows of its keyed target table.

fill -> dedupe -> check -> narrow -> stamp -> upsert, plus the foreign-key check.  Missing keys
are stored as '0', so null, '' and a real '0' key can collide and are resolved in load order.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.schemas import MAX_KEY_LENGTH, TableSpec

INT_MIN = -2_147_483_648
INT_MAX = 2_147_483_647
# Largest finite single-precision value.
FLOAT_MAX = 3.4028234663852886e38

# The key every missing or empty key is stored as.
MISSING_KEY = "0"


def to_target_columns(summary: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename summary columns to the target table's names."""
    return summary.withColumnsRenamed(spec.renames) if spec.renames else summary


def _filled_key(c: str, na_tokens: tuple[str, ...] = ()) -> Column:
    missing = F.col(c).isNull() | F.col(c).isin("", *na_tokens)
    return F.when(missing, F.lit(MISSING_KEY)).otherwise(F.col(c))


def _may_collide(spec: TableSpec, na_tokens: tuple[str, ...] = ()) -> Column:
    return reduce(lambda a, b: a | b,
                  [F.col(k).isNull() | F.col(k).isin("", MISSING_KEY, *na_tokens) for k in spec.keys])


def batch_order(spec: TableSpec) -> Column:
    """Position of a summary row in load order; when filled keys collide the later row wins.

    Artist rows load in ranking order (mean popularity descending, nulls last, then name with
    null first); other summaries load by original key ascending with nulls first.
    """
    if spec.name == "artist_summary":
        avg = F.col("popularity_score")
        name = F.col("artist_name")
        return F.struct(avg.isNull(), F.coalesce(-avg, F.lit(0.0)), name.isNotNull(), F.coalesce(name, F.lit("")))
    parts: list[Column] = []
    for k in spec.keys:
        parts += [F.col(k).isNotNull(), F.coalesce(F.col(k), F.lit(""))]
    return F.struct(*parts)


def fill_missing(batch: DataFrame, spec: TableSpec, na_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Null or empty keys become '0' and null measures become 0; the load order is kept as ``_order``.

    ``na_tokens`` lists further key texts to treat as missing (for example 'NA' or 'null');
    by default only null and the empty string are.  One projection, evaluated in a single pass.
    """
    measures = {m: F.coalesce(F.col(m), F.lit(0).cast(batch.schema[m].dataType)).alias(m) for m in spec.measures}
    return batch.select(*[_filled_key(k, na_tokens).alias(k) for k in spec.keys],
                        *measures.values(), batch_order(spec).alias("_order"))


def dedupe_keys(filled: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per filled key: among rows whose filled keys coincide, the last in load order wins.

    A single aggregation by the filled keys (one shuffle of the summary-sized batch, combined
    inside each task first).  Splitting off the few keys that filling can merge would instead
    make Spark compute the summary twice, once per branch, from the raw tables.
    """
    keys = list(spec.keys)
    measures = list(spec.measures)
    return (filled.groupBy(*keys)
            .agg(F.max_by(F.struct(*measures), "_order").alias("_winner"))
            .select(*keys, *[F.col(f"_winner.{m}").alias(m) for m in measures]))


def prepare_batch(summary: DataFrame, spec: TableSpec, na_tokens: tuple[str, ...] = ()) -> DataFrame:
    """A summary as its target's batch: renamed, filled and one row per filled key (wide types)."""
    return dedupe_keys(fill_missing(to_target_columns(summary, spec), spec, na_tokens), spec)


def key_collisions(summary: DataFrame, spec: TableSpec, na_tokens: tuple[str, ...] = ()) -> DataFrame:
    """Filled keys that more than one summary row maps to, with the number of such rows."""
    renamed = to_target_columns(summary, spec)
    keys = list(spec.keys)
    return (renamed.where(_may_collide(spec, na_tokens))
            .select(*[_filled_key(k, na_tokens).alias(k) for k in keys])
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("source_rows"))
            .where(F.col("source_rows") > 1))


def _rounded(c: str) -> Column:
    return F.round(F.col(c), 0)


def conform_violations(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows and columns of a filled batch that cannot be narrowed into the target columns.

    reason is 'too_long' for a key over 255 characters, 'int_range' for a count (or a rounded
    sum) outside the int range, and 'float_range' for a measure that is not finite or whose
    magnitude exceeds the single-precision maximum.
    """
    checks: list[Column] = []
    for k in spec.keys:
        checks.append(F.when(F.length(k) > MAX_KEY_LENGTH, F.struct(F.lit(k).alias("column_name"),
                                                                   F.lit("too_long").alias("reason"))))
    for c in spec.int_columns:
        v = _rounded(c) if c in spec.rounded else F.col(c)
        bad = F.isnan(v) | (v < INT_MIN) | (v > INT_MAX) if c in spec.rounded else (v < INT_MIN) | (v > INT_MAX)
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit("int_range").alias("reason"))))
    for c in spec.float_columns:
        v = F.col(c)
        bad = F.isnan(v) | (F.abs(v) > F.lit(FLOAT_MAX))
        checks.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit("float_range").alias("reason"))))
    key2 = F.col(spec.keys[1]) if len(spec.keys) > 1 else F.lit(None).cast("string")
    return (batch.select(F.col(spec.keys[0]).alias("key_value"), key2.alias("key_value2"),
                         F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
            .select("key_value", "key_value2", "v.column_name", "v.reason"))


def conform(batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Narrow a checked batch to the target types: counts to int, sums rounded half away from zero."""
    cols = []
    for f in spec.schema.fields:
        if f.name == "last_updated":
            continue
        if f.name in spec.int_columns:
            cols.append((_rounded(f.name) if f.name in spec.rounded else F.col(f.name)).cast("int").alias(f.name))
        elif f.name in spec.float_columns:
            cols.append(F.col(f.name).cast("float").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return batch.select(*cols)


def stamp(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Set last_updated to the run's single timestamp."""
    return df.withColumn("last_updated", F.lit(run_ts).cast("timestamp"))


def upsert(target: DataFrame, batch: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Insert new keys, replace every measure of matched keys, keep all other target rows."""
    keys = list(keys)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def foreign_key_orphans(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Child keys whose parent key is missing: one row per distinct child key with what is missing.

    ``parents`` maps a key column to a DataFrame of the parent's keys in that column.
    """
    cols = list(parents)
    flagged = child.select(*cols).distinct()
    for c, parent in parents.items():
        present = parent.select(F.col(c).alias(c)).distinct().withColumn(f"_has_{c}", F.lit(True))
        flagged = flagged.join(present, c, "left")
    missing = [F.when(F.col(f"_has_{c}").isNull(), F.lit(c)) for c in cols]
    return flagged.select(*cols, F.array_compact(F.array(*missing)).alias("_missing")).where(F.size("_missing") > 0)
