"""Requests of single listeners: handing out and erasing everything stored under their email.

All spellings of an address count as one: letters are lower-cased and white space at the ends is removed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import matched_email
from encore.schemas import ALL_TABLES
from encore.sources.store import SummaryStore, open_store
from encore.sources.versions import new_version_path, publish_version
from encore.sources.workspace import remove_own_dir

#: Every table that holds listeners' emails.
LISTENER_TABLES = ("user_replays", "playlists", "users", "user_listening_summary", "playlist_summary", "user_favorite_genres_summary")


def _wanted(store: SummaryStore, emails: list[str] | None) -> list[str]:
    """The addresses in matched form; without a list, the one with most replays."""
    if emails is None:
        plays = store.read("user_replays").select(matched_email("user_email").alias("email")).where("email != ''")
        most = plays.groupBy("email").count().orderBy(F.desc("count"), "email").first()
        return [most["email"]] if most else []
    given = store.spark.createDataFrame([(e,) for e in emails], "email string")
    return [r["email"] for r in given.select(matched_email("email").alias("email")).where("email != ''").distinct().collect()]


def _is_one_of(emails: list[str]) -> Column:
    return F.coalesce(matched_email("user_email").isin(emails), F.lit(False))


def erase_from(store: SummaryStore, emails: list[str] | None = None) -> DataFrame:
    """Take all rows of the listed listeners out of the six tables that hold emails, in every run of the store.

    Each table is written anew without them and all are published in one step; if one can't be written,
    all stay as they were.  Loads into this store then start from the new raw tables, so the listeners don't come
    back.  Old folders made by this process are deleted; ``store.unread_folders()`` lists others, and the
    source folder's own files are left to their owner.  Returns rows before, erased and after, per table.
    """
    wanted = _wanted(store, emails)
    run_id = store.new_run_id()
    current = store.manifest().get("tables", {})
    places = sorted(store.places(list(LISTENER_TABLES)))

    def rewrite(place: str) -> tuple[int, int]:
        before, after = Observation(), Observation()
        count = F.count(F.lit(1)).alias("n")
        kept = store.read_place(place).observe(before, count).where(~_is_one_of(wanted)).observe(after, count)
        kept.write.parquet(f"{store.run_path(run_id)}/{place.replace('/', '.')}")
        return before.get.get("n", 0), after.get.get("n", 0)

    try:
        with ThreadPoolExecutor(max_workers=6) as pool:
            rows = dict(zip(places, pool.map(rewrite, places)))
        store.replace(run_id, {place: f"{run_id}/{place.replace('/', '.')}" for place in places})
    except BaseException:
        if run_id not in store.committed_runs():
            remove_own_dir(store.spark, store.run_path(run_id))
        raise
    found = [(name, *rows[f"{current.get(name, 'prior')}/{name}"]) for name in LISTENER_TABLES]
    return store.spark.createDataFrame([(name, n, n - left, left) for name, n, left in found],
                                       "table_name string, rows_before long, rows_erased long, rows_after long")


def erase_listeners(spark: SparkSession, root: str, emails: list[str] | None = None, store_root: str | None = None) -> DataFrame:
    """Erase the listed listeners (default: the one with most replays) from the store at ``store_root`` and all its runs."""
    return erase_from(open_store(spark, root, store_root), emails)


def stored_about(store: SummaryStore, emails: list[str] | None = None) -> DataFrame:
    """Every row of the listed listeners in the six tables: ``email`` in matched form, ``table_name``, and all columns.

    Columns that a table doesn't have are null.
    """
    fields: dict[str, str] = {}
    for name in LISTENER_TABLES:
        fields.update({f.name: f.dataType.simpleString() for f in ALL_TABLES[name].fields if f.name not in fields})
    wanted = _wanted(store, emails)
    parts = []
    for name in LISTENER_TABLES:
        df = store.read(name)
        columns = [(F.col(c) if c in df.columns else F.lit(None).cast(kind)).alias(c) for c, kind in fields.items()]
        parts.append(df.where(_is_one_of(wanted)).select(matched_email("user_email").alias("email"), F.lit(name).alias("table_name"), *columns))
    return reduce(DataFrame.unionByName, parts)


def export_listener_data(spark: SparkSession, root: str, emails: list[str] | None = None, store_root: str | None = None,
                         export_root: str | None = None) -> DataFrame:
    """Write all rows of each listed listener into a folder of their own and return them.

    The folders, named by a digest of the address, lie in a new version folder under ``export_root`` (default: beside the store).
    """
    store = open_store(spark, root, store_root)
    found = stored_about(store, emails)
    path = new_version_path(export_root or f"{store.root}/exports")
    found.withColumn("listener", F.sha2("email", 256)).write.partitionBy("listener").parquet(path)
    publish_version(spark, path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)
