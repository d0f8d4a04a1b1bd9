"""Jobs over co-listening graphs of artists and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import graph as ops
from encore.sources.catalog import read_table
from encore.sources.workspace import shared_dir

SIMILAR_SONGS_BY_LISTENERS_SQL = """
WITH h AS (SELECT DISTINCT user_email, song_title FROM user_replays
           WHERE user_email IS NOT NULL AND song_title IS NOT NULL),
k AS (SELECT * FROM h WHERE user_email IN (SELECT user_email FROM h GROUP BY 1 HAVING COUNT(*) <= 500)),
s AS (SELECT song_title, COUNT(*) AS n FROM k GROUP BY 1),
p AS (SELECT x.song_title, y.song_title AS similar_title, COUNT(*) AS common
      FROM k x JOIN k y ON x.user_email = y.user_email AND x.song_title <> y.song_title
      GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT p.song_title,
       CAST(ROW_NUMBER() OVER (PARTITION BY p.song_title ORDER BY p.common / (sa.n + sb.n - p.common) DESC,
                                p.common DESC, p.similar_title) AS BIGINT) AS rank,
       p.similar_title, p.common, p.common / (sa.n + sb.n - p.common) AS jaccard
FROM p JOIN s sa ON p.song_title = sa.song_title JOIN s sb ON p.similar_title = sb.song_title
QUALIFY rank <= 10
"""


def co_listening_artist_rank(spark: SparkSession, root: str) -> DataFrame:
    """Artists ranked by random-walk importance in the shared-listener graph."""
    shared_dir(spark)
    return ops.co_listening_artist_rank(read_table(spark, root, "user_replays"), read_table(spark, root, "songs"))


def artist_co_listening_components(spark: SparkSession, root: str) -> DataFrame:
    """Artist clusters connected by links of at least three shared listeners."""
    shared_dir(spark)
    return ops.artist_co_listening_components(read_table(spark, root, "user_replays"), read_table(spark, root, "songs"))


def similar_songs_by_listeners(spark: SparkSession, root: str) -> DataFrame:
    """For every replayed title, the ten titles with the most similar listener sets."""
    return ops.similar_titles(read_table(spark, root, "user_replays"))
