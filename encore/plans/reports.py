"""Jobs behind charts, label statements, listener profiles and the clean-up of replayed titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import reports as ops
from encore.sources.catalog import read_table
from encore.sources.workspace import fresh_dir, stored

WEEKLY_SONG_CHART_SQL = """
WITH p AS (SELECT CAST(date_trunc('week', played_at AT TIME ZONE 'UTC') AS DATE) AS week_start, song_title, COUNT(*) AS plays,
                  COUNT(DISTINCT user_email) AS listeners
           FROM user_replays WHERE played_at IS NOT NULL AND song_title IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY week_start ORDER BY plays DESC, song_title) AS position FROM p
      QUALIFY position <= 100)
SELECT c.week_start, c.position, c.song_title, c.plays, c.listeners, b.position AS previous_position,
       (SELECT MIN(e.position) FROM c e WHERE e.song_title = c.song_title AND e.week_start <= c.week_start) AS peak_position,
       (SELECT COUNT(*) FROM c e WHERE e.song_title = c.song_title AND e.week_start <= c.week_start) AS weeks_on_chart
FROM c LEFT JOIN c b ON b.song_title = c.song_title AND b.week_start = c.week_start - 7
"""

LABEL_PLAY_STATEMENT_SQL = """
WITH p AS (SELECT ROW_NUMBER() OVER () AS id, CAST(date_trunc('month', played_at AT TIME ZONE 'UTC') AS DATE) AS month, song_title
           FROM (SELECT DISTINCT user_email, song_title, replay_duration, played_at, ingested_at FROM user_replays)),
l AS (SELECT DISTINCT s.song_title, a.label FROM songs s
      JOIN albums a ON s.album_name = a.album_name AND s.artist_name = a.artist_name WHERE a.label IS NOT NULL),
c AS (SELECT p.month, l.label, 1.0::DOUBLE / COUNT(*) OVER (PARTITION BY p.id) AS credit
      FROM p LEFT JOIN l ON p.song_title = l.song_title)
SELECT month, label, COUNT(*) AS plays, SUM(credit) AS credits, SUM(credit) / SUM(SUM(credit)) OVER (PARTITION BY month) AS share
FROM c GROUP BY 1, 2
"""

_EMAIL = r"lower(regexp_replace(user_email, '^\s+|\s+$', '', 'g'))"

LISTENER_PROFILES_SQL = rf"""
WITH u AS (SELECT * REPLACE ({_EMAIL} AS user_email) FROM users),
r AS (SELECT * REPLACE ({_EMAIL} AS user_email) FROM user_replays),
p AS (SELECT * REPLACE ({_EMAIL} AS user_email) FROM playlists),
e AS (SELECT user_email FROM u UNION SELECT user_email FROM r UNION SELECT user_email FROM p),
n AS (SELECT * FROM u QUALIFY ROW_NUMBER() OVER (PARTITION BY user_email ORDER BY signup_at DESC NULLS LAST, user_id DESC) = 1),
uc AS (SELECT user_email, COUNT(*) AS accounts FROM u GROUP BY 1),
rc AS (SELECT user_email, COUNT(*) AS plays, COUNT(DISTINCT song_title) AS titles, MAX(played_at) AS last FROM r GROUP BY 1),
pc AS (SELECT user_email, COUNT(DISTINCT playlist_name) AS playlists FROM p GROUP BY 1),
g AS (SELECT r.user_email, a.genres FROM r JOIN songs s ON r.song_title = s.song_title JOIN artists a ON s.artist_name = a.artist_name
      WHERE regexp_matches(a.genres, '\S') GROUP BY 1, 2
      QUALIFY ROW_NUMBER() OVER (PARTITION BY r.user_email ORDER BY COUNT(*) DESC, a.genres) = 1)
SELECT e.user_email AS email, COALESCE(accounts, 0) AS accounts, n.user_id, n.country, n.plan, COALESCE(plays, 0) AS plays,
       COALESCE(titles, 0) AS distinct_titles, last AS last_played_at, COALESCE(pc.playlists, 0) AS playlists, g.genres AS top_genre
FROM e LEFT JOIN n USING (user_email) LEFT JOIN uc USING (user_email) LEFT JOIN rc USING (user_email)
LEFT JOIN pc USING (user_email) LEFT JOIN g USING (user_email)
WHERE e.user_email <> ''
"""

_KEY = r"regexp_replace(nfc_normalize(lower(nfc_normalize(song_title))), '^\s+|\s+$', '', 'g')"

RESOLVE_REPLAY_TITLES_SQL = rf"""
WITH s AS (SELECT song_title, COUNT(*) AS n, {_KEY} AS key FROM songs WHERE song_title IS NOT NULL GROUP BY 1),
b AS (SELECT key, song_title FROM s QUALIFY ROW_NUMBER() OVER (PARTITION BY key ORDER BY n DESC, song_title) = 1),
r AS (SELECT song_title, COUNT(*) AS plays, {_KEY} AS key FROM user_replays WHERE song_title IS NOT NULL GROUP BY 1)
SELECT r.song_title, COALESCE(s.song_title, b.song_title) AS catalogue_title, r.plays
FROM r LEFT JOIN s ON r.song_title = s.song_title LEFT JOIN b ON r.key = b.key
"""


def weekly_song_chart(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The weekly chart of the ``k`` most played songs, with each song's course through earlier charts."""
    return ops.weekly_song_chart(read_table(spark, root, "user_replays"), k)


def label_play_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly plays and credits per record label, as the basis for sharing out payments."""
    return ops.label_play_statement(*(read_table(spark, root, t) for t in ("user_replays", "songs", "albums")))


def listener_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per listener across all spellings of the email, for customer reports."""
    return ops.listener_profiles(*(read_table(spark, root, t) for t in ("users", "user_replays", "playlists", "songs", "artists")))


def resolve_replay_titles(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the replays anew with titles in the catalogue's spelling, and report each title's.

    The new table goes to ``target``, which must not exist yet, or else to a new folder under the shared
    working folder.  The source table stays as it is.
    """
    replays = read_table(spark, root, "user_replays")
    titles = stored(ops.catalogue_titles(replays, read_table(spark, root, "songs")), "replay-titles")
    ops.with_catalogue_titles(replays, titles).write.parquet(target or f"{fresh_dir(spark, 'resolved')}/user_replays.parquet")
    return titles
