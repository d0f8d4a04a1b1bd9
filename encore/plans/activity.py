"""Jobs describing listening activity over time (all calendar buckets in UTC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import activity as ops
from encore.operators.sessions import next_title_shares, sessions
from encore.sources.catalog import read_table

DAILY_PLAYS_SQL = """
SELECT CAST(played_at AT TIME ZONE 'UTC' AS DATE) AS play_date, COUNT(*) AS plays,
       COUNT(DISTINCT user_email) AS listeners, COUNT(DISTINCT song_title) AS titles
FROM user_replays WHERE played_at IS NOT NULL GROUP BY 1
"""

HOURLY_ACTIVE_USERS_SQL = """
SELECT date_trunc('hour', played_at AT TIME ZONE 'UTC') AS hour_start,
       COUNT(DISTINCT user_email) AS active_users, COUNT(*) AS plays
FROM user_replays WHERE played_at IS NOT NULL GROUP BY 1
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('week', played_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       COUNT(DISTINCT user_email) AS active_users, COUNT(*) AS plays
FROM user_replays WHERE played_at IS NOT NULL GROUP BY 1
"""

USER_FIRST_LAST_PLAY_SQL = """
SELECT user_email, MIN(played_at) AS first_played_at, MAX(played_at) AS last_played_at,
       COUNT(DISTINCT CAST(played_at AT TIME ZONE 'UTC' AS DATE)) AS active_days, COUNT(*) AS plays
FROM user_replays WHERE user_email IS NOT NULL AND played_at IS NOT NULL GROUP BY 1
"""

NEW_VS_RETURNING_LISTENERS_SQL = """
WITH d AS (
  SELECT DISTINCT user_email, CAST(played_at AT TIME ZONE 'UTC' AS DATE) AS play_date
  FROM user_replays WHERE user_email IS NOT NULL AND played_at IS NOT NULL
), f AS (SELECT user_email, MIN(play_date) AS first_day FROM d GROUP BY 1)
SELECT play_date, COUNT(*) FILTER (WHERE play_date = first_day) AS new_listeners,
       COUNT(*) FILTER (WHERE play_date > first_day) AS returning_listeners
FROM d JOIN f USING (user_email) GROUP BY 1
"""

USER_SONG_PLAY_COUNTS_SQL = """
SELECT user_email, song_title, COUNT(*) AS plays,
       SUM(TRY_CAST(regexp_replace(replay_duration, '[^0-9.]', '', 'g') AS DOUBLE)) AS listen_seconds,
       MAX(played_at) AS last_played_at
FROM user_replays WHERE user_email IS NOT NULL AND song_title IS NOT NULL GROUP BY 1, 2
"""

TOP_SONGS_BY_PLAYS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY plays DESC, song_title) AS BIGINT) AS rank, song_title, plays, listeners
FROM (SELECT song_title, COUNT(*) AS plays, COUNT(DISTINCT user_email) AS listeners
      FROM user_replays WHERE song_title IS NOT NULL GROUP BY 1) t
QUALIFY rank <= 100
"""

SIGNUP_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT user_email, CAST(date_trunc('week', MIN(signup_at) AT TIME ZONE 'UTC') AS DATE) AS cohort_week
  FROM users WHERE user_email IS NOT NULL AND signup_at IS NOT NULL GROUP BY 1
), s AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM m GROUP BY 1),
a AS (
  SELECT DISTINCT user_email, CAST(date_trunc('week', played_at AT TIME ZONE 'UTC') AS DATE) AS activity_week
  FROM user_replays WHERE user_email IS NOT NULL AND played_at IS NOT NULL
)
SELECT m.cohort_week, a.activity_week, s.cohort_users, COUNT(*) AS active_users
FROM a JOIN m USING (user_email) JOIN s USING (cohort_week)
GROUP BY 1, 2, 3
"""

USER_SESSIONS_SQL = """
WITH p AS (
  SELECT user_email, played_at, song_title,
         CASE WHEN LAG(played_at) OVER w IS NULL
                OR epoch_us(played_at) - epoch_us(LAG(played_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS starts
  FROM user_replays WHERE user_email IS NOT NULL AND played_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_email ORDER BY played_at)
), s AS (
  SELECT *, SUM(starts) OVER (PARTITION BY user_email ORDER BY played_at, starts DESC
                              ROWS UNBOUNDED PRECEDING) AS sid FROM p
)
SELECT user_email, MIN(played_at) AS session_start, MAX(played_at) AS session_end, COUNT(*) AS plays,
       COUNT(DISTINCT song_title) AS distinct_titles
FROM s GROUP BY user_email, sid
"""

BACKFILL_USER_LISTENING_SQL = """
WITH landed AS (
  SELECT user_email, song_title, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS landed_day,
         TRY_CAST(regexp_replace(replay_duration, '[^0-9.]', '', 'g') AS DOUBLE) AS seconds,
         ROW_NUMBER() OVER (PARTITION BY user_email, song_title ORDER BY ingested_at) AS nth
  FROM user_replays WHERE ingested_at IS NOT NULL
), days AS (
  SELECT landed_day, user_email, COUNT(*) AS plays, COUNT(*) FILTER (WHERE nth = 1 AND song_title IS NOT NULL) AS titles,
         SUM(seconds) AS seconds, COUNT(seconds) AS timed
  FROM landed GROUP BY ALL
)
SELECT landed_day, user_email, SUM(plays) OVER w AS total_plays, SUM(titles) OVER w AS unique_songs,
       SUM(seconds) OVER w / NULLIF(SUM(timed) OVER w, 0) AS avg_duration
FROM days WINDOW w AS (PARTITION BY user_email ORDER BY landed_day)
"""

NEXT_SONG_TRANSITIONS_SQL = """
WITH plays AS (
  SELECT DISTINCT user_email, song_title, played_at FROM user_replays
  WHERE user_email IS NOT NULL AND song_title IS NOT NULL AND played_at IS NOT NULL
), following AS (
  SELECT user_email, song_title, LEAD(song_title) OVER w AS next_title, LEAD(played_at) OVER w - played_at AS wait
  FROM plays WINDOW w AS (PARTITION BY user_email ORDER BY played_at, song_title)
)
SELECT song_title, next_title, COUNT(*) AS transitions, COUNT(DISTINCT user_email) AS listeners,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER (PARTITION BY song_title) AS share
FROM following WHERE wait <= INTERVAL 30 MINUTE GROUP BY song_title, next_title
"""


def daily_plays(spark: SparkSession, root: str) -> DataFrame:
    """Replays, listeners and distinct titles per UTC day of play."""
    return ops.daily_plays(read_table(spark, root, "user_replays"))


def hourly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners and plays per UTC clock hour."""
    return ops.hourly_active_users(read_table(spark, root, "user_replays"))


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners and plays per Monday-to-Monday UTC week."""
    return ops.weekly_active_users(read_table(spark, root, "user_replays"))


def user_first_last_play(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's first and last play, active days and plays."""
    return ops.user_first_last_play(read_table(spark, root, "user_replays"))


def new_vs_returning_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Per day: first-time listeners versus listeners seen on an earlier day."""
    return ops.new_vs_returning_listeners(read_table(spark, root, "user_replays"))


def user_song_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """The listener-title matrix: plays, cleaned seconds and last play per pair."""
    return ops.user_song_play_counts(read_table(spark, root, "user_replays"))


def top_songs_by_plays(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most replayed titles with their listeners."""
    return ops.top_songs_by_plays(read_table(spark, root, "user_replays"), k)


def signup_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per signup-week cohort: members active in each week of play."""
    return ops.signup_cohort_retention(read_table(spark, root, "users"), read_table(spark, root, "user_replays"))


def user_sessions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Listening sessions: runs of a listener's plays with gaps of at most ``gap_seconds``."""
    return sessions(read_table(spark, root, "user_replays"), "user_email", "played_at", gap_seconds)


def backfill_user_listening(spark: SparkSession, root: str) -> DataFrame:
    """The listener summary as it stood after each day's landings, for the listeners with rows that day."""
    return ops.listening_by_landing_day(read_table(spark, root, "user_replays"))


def next_song_transitions(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Which title listeners play next after each title, with its share: the basis for autoplay queues."""
    return next_title_shares(read_table(spark, root, "user_replays"), gap_seconds)
