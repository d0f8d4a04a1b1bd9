"""The statements the JDBC export sends, checked as text."""

from __future__ import annotations

from encore import schemas
from encore.sources.jdbc import create_table_sql, upsert_sql


def test_child_table_has_keys():
    ddl = create_table_sql(schemas.USER_FAVORITE_GENRES_SUMMARY)
    assert ddl.startswith("CREATE TABLE IF NOT EXISTS user_favorite_genres_summary (")
    assert "PRIMARY KEY (user_email, genre)" in ddl
    assert "FOREIGN KEY (user_email) REFERENCES user_listening_summary(user_email)" in ddl
    assert "FOREIGN KEY (genre) REFERENCES genre_popularity_summary(genre)" in ddl
    assert "last_updated TIMESTAMP(6) DEFAULT CURRENT_TIMESTAMP(6)" in ddl
    assert "genre VARCHAR(255) CHARACTER SET utf8mb4 COLLATE utf8mb4_bin NOT NULL" in ddl
    assert "last_updated TIMESTAMP DEFAULT CURRENT_TIMESTAMP" in create_table_sql(schemas.ARTIST_SUMMARY, "merge")
    assert "play_count INT" in ddl and "avg_listen_duration FLOAT" in ddl


def test_mysql_upsert_replaces_every_measure_and_stamp():
    sql = upsert_sql(schemas.ARTIST_SUMMARY, "artist_summary_stage_x")
    assert sql.splitlines()[0] == ("INSERT INTO artist_summary (artist_name, popularity_score, total_songs, "
                                   "total_albums, last_updated)")
    assert sql.endswith("ON DUPLICATE KEY UPDATE popularity_score = VALUES(popularity_score), "
                        "total_songs = VALUES(total_songs), total_albums = VALUES(total_albums), "
                        "last_updated = VALUES(last_updated)")


def test_merge_upsert_matches_on_all_keys():
    sql = upsert_sql(schemas.USER_FAVORITE_GENRES_SUMMARY, "s1", dialect="merge")
    assert "ON (t.user_email = s.user_email AND t.genre = s.genre)" in sql
    assert "WHEN NOT MATCHED THEN INSERT" in sql
