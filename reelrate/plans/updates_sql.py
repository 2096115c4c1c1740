"""DuckDB SQL equivalents of the jobs in :mod:`.updates`, computed over the whole feed as a single batch."""

from reelrate import sql_fragments as sql

MERGE_RATING_FEED = f"""
SELECT user_id, movie_id, rating, rated_at, event_id
FROM (SELECT * FROM {sql.TRAIN} UNION ALL BY NAME SELECT * FROM rating_feed)
QUALIFY rating IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC)"""

REFRESH_MOVIE_USER_MODEL = sql.model_terms(
    f"(SELECT * FROM {sql.TRAIN} UNION ALL BY NAME SELECT * FROM {sql.DISTINCT_EVENTS} WHERE rating IS NOT NULL)",
    sql.MOVIE_USER,
)
