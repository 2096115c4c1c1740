"""DuckDB reference SQL for the final results of :mod:`.votes`, as batch queries over the full feed."""

from reelrate import sql_fragments as sql

STREAM_MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
       sum(rating - (SELECT avg(rating) FROM {sql.DISTINCT_EVENTS})) / (count(*) + 3) AS effect
FROM {sql.DISTINCT_EVENTS} WHERE rating IS NOT NULL GROUP BY movie_id"""

STREAM_WEEKLY_RATINGS = f"""
SELECT {sql.RATING_WEEK} AS rating_week, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating, count(*) FILTER (logged_at - rated_at > 86400) AS n_late
FROM {sql.DISTINCT_EVENTS} WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1"""

STREAM_CURRENT_RATINGS = """
SELECT user_id, count(rating) AS n_standing, count(*) - count(rating) AS n_withdrawn, avg(rating) AS mean_rating
FROM (SELECT * FROM rating_feed
      QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, event_id DESC) = 1)
GROUP BY user_id"""
