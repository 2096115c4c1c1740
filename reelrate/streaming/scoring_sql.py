"""DuckDB reference SQL for the final results of :mod:`.scoring`, as batch queries over the full feed."""

from reelrate import sql_fragments as sql

STREAM_PREDICT_RATINGS = f"""
WITH {sql.fit_effects_ctes(sql.with_features(sql.TRAIN), sql.MOVIE_USER_AGE)}
SELECT event_id, rating, prediction FROM {sql.score_rows(sql.with_features(sql.DISTINCT_EVENTS), sql.MOVIE_USER_AGE)}"""

STREAM_ERROR_MONITOR = f"""
WITH {sql.fit_effects_ctes(sql.TRAIN, sql.MOVIE_USER)}
SELECT {sql.RATING_WEEK} AS rating_week, count(prediction) AS n_scored, count(*) - count(prediction) AS n_unscored,
       {sql.RMSE} AS rmse, {sql.RMSE} < 0.87 AS meets_target
FROM {sql.score_rows(sql.DISTINCT_EVENTS, sql.MOVIE_USER)} WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1"""
