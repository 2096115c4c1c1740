"""DuckDB SQL equivalents of the queries in :mod:`.errors`."""

from reelrate import sql_fragments as sql

_MODEL = sql.fit_effects_ctes(sql.TRAIN, sql.MOVIE_USER)
_SCORED = sql.score_rows(sql.LABELLED_PROBE, sql.MOVIE_USER)
_BASELINE_RMSE = "sqrt(avg(pow(mean - rating, 2)))"

ERROR_BY_MOVIE_SUPPORT = f"""
WITH {sql.fit_effects_ctes(sql.TRAIN, sql.MOVIE_USER, "[0, 5.5]")}
SELECT CAST(pow(2, floor(log2(movie_id_n + 0.5))) AS BIGINT) AS support_from,
       count(*) FILTER (penalty = 0) AS n_scored,
       sqrt(avg(pow(prediction - rating, 2)) FILTER (penalty = 0)) AS plain_rmse,
       sqrt(avg(pow(prediction - rating, 2)) FILTER (penalty > 0)) AS shrunk_rmse
FROM {sql.score_rows(sql.LABELLED_PROBE, sql.MOVIE_USER, "[0, 5.5]")} WHERE prediction IS NOT NULL GROUP BY 1"""

ERROR_BY_GENRE = f"""
WITH {_MODEL}
SELECT genre, count(*) AS n_scored, {sql.RMSE} AS rmse, {_BASELINE_RMSE} AS baseline_rmse
FROM (SELECT *, unnest({sql.GENRE_SET}) AS genre FROM {_SCORED} JOIN movies USING (movie_id))
WHERE prediction IS NOT NULL GROUP BY genre"""

LARGEST_ERRORS = f"""
WITH {_MODEL}
SELECT CAST(row_number() OVER (ORDER BY round(abs(prediction - rating), 9) DESC, probe_id) AS INTEGER) AS place,
       probe_id, title, rating, prediction, movie_id_n AS movie_ratings, user_id_n AS user_ratings
FROM {_SCORED} LEFT JOIN movies USING (movie_id) WHERE prediction IS NOT NULL QUALIFY place <= 100"""

COLD_START_ERROR = f"""
WITH {_MODEL},
segmented AS (
    SELECT rating, mean, mean + coalesce(movie_id_effect, 0) + coalesce(user_id_effect, 0) AS prediction,
           unnest(['all', CASE WHEN user_id_n IS NULL AND movie_id_n IS NULL THEN 'new_both'
                               WHEN user_id_n IS NULL THEN 'new_user'
                               WHEN movie_id_n IS NULL THEN 'new_movie' ELSE 'known' END]) AS segment
    FROM {_SCORED})
SELECT segment, count(rating) AS n_scored, {sql.RMSE} AS rmse, {_BASELINE_RMSE} AS baseline_rmse
FROM (SELECT unnest(['known', 'new_user', 'new_movie', 'new_both', 'all']) AS segment)
LEFT JOIN segmented USING (segment) GROUP BY segment"""
