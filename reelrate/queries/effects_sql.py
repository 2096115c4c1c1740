"""DuckDB SQL equivalents of the queries in :mod:`.effects`."""

from reelrate import sql_fragments as sql

_MEAN = "(SELECT avg(rating) FROM ratings)"

FIT_MOVIE_EFFECTS = f"""
SELECT movie_id, n AS n_ratings, if(abs(s / n) < 1e-9, 0, s / n) AS plain_effect,
       if(abs(s / (n + 3)) < 1e-9, 0, s / (n + 3)) AS shrunk_effect
FROM (SELECT movie_id, count(*) AS n, sum(rating - {_MEAN}) AS s FROM {sql.TRAIN} GROUP BY movie_id)"""

FIT_USER_EFFECTS = f"""
SELECT user_id, n_ratings, if(abs(alone) < 1e-9, 0, alone) AS alone_effect,
       if(abs(adjusted) < 1e-9, 0, adjusted) AS after_movie_effect
FROM (SELECT user_id, count(*) AS n_ratings, avg(rating - {_MEAN}) AS alone, avg(rating - movie_mean) AS adjusted
      FROM (SELECT *, avg(rating) OVER (PARTITION BY movie_id) AS movie_mean FROM {sql.TRAIN})
      GROUP BY user_id)"""

_UNREGULARIZED_EFFECTS = f"(SELECT 'effect' AS chart, avg(rating) - {_MEAN} AS x FROM {sql.TRAIN} GROUP BY movie_id)"

MOVIE_EFFECT_HISTOGRAM = f"""
SELECT * EXCLUDE (chart) FROM {sql.bin_points(_UNREGULARIZED_EFFECTS, "(max(x) - min(x)) / 9")}"""

FOLD_IN_NEW_USERS = f"""
WITH {sql.fit_effects_ctes(sql.TRAIN, ["movie_id"])}
SELECT user_id, count(*) AS n_votes, count(effect) AS n_used,
       coalesce(sum(rating - {_MEAN} - effect), 0) / (count(effect) + 5.5) AS effect
FROM {sql.DISTINCT_EVENTS} LEFT JOIN movie_id_effects USING (movie_id)
WHERE rating IS NOT NULL AND user_id NOT IN (SELECT user_id FROM {sql.TRAIN}) GROUP BY user_id"""
