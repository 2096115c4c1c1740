"""DuckDB SQL equivalent of the top movies job in :mod:`.recommendations`."""

from reelrate import sql_fragments as sql

RECOMMEND_TOP_MOVIES = f"""
WITH {sql.fit_effects_ctes(sql.TRAIN, sql.MOVIE_USER)},
ranking AS (
    SELECT movie_id, effect, row_number() OVER (ORDER BY round(effect, 9) DESC, movie_id) AS position
    FROM movie_id_effects),
candidates AS (
    SELECT user_id, movie_id, position, (SELECT mean FROM overall) + ranking.effect + u.effect AS prediction
    FROM (SELECT *, unnest(range(1, n_ratings + 11)) AS position FROM user_id_effects) u
    JOIN ranking USING (position) ANTI JOIN training USING (user_id, movie_id))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY position) AS INTEGER) AS place,
       movie_id, prediction
FROM candidates QUALIFY place <= 10"""
