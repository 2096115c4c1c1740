"""DuckDB SQL equivalent of the query in :mod:`.lists`."""

from reelrate import sql_fragments as sql

RECOMMENDATION_QUALITY = f"""
WITH {sql.fit_effects_ctes(sql.TRAIN, sql.MOVIE_USER)},
methods AS (SELECT unnest(['effect', 'popularity']) AS method),
ranking AS (
    SELECT method, movie_id, row_number() OVER (
        PARTITION BY method ORDER BY if(method = 'effect', round(effect, 9), n_ratings) DESC, movie_id) AS position
    FROM movie_id_effects, methods),
liked AS (
    SELECT DISTINCT user_id, movie_id, 1 AS hit FROM probe_ratings
    SEMI JOIN movie_id_effects USING (movie_id) ANTI JOIN training USING (user_id, movie_id) WHERE rating >= 4),
users AS (SELECT user_id, n_ratings, count(*) AS n_liked FROM liked JOIN user_id_effects USING (user_id) GROUP BY ALL),
lists AS (
    SELECT method, user_id, n_liked, movie_id,
           row_number() OVER (PARTITION BY method, user_id ORDER BY position) AS place
    FROM (SELECT *, unnest(range(1, n_ratings + 11)) AS position FROM users)
    JOIN ranking USING (position) ANTI JOIN training USING (user_id, movie_id) QUALIFY place <= 10),
per_user AS (
    SELECT method, user_id, n_liked, count(hit) AS hits, coalesce(sum(hit / log2(place + 1)), 0) AS gain
    FROM lists LEFT JOIN liked USING (user_id, movie_id) GROUP BY ALL)
SELECT method, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10, avg(hits / n_liked) AS recall_at_10,
       avg(gain / list_sum(list_transform(range(least(n_liked, 10)), lambda i: 1 / log2(i + 2)))) AS ndcg_at_10,
       (SELECT count(DISTINCT movie_id) FROM lists WHERE lists.method = methods.method) AS n_movies
FROM methods LEFT JOIN per_user USING (method) GROUP BY method"""
