"""DuckDB SQL equivalent of the model comparison in :mod:`.saved_models`."""

from reelrate import sql_fragments as sql

_LABELLED_RATINGS = f"""(
    SELECT 'probe_ratings' AS source_table, probe_id AS row_id, * FROM {sql.LABELLED_PROBE}
    UNION ALL BY NAME
    SELECT 'rating_feed' AS source_table, event_id AS row_id, * FROM {sql.DISTINCT_EVENTS} WHERE rating IS NOT NULL)"""
_MODELS = {
    "movie+user+age": sql.MOVIE_USER_AGE,
    "movie+user+week+genres": sql.MOVIE_USER_WEEK_GENRES,
}
_PREDICTIONS = " UNION ALL ".join(
    f"""(WITH {sql.fit_effects_ctes(sql.with_features(sql.TRAIN), keys)}
         SELECT '{name}' AS model, source_table, row_id, rating, prediction
         FROM {sql.score_rows(sql.with_features(_LABELLED_RATINGS), keys)})"""
    for name, keys in _MODELS.items()
)

SCORE_SAVED_MODELS = f"""
WITH predictions AS (
    SELECT *, count(prediction) OVER (PARTITION BY source_table, row_id) = 2 AS shared FROM ({_PREDICTIONS}))
SELECT model, source_table, count(prediction) AS n_scored, count(rating) - count(prediction) AS n_unscored,
       {sql.RMSE} AS rmse, count(*) FILTER (shared) AS n_shared,
       sqrt(avg(pow(prediction - rating, 2)) FILTER (shared)) AS shared_rmse
FROM (SELECT model, unnest(['probe_ratings', 'rating_feed']) AS source_table FROM unnest({list(_MODELS)}) t(model))
LEFT JOIN predictions USING (model, source_table) GROUP BY model, source_table"""
