"""DuckDB SQL equivalents of the jobs in :mod:`.training`."""

from reelrate import sql_fragments as sql

_TRAIN = sql.with_features(sql.TRAIN)
_PROBE = sql.with_features("probe_ratings")

FIT_AGE_MODEL = sql.model_terms(_TRAIN, sql.MOVIE_USER_AGE)

FIT_WEEK_GENRE_MODEL = sql.model_terms(
    _TRAIN, sql.MOVIE_USER_WEEK_GENRES, "level_text", "VARCHAR"
)

PREDICT_AGE_MODEL = f"""
WITH {sql.fit_effects_ctes(_TRAIN, sql.MOVIE_USER_AGE)}
SELECT probe_id, prediction FROM {sql.score_rows(_PROBE, sql.MOVIE_USER_AGE)}"""

PREDICT_WEEK_GENRE_MODEL = f"""
WITH {sql.fit_effects_ctes(_TRAIN, sql.MOVIE_USER_WEEK_GENRES)}
SELECT probe_id, movie_id_effect AS movie_effect, user_id_effect AS user_effect,
       rating_week_effect AS week_effect, genres_effect, prediction
FROM {sql.score_rows(_PROBE, sql.MOVIE_USER_WEEK_GENRES)}"""

_ALL_LABELLED = (
    f"(SELECT * FROM {sql.TRAIN} UNION ALL BY NAME SELECT * FROM {sql.LABELLED_PROBE})"
)

TUNE_THEN_TEST = f"""
WITH best AS MATERIALIZED (
    SELECT * FROM {sql.errors(sql.TRAIN, "probe_ratings", sql.MOVIE_USER, sql.PENALTY_GRID)}
    ORDER BY round(rmse, 12) NULLS LAST, penalty LIMIT 1)
SELECT penalty, (SELECT rmse FROM best) AS tuning_rmse, n_scored AS test_rows, rmse AS test_rmse
FROM {sql.errors(_ALL_LABELLED, sql.DISTINCT_EVENTS, sql.MOVIE_USER, "[(SELECT penalty FROM best)]")}"""
