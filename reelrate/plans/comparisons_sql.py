"""DuckDB SQL equivalents of the jobs in :mod:`.comparisons`. Each model is fitted independently."""

from reelrate import sql_fragments as sql
from reelrate.plans.export_sql import EXPORT_VOTES

_TRAIN_SPLIT = "(SELECT * FROM split WHERE NOT (drawn AND known))"
_UNSAMPLED_SPLIT = "(SELECT * FROM split WHERE NOT drawn)"
_HOLDOUT_SPLIT = "(SELECT * FROM split WHERE drawn AND known)"

MODEL_COMPARISON_RUN = f"""
WITH split AS MATERIALIZED {sql.held_out(EXPORT_VOTES, 1, 10, sql.MOVIE_USER)}
SELECT * EXCLUDE (test_rows) FROM {sql.leaderboard(_TRAIN_SPLIT, _HOLDOUT_SPLIT, [*sql.UNREGULARIZED_MODELS, "tuned:movie+user"])}"""

REPORT_RESULTS_RUN = f"""
WITH split AS MATERIALIZED {sql.held_out(EXPORT_VOTES, 1, 10, sql.MOVIE_USER)}
SELECT * EXCLUDE (test_rows), rmse < 0.87 AS meets_target
FROM {sql.leaderboard(_TRAIN_SPLIT, _HOLDOUT_SPLIT, [*sql.UNREGULARIZED_MODELS, "tuned:movie+user+age"])}"""

FOUR_EFFECT_RUN = f"""
WITH split AS MATERIALIZED {sql.held_out(EXPORT_VOTES, 1, 10, sql.MOVIE_USER_WEEK_GENRES)}
SELECT (SELECT count(*) FROM {_TRAIN_SPLIT}) AS train_rows, n_rows AS validation_rows,
       (SELECT avg(rating) FROM {_TRAIN_SPLIT}) AS mean_rating, rmse
FROM {sql.errors(_TRAIN_SPLIT, _HOLDOUT_SPLIT, sql.MOVIE_USER_WEEK_GENRES)}"""

_PACKAGED_VOTES = f"""(
    SELECT *, {sql.RATING_WEEK} AS rating_week FROM packaged_ratings
    WHERE rating IS NOT NULL AND rated_at IS NOT NULL)"""
_PACKAGED_MODELS = (
    "mean",
    "movie",
    "movie+user",
    "regularized:movie",
    "tuned:movie+user+week+genres",
)

PACKAGED_COMPARISON_RUN = f"""
WITH split AS MATERIALIZED {sql.held_out(_PACKAGED_VOTES, 755, 5, sql.MOVIE_USER_WEEK_GENRES)}
SELECT * FROM {sql.leaderboard(_UNSAMPLED_SPLIT, _HOLDOUT_SPLIT, _PACKAGED_MODELS)}"""


def _split_errors_sql(seed: int, percent: int) -> str:
    ratings = f"(SELECT *, NULL AS genres FROM {sql.EXPORT_RATINGS})"
    return f"""(
        WITH split AS MATERIALIZED {sql.held_out(ratings, seed, 100 // percent, sql.MOVIE_USER)},
        curve AS MATERIALIZED (
            SELECT *, {sql.IS_BEST} AS is_best FROM {sql.errors(_TRAIN_SPLIT, _HOLDOUT_SPLIT, sql.MOVIE_USER, sql.PENALTY_GRID)})
        SELECT CAST({seed} AS BIGINT) AS seed, {percent} AS holdout_percent,
               (SELECT count(*) FROM {_TRAIN_SPLIT}) AS train_rows, max(n_rows) AS validation_rows,
               (SELECT rmse FROM {sql.errors(_TRAIN_SPLIT, _HOLDOUT_SPLIT, ())}) AS baseline_rmse,
               max(rmse) FILTER (penalty = 5.5) AS fixed_rmse,
               max(penalty) FILTER (is_best) AS best_penalty, max(rmse) FILTER (is_best) AS best_rmse
        FROM curve)"""


SPLIT_SENSITIVITY_RUN = " UNION ALL ".join(
    _split_errors_sql(seed, percent) for seed in (1, 755) for percent in (10, 20)
)
