"""DuckDB SQL equivalents of the queries in :mod:`.tuning`. Each fold, effect order and year is fitted separately."""

from itertools import permutations

from reelrate import sql_fragments as sql
from reelrate.queries.splits_sql import KEEP_KNOWN_KEYS, STRATIFIED_FOLDS

_TRAIN = sql.with_features(sql.TRAIN)
_PROBE = sql.with_features("probe_ratings")


def _penalty_sweep_sql(keys: tuple[str, ...], grid: str = sql.PENALTY_GRID) -> str:
    return f"SELECT penalty, n_scored, rmse, {sql.IS_BEST} AS is_best FROM {sql.errors(_TRAIN, _PROBE, keys, grid)}"


def _rows(condition: str) -> str:
    return f"(SELECT * FROM {sql.TRAIN} WHERE {condition})"


_TUNED_MODELS = (
    "tuned:movie+user",
    "tuned:movie+user+age",
    "tuned:movie+user+week+genres",
)

MODEL_LEADERBOARD = f"""
WITH test AS MATERIALIZED (SELECT * FROM {_PROBE} WHERE probe_id IN (SELECT probe_id FROM ({KEEP_KNOWN_KEYS})))
SELECT * FROM {sql.leaderboard(_TRAIN, "test", [*sql.UNREGULARIZED_MODELS, "regularized:movie", *_TUNED_MODELS])}"""

PENALTY_SWEEP_MOVIE_USER = _penalty_sweep_sql(sql.MOVIE_USER)

PENALTY_SWEEP_AGE = _penalty_sweep_sql(sql.MOVIE_USER_AGE)

PENALTY_SWEEP_WEEK_GENRE = _penalty_sweep_sql(sql.MOVIE_USER_WEEK_GENRES)

_FINE_GRID = "list_transform(range(201), lambda step: step / 20)"

FINE_PENALTY_SWEEP = " UNION ALL ".join(
    f"SELECT '{model}' AS model, * FROM ({_penalty_sweep_sql(keys, _FINE_GRID)})"
    for model, keys in zip(
        _TUNED_MODELS,
        (sql.MOVIE_USER, sql.MOVIE_USER_AGE, sql.MOVIE_USER_WEEK_GENRES),
        strict=True,
    )
)

_FOLD = "((CAST(user_id AS HUGEINT) + movie_id) % 5 + 5) % 5"
_FOLD_ERRORS = " UNION ALL ".join(
    sql.errors(
        _rows(f"{_FOLD} <> {fold}"),
        _rows(f"{_FOLD} = {fold}"),
        sql.MOVIE_USER,
        sql.PENALTY_GRID,
    )
    for fold in range(5)
)

CROSS_VALIDATED_PENALTY = f"""
SELECT *, {sql.IS_BEST} AS is_best FROM (
    SELECT penalty, CAST(sum(n_scored) AS BIGINT) AS n_scored,
           sqrt(sum(n_scored * rmse * rmse) / sum(n_scored)) AS rmse
    FROM ({_FOLD_ERRORS}) GROUP BY penalty)"""


def _jackknife_sql(group_errors_sql: str) -> str:
    """Build SQL for the RMSE per penalty with leave-one-group-out jackknife standard errors.

    ``group_errors_sql`` must return the columns ``(grp, penalty, n, squared)``.
    """
    return f"""
    WITH cells AS MATERIALIZED (SELECT * FROM ({group_errors_sql}) WHERE n > 0),
    curve AS MATERIALIZED (
        SELECT *, {sql.IS_BEST} AS is_best FROM (
            SELECT penalty, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_scored, sqrt(sum(squared) / sum(n)) AS rmse
            FROM (SELECT unnest(CAST({sql.PENALTY_GRID} AS DOUBLE[])) AS penalty) LEFT JOIN cells USING (penalty)
            GROUP BY penalty)),
    replicates AS MATERIALIZED (
        SELECT a.grp, penalty, sqrt(sum(b.squared) / sum(b.n)) AS rmse
        FROM cells a JOIN cells b USING (penalty) WHERE a.grp <> b.grp GROUP BY ALL),
    spread AS (
        SELECT r.penalty, sqrt((count(*) - 1) * var_pop(r.rmse)) AS standard_error,
               sqrt((count(*) - 1) * var_pop(r.rmse - best.rmse)) AS excess_error
        FROM replicates r JOIN replicates best USING (grp)
        WHERE best.penalty = (SELECT penalty FROM curve WHERE is_best) GROUP BY r.penalty)
    SELECT *, round(excess - 2 * excess_error, 12) <= 0 AS is_plausible FROM (
        SELECT penalty, n_scored, rmse, standard_error, rmse - (SELECT rmse FROM curve WHERE is_best) AS excess,
               excess_error, is_best
        FROM curve LEFT JOIN spread USING (penalty))"""


PENALTY_CONFIDENCE = _jackknife_sql(f"""
    WITH {sql.fit_effects_ctes(_TRAIN, sql.MOVIE_USER_AGE, sql.PENALTY_GRID)}
    SELECT (user_id % 101 + 101) % 101 AS grp, penalty, count(prediction - rating) AS n,
           sum(pow(prediction - rating, 2)) AS squared
    FROM {sql.score_rows(_PROBE, sql.MOVIE_USER_AGE, sql.PENALTY_GRID)} GROUP BY ALL""")


def _stratified_fold_errors_sql(fold: int) -> str:
    train, test = (
        f"(SELECT * FROM folds WHERE fold {comparison} {fold})"
        for comparison in ("<>", "=")
    )
    return f"""
    SELECT {fold} AS grp, penalty, n_scored AS n, n_scored * rmse * rmse AS squared
    FROM {sql.errors(train, test, sql.MOVIE_USER, sql.PENALTY_GRID)}"""


STRATIFIED_CROSS_VALIDATION = _jackknife_sql(
    f"WITH folds AS MATERIALIZED ({STRATIFIED_FOLDS}) {' UNION ALL '.join(map(_stratified_fold_errors_sql, range(5)))}"
)

EFFECT_ORDER_COMPARISON = " UNION ALL ".join(
    f"SELECT '{'+'.join(keys).replace('_id', '')}' AS fit_order, n_scored, rmse FROM {sql.errors(_TRAIN, _PROBE, keys)}"
    for keys in permutations(("movie_id", "user_id", "genres"))
)

YEARLY_BACKTEST = " UNION ALL ".join(
    f"""
    SELECT {year} AS test_year, (SELECT count(*) FROM {_rows(f"{sql.RATING_YEAR} < {year}")}) AS n_train,
           n_rows AS n_test, n_scored, rmse
    FROM {sql.errors(_rows(f"{sql.RATING_YEAR} < {year}"), _rows(f"{sql.RATING_YEAR} = {year}"), sql.MOVIE_USER)}"""
    for year in range(1996, 2010)
)
