"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules provide a reference implementation of each query, kept as simple as possible and independent
of the library's code. The tests compare the results of the two.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

PENALTY_GRID = "list_transform(range(41), lambda step: step / 4)"
MOVIE_USER = ("movie_id", "user_id")
MOVIE_USER_AGE = (*MOVIE_USER, "age")
MOVIE_USER_WEEK_GENRES = (*MOVIE_USER, "rating_week", "genres")
UNREGULARIZED_MODELS = ("mean", "movie", "user", "movie+user", "movie+user+age")
_EFFECT_KEY_COLUMNS = {
    "movie": "movie_id",
    "user": "user_id",
    "age": "age",
    "week": "rating_week",
    "genres": "genres",
}

_RATING_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "rated_at": "bigint",
}
RATING_COLUMNS = tuple(_RATING_COLUMN_TYPES)
_MOVIE_TEXT_COLUMN_TYPES = {"title": "string", "genres": "string"}
TABLE_COLUMNS = {
    "ratings": _RATING_COLUMN_TYPES,
    "movies": {"movie_id": "bigint", **_MOVIE_TEXT_COLUMN_TYPES},
    "probe_ratings": {"probe_id": "bigint", **_RATING_COLUMN_TYPES},
    "rating_feed": {
        "event_id": "bigint",
        **_RATING_COLUMN_TYPES,
        "logged_at": "bigint",
    },
    "packaged_ratings": {**_RATING_COLUMN_TYPES, **_MOVIE_TEXT_COLUMN_TYPES},
}

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
TRIMMED_TITLE = (
    f"regexp_replace(title, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
RELEASE_YEAR = f"TRY_CAST(regexp_extract({TRIMMED_TITLE}, ' [(] *([0-9]{{1,4}}) *(-[0-9 -]*)?[)]$', 1) AS INTEGER)"
RATING_TIME = "make_timestamp(rated_at * 1000000)"
RATING_YEAR = f"CAST(year({RATING_TIME}) AS INTEGER)"
RATING_WEEK = (
    f"CAST(date_trunc('week', {RATING_TIME} + INTERVAL 108 HOURS) AS DATE) - 1"
)
CLEAN_GENRES = "nullif(genres, '(no genres listed)')"
GENRE_SET = f"list_distinct(list_filter(string_split({CLEAN_GENRES}, '|'), lambda piece: piece <> ''))"
RMSE = "sqrt(avg(pow(prediction - rating, 2)))"
IS_BEST = "rmse IS NOT NULL AND row_number() OVER (ORDER BY round(rmse, 12) NULLS LAST, penalty) = 1"

TRAIN = "(SELECT * FROM ratings WHERE rating IS NOT NULL)"
LABELLED_PROBE = "(SELECT * FROM probe_ratings WHERE rating IS NOT NULL)"
DISTINCT_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"

PARSED_RATING_LINES = """(
    SELECT file_name, raw_line,
           CASE WHEN len(f) <> 4 THEN 'field_count' WHEN NOT numbers THEN 'bad_number'
                WHEN CAST(f[3] AS DOUBLE) > 5 THEN 'off_scale' ELSE 'ok' END AS status,
           CASE WHEN numbers THEN CAST(f[1] AS BIGINT) END AS user_id,
           CASE WHEN numbers THEN CAST(f[2] AS BIGINT) END AS movie_id,
           CASE WHEN numbers THEN CAST(f[3] AS DOUBLE) END AS rating,
           CASE WHEN numbers THEN CAST(f[4] AS BIGINT) END AS rated_at
    FROM (SELECT *, string_split(raw_line, '::') AS f,
                 len(f) = 4 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')
                 AND regexp_full_match(f[3], '[0-9]+([.][0-9]+)?') AND regexp_full_match(f[4], '[0-9]{1,10}') AS numbers
          FROM rating_lines))"""

PARSED_MOVIE_LINES = """(
    SELECT raw_line, CASE WHEN regexp_full_match(f[1], '[0-9]{1,18}') THEN CAST(f[1] AS BIGINT) END AS movie_id,
           coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT raw_line, string_split(raw_line, '::') AS f FROM movie_lines))"""

EXPORT_CATALOGUE = f"""(
    SELECT movie_id, title, genres FROM {PARSED_MOVIE_LINES} WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY raw_line) = 1)"""

EXPORT_RATINGS = f"(SELECT user_id, movie_id, rating, rated_at FROM {PARSED_RATING_LINES} WHERE status = 'ok')"


def profile_tables(sources: Mapping[str, str]) -> str:
    """Select the type, row count and null count of every column. ``sources`` maps table names to SQL relations."""
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, {position} AS position, '{column}' AS column_name, '{data_type}' AS data_type,
               count(*) AS n_rows, count(*) - count({column}) AS n_missing
        FROM {source}"""
        for table, source in sources.items()
        for position, (column, data_type) in enumerate(TABLE_COLUMNS[table].items(), 1)
    )


def with_features(ratings: str, movies: str = "movies") -> str:
    """Left join ratings to their movie's title and genres, and add every derived feature."""
    return f"""(
        SELECT v.*, title, genres, m.movie_id IS NOT NULL AS listed, {RELEASE_YEAR} AS release_year,
               {RATING_YEAR} AS rating_year, {RATING_WEEK} AS rating_week, rating_year - release_year AS age
        FROM {ratings} v LEFT JOIN {movies} m ON v.movie_id = m.movie_id)"""


def fit_effects_ctes(train: str, keys: Sequence[str], penalties: str = "[5.5]") -> str:
    """Build the CTEs ``overall(mean, n_ratings)`` and ``<key>_effects`` for every key and penalty."""
    ctes = [
        f"training AS MATERIALIZED (SELECT {', '.join([*keys, 'rating'])} FROM {train})",
        "overall AS (SELECT avg(rating) AS mean, count(*) AS n_ratings FROM training)",
        f"""left_0 AS (SELECT *, unnest(CAST({penalties} AS DOUBLE[])) AS penalty,
                              rating - (SELECT mean FROM overall) AS residual FROM training)""",
    ]
    for step, key in enumerate(keys):
        ctes += [
            f"""{key}_effects AS MATERIALIZED (
                SELECT penalty, {key}, count(*) AS n_ratings, sum(residual) / (count(*) + penalty) AS effect
                FROM left_{step} GROUP BY penalty, {key})""",
            f"""left_{step + 1} AS (
                SELECT r.* REPLACE (r.residual - e.effect AS residual) FROM left_{step} r
                JOIN {key}_effects e ON r.penalty = e.penalty AND r.{key} IS NOT DISTINCT FROM e.{key})""",
        ]
    return ",\n".join(ctes)


def nearest_age(known_ages: str) -> str:
    """Build a correlated subquery for the age in ``known_ages`` closest to that of the outer row ``r``."""
    return f"""(SELECT min((abs(k.age - r.age), k.age))[2] FROM (SELECT DISTINCT age FROM {known_ages}) k
                WHERE k.age - r.age IS NOT NULL)"""


def score_rows(relation: str, keys: Sequence[str], penalties: str = "[5.5]") -> str:
    """Add effects, training counts and ``prediction`` to each row, per penalty. Requires :func:`fit_effects_ctes`."""
    replace_clause = (
        f"REPLACE ({nearest_age('age_effects')} AS age)" if "age" in keys else ""
    )
    terms = "".join(
        f"{key}_effects.effect AS {key}_effect, {key}_effects.n_ratings AS {key}_n, "
        for key in keys
    )
    prediction = " + ".join(["mean", *(f"{key}_effect" for key in keys)])
    joins = "\n".join(
        f"LEFT JOIN {key}_effects ON {key}_effects.penalty = s.penalty"
        f" AND {key}_effects.{key} IS NOT DISTINCT FROM s.{key}"
        for key in keys
    )
    return f"""(
        SELECT s.*, {terms}{prediction} AS prediction
        FROM (SELECT * {replace_clause}, (SELECT mean FROM overall) AS mean, unnest(CAST({penalties} AS DOUBLE[])) AS penalty
              FROM {relation} r) s {joins})"""


def errors(train: str, test: str, keys: Sequence[str], penalties: str = "[5.5]") -> str:
    """Select ``(penalty, n_rows, n_scored, rmse)`` for one model under each penalty."""
    return f"""(
        WITH {fit_effects_ctes(train, keys, penalties)}
        SELECT penalty, count(rating) AS n_rows, count(prediction - rating) AS n_scored, {RMSE} AS rmse
        FROM (SELECT unnest(CAST({penalties} AS DOUBLE[])) AS penalty)
        LEFT JOIN {score_rows(test, keys, penalties)} USING (penalty) GROUP BY penalty)"""


def leaderboard(train: str, test: str, models: Sequence[str]) -> str:
    """Select ``(run_order, model, penalty, test_rows, rmse)`` for models named like "movie+user" or "tuned:movie"."""
    subqueries = []
    for run_order, model in enumerate(models, 1):
        variant, _, terms = model.rpartition(":")
        keys = [
            _EFFECT_KEY_COLUMNS[term] for term in terms.split("+") if term != "mean"
        ]
        penalties = {"": "[0]", "regularized": "[3]", "tuned": PENALTY_GRID}[variant]
        subqueries.append(f"""(
            SELECT * FROM (
                SELECT {run_order} AS run_order, '{model}' AS model, penalty, n_rows AS test_rows,
                       if(n_scored = n_rows, rmse, NULL) AS rmse
                FROM {errors(train, test, keys, penalties)})
            ORDER BY round(rmse, 12) NULLS LAST, penalty LIMIT 1)""")
    return f"({' UNION ALL '.join(subqueries)})"


def model_terms(
    train: str, keys: Sequence[str], level: str = "level_id", level_type: str = "BIGINT"
) -> str:
    """Select the mean and every effect of a model as one table."""
    term_by_key = {key: term for term, key in _EFFECT_KEY_COLUMNS.items()}
    effect_unions = "".join(
        f" UNION ALL SELECT '{term_by_key[key]}', CAST({key} AS {level_type}), n_ratings, effect FROM {key}_effects"
        for key in keys
    )
    return f"""WITH {fit_effects_ctes(train, keys)}
        SELECT 'mean' AS term, CAST(NULL AS {level_type}) AS {level}, n_ratings, mean AS effect FROM overall {effect_unions}"""


def bin_points(points: str, bin_width: str) -> str:
    """Build histogram bins from ``(chart, x)`` rows; ``bin_width`` is an aggregate over one chart's values."""
    return f"""(
        WITH points AS MATERIALIZED (SELECT chart, CAST(x AS DOUBLE) AS x FROM {points} WHERE x IS NOT NULL),
        grid AS (SELECT chart, coalesce(nullif({bin_width}, 0), 1) AS w, min(x) AS low FROM points GROUP BY chart),
        filled AS (
            SELECT chart, w, count(*) AS n,
                   CAST(greatest(ceil(round(x / w, 9) - 0.5), floor(round(low / w, 9) + 0.5)) AS BIGINT) AS bin
            FROM points JOIN grid USING (chart) GROUP BY ALL)
        SELECT chart, bin, (bin - 0.5) * w AS lower_edge, (bin + 0.5) * w AS upper_edge, coalesce(n, 0) AS n
        FROM (SELECT chart, w, unnest(range(min(bin), max(bin) + 1)) AS bin FROM filled GROUP BY chart, w)
        LEFT JOIN filled USING (chart, w, bin))"""


def held_out(relation: str, seed: int, one_in: int, keys: Sequence[str]) -> str:
    """Flag a rating-stratified MD5 sample as ``drawn``, and rows whose keys all occur outside it as ``known``."""
    order_by = f"md5(concat_ws('|', {seed}, user_id, movie_id, rated_at)), rating, genres NULLS LAST"
    return stratified_sample_by_order(relation, order_by, one_in, keys)


def stratified_sample_by_order(
    relation: str, order_by: str, one_in: int, keys: Sequence[str] = ()
) -> str:
    """Like :func:`held_out`, sampling the first rows by ``order_by``. Adds ``stratum`` and a rank in it, ``place``."""
    known_condition = " AND ".join(
        f"EXISTS (SELECT 1 FROM draw t WHERE NOT t.drawn AND t.{key} IS NOT DISTINCT FROM d.{key})"
        for key in keys
    )
    return f"""(
        WITH votes AS MATERIALIZED (SELECT * FROM {relation}),
        cuts AS (SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS points FROM votes),
        strata AS (
            SELECT * EXCLUDE (points), greatest(len(list_filter(points, lambda point: point < rating)), 1) AS stratum
            FROM (SELECT *, (SELECT points FROM cuts) AS points FROM votes)),
        draw AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY {order_by}) AS place,
                   count(*) OVER (PARTITION BY stratum) AS stratum_rows, place <= ceil(stratum_rows / {one_in}) AS drawn
            FROM strata)
        SELECT *, {known_condition or "true"} AS known FROM draw d)"""
