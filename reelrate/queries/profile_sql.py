"""DuckDB SQL equivalents of the queries in :mod:`.profile`."""

from reelrate import sql_fragments as sql

TABLE_SHAPE = sql.profile_tables({name: name for name in sql.TABLE_COLUMNS})

DATASET_OVERVIEW = f"""
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       (SELECT count(*) FROM (
            SELECT DISTINCT unnest(coalesce(string_split({sql.CLEAN_GENRES}, '|'), [NULL]))
            FROM ratings LEFT JOIN movies USING (movie_id))) AS n_genres,
       avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
       avg(CAST(rating = floor(rating) AS INTEGER)) AS whole_star_share
FROM ratings"""

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, count(x) AS n_values, count(*) - count(x) AS n_missing, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, avg(x) AS mean_value,
           quantile_cont(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT CAST({measure} AS DOUBLE) AS x FROM {sql.with_features("ratings")})"""
    for measure in ("rating", "release_year", "rating_year")
)

RATING_FREQUENCY = f"""
SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY rating) / sum(count(*)) OVER () AS cumulative_share,
       rating = floor(rating) AS whole_star
FROM {sql.TRAIN} GROUP BY rating"""

TOP_RATING_VALUES = f"""
SELECT rating, count(*) AS n_ratings, rank() OVER (ORDER BY count(*) DESC) AS place
FROM {sql.TRAIN} GROUP BY rating QUALIFY place <= 5"""

ACTIVE_USER_MEANS = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM {sql.TRAIN}
GROUP BY user_id HAVING count(*) >= 100"""

SUPPORTED_MOVIE_MEANS = f"""
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM {sql.TRAIN}
GROUP BY movie_id HAVING count(*) >= 100"""

MEAN_RATING_BY_AGE = f"""
SELECT age, count(*) AS n_ratings, avg(rating) AS mean_rating FROM {sql.with_features(sql.TRAIN)} GROUP BY age"""

RATING_DENSITY_VS_NORMAL = f"""
SELECT bin, centre, n, n / (0.5 * sum(n) OVER ()) AS density,
       exp(-pow(centre - mean, 2) / (2 * sd * sd)) / (sd * sqrt(2 * pi())) AS normal_density
FROM (SELECT *, bin / 2 AS centre, (SELECT avg(rating) FROM ratings) AS mean,
             (SELECT nullif(stddev_samp(rating), 0) FROM ratings) AS sd
      FROM {sql.bin_points("(SELECT 'rating' AS chart, rating AS x FROM ratings)", "CAST(0.5 AS DOUBLE)")})"""

_LOG_ACTIVITY_COUNTS = """(
    SELECT 'user' AS chart, log10(count(*)) AS x FROM packaged_ratings GROUP BY user_id
    UNION ALL SELECT 'movie', log10(count(*)) FROM packaged_ratings GROUP BY movie_id)"""

ACTIVITY_HISTOGRAMS = f"""
SELECT chart AS kind, * EXCLUDE (chart) FROM {sql.bin_points(_LOG_ACTIVITY_COUNTS, "(max(x) - min(x)) / 29")}"""

APPROX_HEAVY_HITTERS = """
SELECT kind, entity_id, count(*) AS approx_rows
FROM (SELECT 'movie' AS kind, movie_id AS entity_id FROM ratings UNION ALL SELECT 'user', user_id FROM ratings)
GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM ratings)"""
