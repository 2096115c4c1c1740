"""DuckDB SQL equivalents of the jobs in :mod:`.reports`."""

from reelrate import sql_fragments as sql

RATINGS_FACT_SHEET = """
WITH joined AS (SELECT * FROM ratings LEFT JOIN movies USING (movie_id)),
items AS (
    SELECT 'total' AS section, unnest(['rows', 'rated_0', 'rated_3', 'movies', 'users']) AS label,
           CAST(NULL AS BIGINT) AS movie_id, CAST(NULL AS DOUBLE) AS rating,
           unnest([count(*), count(*) FILTER (r.rating = 0), count(*) FILTER (r.rating = 3),
                   count(DISTINCT r.movie_id), count(DISTINCT user_id)]) AS n
    FROM ratings r
    UNION ALL SELECT 'genre', piece, NULL, NULL, count(*)
    FROM (SELECT unnest(coalesce(string_split(genres, '|'), [NULL])) AS piece FROM joined) GROUP BY piece
    UNION ALL SELECT 'movie', title, movie_id, NULL, count(*) FROM joined GROUP BY movie_id, title
    UNION ALL SELECT 'rating', NULL, NULL, rating, count(*) FROM ratings WHERE rating IS NOT NULL GROUP BY rating)
SELECT *, if(section = 'total', NULL, rank() OVER (PARTITION BY section ORDER BY n DESC)) AS place
FROM items QUALIFY section <> 'rating' OR place <= 5"""

_CHART_POINTS = f"""(
    WITH votes AS MATERIALIZED {sql.with_features(sql.TRAIN)}
    SELECT 'rating' AS chart, rating AS x FROM votes
    UNION ALL SELECT 'age', age FROM votes
    UNION ALL SELECT 'release_year', release_year FROM votes
    UNION ALL SELECT 'user_count', log10(count(*)) FROM votes GROUP BY user_id
    UNION ALL SELECT 'movie_count', log10(count(*)) FROM votes GROUP BY movie_id
    UNION ALL SELECT 'age_mean', avg(rating) FROM votes GROUP BY age
    UNION ALL SELECT 'user_mean', avg(rating) FROM votes GROUP BY user_id HAVING count(*) >= 100
    UNION ALL SELECT 'movie_mean', avg(rating) FROM votes GROUP BY movie_id HAVING count(*) >= 100)"""
_CHART_WIDTH = "CASE chart WHEN 'rating' THEN 0.5 WHEN 'age' THEN 5 ELSE (max(x) - min(x)) / 29 END"

EXPLORATION_REPORT = f"SELECT * FROM {sql.bin_points(_CHART_POINTS, _CHART_WIDTH)}"

RATINGS_RANGE_AUDIT = f"""
SELECT * FROM (
    SELECT count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (rating < 0 OR rating > 5) AS off_scale,
           count(*) FILTER (rating * 2 <> floor(rating * 2)) AS off_step,
           count(*) FILTER (rated_at IS NULL) AS null_time,
           count(*) FILTER (rating_year < 1915 OR rating_year > 2009) AS rating_year_range,
           count(*) FILTER (NOT listed) AS unlisted_movie,
           count(*) FILTER (listed AND release_year IS NULL) AS no_release_year,
           count(*) FILTER (release_year < 1915 OR release_year > 2009) AS release_year_range,
           count(*) FILTER (age < 0) AS negative_age
    FROM {sql.with_features("ratings")})
UNPIVOT (n_rows FOR check_name IN (COLUMNS(*)))"""
