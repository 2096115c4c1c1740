"""DuckDB SQL equivalents of the queries in :mod:`.genres`."""

from reelrate import sql_fragments as sql

GENRE_COUNTS = f"""
SELECT genre, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users
FROM (SELECT *, unnest(coalesce(string_split({sql.CLEAN_GENRES}, '|'), [NULL])) AS genre
      FROM ratings LEFT JOIN movies USING (movie_id))
GROUP BY genre"""

GENRE_FLAG_TOTALS = """
SELECT count(*) AS n_rows,
       count(*) FILTER (genres LIKE '%Drama%') AS drama, count(*) FILTER (genres LIKE '%Comedy%') AS comedy,
       count(*) FILTER (genres LIKE '%Romance%') AS romance, count(*) FILTER (genres LIKE '%Thriller%') AS thriller
FROM ratings LEFT JOIN movies USING (movie_id)"""

GENRE_RATING_STATS = f"""
SELECT {sql.CLEAN_GENRES} AS genres, count(*) AS n_ratings, avg(rating) AS mean_rating,
       median(rating) AS median_rating
FROM {sql.TRAIN} LEFT JOIN movies USING (movie_id) GROUP BY 1"""

TOP_GENRES_BY_MEAN = f"""
SELECT CAST(row_number() OVER (ORDER BY round(mean_rating, 9) DESC, genres NULLS LAST) AS INTEGER) AS place,
       genres, mean_rating, median_rating, n_ratings
FROM ({GENRE_RATING_STATS}) QUALIFY place <= 10"""

GENRE_TRENDS_BY_YEAR = f"""
SELECT rating_year, genre, count(*) AS n_ratings, avg(rating) AS mean_rating,
       avg(CAST(rating = floor(rating) AS INTEGER)) AS whole_star_share, count(*) / max(in_year) AS year_share
FROM (SELECT *, unnest({sql.GENRE_SET}) AS genre
      FROM (SELECT *, count(*) OVER (PARTITION BY rating_year) AS in_year
            FROM {sql.with_features(sql.TRAIN)} WHERE rated_at IS NOT NULL))
GROUP BY rating_year, genre"""
