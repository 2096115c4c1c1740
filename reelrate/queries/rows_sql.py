"""DuckDB SQL equivalents of the queries in :mod:`.rows`."""

from reelrate import sql_fragments as sql

READ_RATING_LINES = f"SELECT * EXCLUDE (file_name) FROM {sql.PARSED_RATING_LINES}"

READ_MOVIE_LINES = f"SELECT * FROM {sql.PARSED_MOVIE_LINES}"

LOAD_PACKAGED_RATINGS = f"""
SELECT *, {sql.RATING_TIME} AS rated_time, {sql.RATING_YEAR} AS rating_year, {sql.RATING_WEEK} AS rating_week
FROM packaged_ratings"""

ENRICH_RATINGS = (
    "SELECT r.*, title, genres FROM ratings r LEFT JOIN movies USING (movie_id)"
)

TITLE_RELEASE_YEAR = f"""
SELECT movie_id, regexp_replace({sql.TRIMMED_TITLE}, ' [(][0-9 -]*[)]$', '') AS movie_name,
       {sql.RELEASE_YEAR} AS release_year
FROM movies"""

PREPARE_FEATURES = f"""
SELECT user_id, movie_id, rating, release_year, {sql.CLEAN_GENRES} AS genres, rating_year, age
FROM {sql.with_features("ratings")}"""

EXPLODE_GENRES = """
SELECT user_id, movie_id, rating, rated_at, unnest(coalesce(string_split(genres, '|'), [NULL])) AS genre
FROM packaged_ratings"""

GENRE_FLAGS = """
SELECT user_id, movie_id, rating, rated_at,
       if(genres LIKE '%Drama%', 1, 0) AS drama, if(genres LIKE '%Comedy%', 1, 0) AS comedy,
       if(genres LIKE '%Romance%', 1, 0) AS romance, if(genres LIKE '%Thriller%', 1, 0) AS thriller,
       CAST(rating = floor(rating) AS INTEGER) AS whole_star
FROM packaged_ratings"""

MOVIE_LOOKUP = """
SELECT movie_id, title, user_id, rating, rated_at FROM ratings LEFT JOIN movies USING (movie_id)
WHERE movie_id = 296"""

RATINGS_PREVIEW = """
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id, rated_at NULLS LAST, rating NULLS LAST) AS INTEGER)
           AS row_no,
       user_id, movie_id, rating, rated_at, title, genres
FROM ratings LEFT JOIN movies USING (movie_id) QUALIFY row_no <= 6"""
