"""DuckDB SQL equivalents of the queries in :mod:`.movies`."""

from reelrate import sql_fragments as sql

DISTINCT_MOVIE_TITLES = """
SELECT movie_id, title, count(*) AS n_rows, count(*) OVER (PARTITION BY movie_id) AS n_titles
FROM packaged_ratings GROUP BY movie_id, title"""

MOVIE_POPULARITY_RANKING = f"""
SELECT movie_id, title, count(*) AS n_ratings, avg(rating) AS mean_rating, row_number() OVER ranking AS place,
       sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
FROM {sql.TRAIN} LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title
WINDOW ranking AS (ORDER BY count(*) DESC, movie_id)"""

MOST_RATED_MOVIES = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS place,
       movie_id, title, count(*) AS n_rows
FROM ratings LEFT JOIN movies USING (movie_id) GROUP BY movie_id, title QUALIFY place <= 10"""

TOP_MOVIE_EFFECTS = f"""
WITH {sql.fit_effects_ctes(sql.TRAIN, ["movie_id"], "[0]")}
SELECT CAST(row_number() OVER (ORDER BY round(effect, 9) DESC, movie_id) AS INTEGER) AS place,
       movie_id, title, effect, n_ratings
FROM movie_id_effects LEFT JOIN movies USING (movie_id) QUALIFY place <= 10"""

BEST_MOVIES_PER_GENRE = f"""
WITH {sql.fit_effects_ctes(sql.TRAIN, ["movie_id"], "[3]")}
SELECT genre, movie_id, CAST(rank() OVER (PARTITION BY genre ORDER BY round(effect, 9) DESC) AS INTEGER) AS place,
       title, effect, n_ratings
FROM (SELECT *, unnest({sql.GENRE_SET}) AS genre FROM movie_id_effects JOIN movies USING (movie_id))
QUALIFY place <= 10"""
