"""DuckDB SQL equivalent of the job in :mod:`.importing`."""

IMPORT_STORED_RATINGS = """
WITH catalogue AS (
    SELECT movie_id, title, genres FROM packaged_ratings
    QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY rated_at DESC NULLS LAST, title NULLS LAST, genres NULLS LAST) = 1)
SELECT user_id, movie_id, rating, rated_at, catalogue.title, catalogue.genres
FROM packaged_ratings JOIN catalogue USING (movie_id)"""
