"""DuckDB SQL equivalents of the jobs in :mod:`.export`."""

from reelrate import sql_fragments as sql

EXPORT_VOTES = sql.with_features(sql.EXPORT_RATINGS, sql.EXPORT_CATALOGUE)

LOAD_RATINGS_EXPORT = (
    f"SELECT user_id, movie_id, rating, rated_at, title, genres FROM {EXPORT_VOTES}"
)

PREPARE_TRAIN_VALIDATION = f"""
SELECT if(drawn AND known, 'validation', 'train') AS split_name, user_id, movie_id, rating, release_year,
       {sql.CLEAN_GENRES} AS genres, rating_year, age
FROM {sql.held_out(EXPORT_VOTES, 1, 10, sql.MOVIE_USER)}"""

_TABLES = {
    "ratings": "(SELECT * FROM split WHERE NOT (drawn AND known))",
    "movies": sql.EXPORT_CATALOGUE,
    "probe_ratings": "(SELECT row_number() OVER () AS probe_id, * FROM split WHERE drawn AND known)",
    "packaged_ratings": "split",
}

EXPORT_TO_TABLES = f"""
WITH split AS MATERIALIZED {sql.held_out(EXPORT_VOTES, 1, 10, sql.MOVIE_USER)} {sql.profile_tables(_TABLES)}"""
