"""DuckDB SQL equivalents of the queries in :mod:`.splits`."""

from reelrate import sql_fragments as sql
from reelrate.sql_tickets import with_sampling_hash

STRATIFIED_SPLIT = f"""
SELECT user_id, movie_id, rating, rated_at, CAST(stratum AS INTEGER) AS stratum, drawn AS held_out
FROM {sql.stratified_sample_by_order(with_sampling_hash(sql.TRAIN, 1, sql.RATING_COLUMNS), "ticket", 10)}"""

STRATIFIED_FOLDS = f"""
SELECT user_id, movie_id, rating, rated_at, CAST(stratum AS INTEGER) AS stratum,
       CAST((place - 1) * 5 // stratum_rows AS INTEGER) AS fold
FROM {sql.stratified_sample_by_order(with_sampling_hash(sql.TRAIN, 1, sql.RATING_COLUMNS), "ticket", 5)}"""

KEEP_KNOWN_KEYS = f"""
WITH train AS MATERIALIZED (SELECT * FROM {sql.with_features(sql.TRAIN)})
SELECT probe_id, user_id, movie_id, rating, rating_week, genres FROM {sql.with_features("probe_ratings")} p
WHERE movie_id IN (SELECT movie_id FROM train) AND user_id IN (SELECT user_id FROM train)
  AND EXISTS (SELECT 1 FROM train t WHERE t.rating_week IS NOT DISTINCT FROM p.rating_week)
  AND EXISTS (SELECT 1 FROM train t WHERE t.genres IS NOT DISTINCT FROM p.genres)"""

REMOVED_ROWS = f"SELECT * FROM probe_ratings WHERE probe_id NOT IN (SELECT probe_id FROM ({KEEP_KNOWN_KEYS}))"

COLD_START_ROWS = f"""
SELECT * FROM (
    SELECT *, user_id NOT IN (SELECT user_id FROM {sql.TRAIN}) AS new_user,
           movie_id NOT IN (SELECT movie_id FROM {sql.TRAIN}) AS new_movie
    FROM probe_ratings)
WHERE new_user OR new_movie"""

NEAREST_AGE_MATCH = f"""
SELECT probe_id, age, {sql.nearest_age(sql.with_features(sql.TRAIN))} AS matched_age
FROM {sql.with_features("probe_ratings")} r"""
