"""DuckDB SQL equivalents of the splits in :mod:`.holdouts`. Each stratum is fully sorted by its sampling hash."""

from reelrate import sql_fragments as sql
from reelrate.sql_tickets import with_sampling_hash

_VOTES = sql.with_features(with_sampling_hash(sql.TRAIN, 1, sql.RATING_COLUMNS))
_PACKAGED = f"(SELECT *, {sql.RATING_WEEK} AS rating_week FROM packaged_ratings WHERE rating IS NOT NULL)"
_PACKAGED_VOTES = with_sampling_hash(_PACKAGED, 755, sql.RATING_COLUMNS, ["genres"])

HOLDOUT_RETURN_COLD = f"""
SELECT user_id, movie_id, rating, rated_at, rating_week, genres, drawn,
       if(drawn AND known, 'validation', 'train') AS split_name
FROM {sql.stratified_sample_by_order(_VOTES, "ticket", 10, sql.MOVIE_USER_WEEK_GENRES)}"""

HOLDOUT_DROP_COLD = f"""
SELECT user_id, movie_id, rating, rated_at, rating_week, genres,
       CASE WHEN NOT drawn THEN 'train' WHEN known THEN 'test' ELSE 'dropped' END AS split_name
FROM {sql.stratified_sample_by_order(_PACKAGED_VOTES, "ticket", 5, sql.MOVIE_USER_WEEK_GENRES)}"""

HOLDOUT_THREE_WAY = f"""
SELECT user_id, movie_id, rating, rated_at, rating_week, genres,
       CASE WHEN place <= ceil(stratum_rows / 10) THEN 'test' WHEN drawn THEN 'tuning' ELSE 'train' END AS drawn_for,
       if(known, drawn_for, 'train') AS split_name
FROM {sql.stratified_sample_by_order(_VOTES, "ticket", 5, sql.MOVIE_USER_WEEK_GENRES)}"""
