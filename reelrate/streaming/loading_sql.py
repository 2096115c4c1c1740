"""DuckDB reference SQL for the final result of :mod:`.loading`, as a batch query over all lines."""

from reelrate import sql_fragments as sql

STREAM_LOAD_RATING_LINES = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS n_accepted, count(*) FILTER (status <> 'ok') AS n_rejected,
       count(*) FILTER (status = 'ok' AND title IS NULL) AS n_unlisted,
       avg(rating) FILTER (status = 'ok') AS mean_rating
FROM {sql.PARSED_RATING_LINES} LEFT JOIN {sql.EXPORT_CATALOGUE} USING (movie_id) GROUP BY file_name"""
