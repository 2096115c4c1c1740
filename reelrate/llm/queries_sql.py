"""Brute-force DuckDB SQL reference implementations of the corpus queries that have an exact expected result."""

_VALID_VECTORS = """
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE usable AS ({_VALID_VECTORS} AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT x.vec_id, y.vec_id AS other_id
    FROM usable x JOIN usable y ON x.label = y.label AND x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) END >= 0.93
),
reached AS (
    SELECT vec_id, vec_id AS root FROM embeddings
    UNION
    SELECT other_id, root FROM reached JOIN links USING (vec_id) WHERE root < other_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(root) AS component_id, vec_id = min(root) AS kept
FROM reached
GROUP BY vec_id
"""

NEAREST_SIGN_CODES = f"""
WITH codes AS (
    SELECT vec_id, list_filter(range(1, len(vector) + 1), lambda place: vector[place] > 0) AS ones
    FROM ({_VALID_VECTORS})
),
distances AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        (len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)))::INT AS distance
    FROM codes q JOIN codes c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank, vec_id, distance
FROM distances
QUALIFY rank <= 10
"""

REPEAT_REMOVAL = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
bytes AS (
    SELECT doc_id, place, data[place : place] AS byte, data[place : place + 199] AS passage
    FROM (SELECT *, unnest(range(1, octet_length(data) + 1)) AS place FROM texts)
),
starts AS (
    SELECT doc_id, place, byte, octet_length(passage) = 200 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM bytes
),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS cut FROM starts
),
runs AS (SELECT *, cut AND NOT lag(cut, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (cut) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT cut), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

TEXT_NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM words
    QUALIFY place >= least(n, 5) - 1
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
postings AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT x.doc_id, y.doc_id AS other_id
    FROM postings x JOIN postings y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 80 * (x.n_shingles + y.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS root FROM documents
    UNION
    SELECT other_id, root FROM reached JOIN links USING (doc_id) WHERE root < other_id
)
SELECT doc_id, n_shingles, min(root) AS component_id, doc_id = min(root) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def _build_assignment_cte(step: int) -> str:
    return f"""assigned_{step} AS MATERIALIZED (
    SELECT vec_id, part, min((distance, entry))[2] AS entry, min(distance) AS distance
    FROM (
        SELECT vec_id, part, entry, sum((value - centre) * (value - centre)) AS distance
        FROM components JOIN book_{step} USING (part, place) GROUP BY ALL)
    GROUP BY ALL)"""


def _build_lloyd_step_cte(step: int) -> str:
    return f"""{_build_assignment_cte(step)},
book_{step + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce((total - (total % n + n) % n) // n, centre)::BIGINT AS centre
    FROM book_{step} LEFT JOIN (
        SELECT part, entry, place, sum(value) AS total, count(*) AS n
        FROM components JOIN assigned_{step} USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place))"""


VECTOR_COMPRESSION = f"""
WITH usable AS ({_VALID_VECTORS}),
components AS MATERIALIZED (
    SELECT vec_id, place // (size // 4) AS part, place, floor(1024 * x)::BIGINT AS value
    FROM (SELECT vec_id, len(vector) AS size, unnest(range(len(vector))) AS place, unnest(vector) AS x FROM usable)
),
book_0 AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, value AS centre FROM components
    QUALIFY entry < 256
),
{", ".join(map(_build_lloyd_step_cte, range(4)))},
{_build_assignment_cte(4)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM book_4) AS codebooks_sha256
FROM assigned_4 JOIN usable USING (vec_id)
GROUP BY vec_id, label
"""

_NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
windows AS (
    SELECT item_id, size, words[place : place + size - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items)
),
texts AS MATERIALIZED (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
following AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
),
passages AS (
    SELECT doc_id, place, ahead[: size] AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM following)
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word FROM passages JOIN windows USING (passage)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""
