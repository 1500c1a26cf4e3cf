"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, used to verify them in tests."""

_IS_FINITE = "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Requires a links(id, other) edge list that contains both directions of each edge.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, id FROM links UNION SELECT r.id, l.other FROM reached r JOIN links l ON l.id = r.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id),
degrees AS (SELECT id, count(*) AS n_links FROM links GROUP BY id)
"""

NEAREST_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings WHERE {_IS_FINITE}
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all({_LOWER_ASCII.format("text")}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
placed AS (SELECT id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n FROM words),
shingles AS (
    SELECT DISTINCT id,
        string_agg(word, ' ') OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT id, count(*) AS n FROM shingles GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS n FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY ALL
),
links AS (
    SELECT s.id, s.other FROM shared s JOIN sizes a ON a.id = s.id JOIN sizes b ON b.id = s.other
    WHERE 100 * s.n >= 80 * (a.n + b.n - s.n)
),
{_COMPONENTS_CTE}
SELECT id AS doc_id, coalesce(n, 0) AS n_shingles, coalesce(component_id, id) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM words LEFT JOIN sizes USING (id) LEFT JOIN components USING (id) LEFT JOIN degrees USING (id)
"""

SIMILAR_EMBEDDINGS = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_IS_FINITE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.id, b.id AS other FROM vectors a JOIN vectors b ON a.label = b.label AND a.id <> b.id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.98
),
{_COMPONENTS_CTE}
SELECT id AS vec_id, coalesce(n_links, 0) AS n_links, coalesce(c.component_id, id) AS component_id,
    coalesce(c.component_id, id) = id AS kept
FROM (SELECT vec_id AS id FROM embeddings) LEFT JOIN components c USING (id) LEFT JOIN degrees USING (id)
"""

LINE_DEDUP_REPORT = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, {_LOWER_ASCII.format("trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13))")} AS key FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

TRAINING_TRIPLETS = f"""
WITH vectors AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings WHERE label IS NOT NULL AND {_IS_FINITE}
),
scored AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS alike, list_dot_product(a.v, c.v)::BIGINT AS score
    FROM vectors a JOIN vectors c ON a.vec_id <> c.vec_id WHERE a.vec_id % 100 = 0
),
positives AS (
    FROM scored WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n ON n.anchor_id = p.anchor_id AND NOT n.alike
WHERE 100 * n.score BETWEEN 80 * p.score AND 100 * p.score QUALIFY rank <= 5
"""

PERIODIC_RUN_REPORT = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM documents),
words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) - 1 AS place, len(w) AS n FROM split),
echoes AS (
    SELECT a.doc_id, a.place, b.place - a.place AS period,
        a.place - row_number() OVER (PARTITION BY a.doc_id, b.place - a.place ORDER BY a.place) AS stretch
    FROM words a JOIN words b ON a.doc_id = b.doc_id AND a.word = b.word
    WHERE b.place > a.place AND 4 * (b.place - a.place) <= a.n
),
stretches AS (
    SELECT doc_id, min(place) AS start, count(*) + period AS length, period FROM echoes GROUP BY doc_id, period, stretch
),
runs AS (
    SELECT doc_id, start, length, min(period) AS period FROM stretches
    WHERE length >= greatest(6, 4 * period) GROUP BY ALL
),
listed AS (
    SELECT doc_id, count(*) AS n_runs,
        string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period) AS lines
    FROM runs GROUP BY doc_id
),
longest AS (FROM runs QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY length DESC, start, period) = 1),
dropped AS (SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs),
kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS collapsed
    FROM words ANTI JOIN dropped USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_runs, 0) AS n_runs, start, length, period, 1000 * length // period AS exponent_milli,
    sha256(coalesce(lines, '')) AS runs_sha256, sha256(coalesce(collapsed, '')) AS collapsed_sha256
FROM split LEFT JOIN listed USING (doc_id) LEFT JOIN longest USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

SUBSTRING_DEDUP_REPORT = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content, octet_length(content) AS n_bytes FROM documents),
places AS (SELECT *, unnest(range(1, n_bytes + 1)) AS place FROM texts),
windows AS (SELECT doc_id, place, hex(content[place:place]) AS byte, content[place:place + 99] AS ahead FROM places),
repeats AS (
    SELECT doc_id, place, byte,
        octet_length(ahead) = 100 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
),
judged AS (
    SELECT *, bool_or(repeated) OVER (in_order ROWS 99 PRECEDING) AS removed,
        bool_or(repeated) OVER (in_order ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM repeats WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes, count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts) LEFT JOIN judged USING (doc_id) GROUP BY doc_id, n_bytes
"""
