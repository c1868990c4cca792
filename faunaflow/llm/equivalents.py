"""Brute-force reference implementations of some corpus jobs in DuckDB SQL, for small tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

_CONNECTED_COMPONENTS_SQL = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
words AS (SELECT doc_id AS id, {_WHITESPACE_TOKENS_SQL} AS w FROM documents),
placed AS (SELECT id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words),
shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER following) AS shingle
    FROM placed
    WINDOW following AS (PARTITION BY id ORDER BY i)
    QUALIFY n = 1 OR lead(word) OVER following IS NOT NULL
),
nodes AS (SELECT id, count(shingle) AS n FROM words LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT x.id AS a, y.id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)
),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

BENCHMARK_HITS_SQL = f"""
WITH
texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS_SQL} AS w, least(len(w), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)])
               AS run
    FROM items WHERE width > 0
),
placed AS (
    SELECT doc_id, i,
           list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
               AS next_ten
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts)
),
runs AS (
    SELECT doc_id, i, array_to_string(next_ten[:width], ' ') AS run
    FROM placed JOIN (SELECT DISTINCT width FROM windows) ON width <= len(next_ten)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + width)) AS word
    FROM runs JOIN windows USING (run)
)
SELECT doc_id,
       n_words,
       count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

EMBEDDING_GROUPS_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON len(x.v) = len(y.v)
    WHERE x.id <> y.id AND list_cosine_similarity(x.v, y.v) >= 0.95
),
{_CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id, count(b) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON a = id
GROUP BY id, component_id
"""

ARCHIVED_PAGES_SQL = """
WITH
payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
archived AS (
    SELECT *,
        if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS holder
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       if(holder = page_id, 'response', 'revisit') AS record_type,
       nullif(holder, page_id) AS refers_to,
       true AS intact
FROM archived
"""
