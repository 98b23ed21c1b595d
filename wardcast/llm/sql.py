"""DuckDB reference queries for selected jobs. Tests compare each job's output with its query."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

_LOWER_CASED = """
translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        concat_ws(' ', words[n], words[n + 1], words[n + 2], words[n + 3])
        FOR n IN generate_series(1, greatest(len(words) - 3, sign(len(words))))]) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
        unnest([words[n:n + 12] FOR n IN generate_series(1, greatest(len(words) - 12, 1))]) AS run
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words))) AS start,
        unnest([words[n:n + size - 1] FOR n IN generate_series(1, len(words))]) AS run
    FROM docs, (SELECT DISTINCT len(run) AS size FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(run))) AS place
    FROM runs JOIN windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
