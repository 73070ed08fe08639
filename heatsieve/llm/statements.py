"""Brute-force DuckDB SQL reference implementations of selected queries over `documents`."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH plain AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM plain
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0
    ]) AS shingles, len(shingles) AS n_shingles
    FROM split
), members AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

PASSAGE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
           run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
