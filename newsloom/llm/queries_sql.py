"""Reference implementations of the corpus queries in DuckDB SQL. Ids must be unique."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, width, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM items WHERE width > 0),
places AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
          FROM places JOIN windows USING (width, phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)"""

# Covers only the ``license_scan`` columns that don't depend on fuzzy matching.
LICENSE_FAMILIES = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
places AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest([
        CASE WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
             WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
             WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END
        FOR i IN range(1, len(words) + 1)]) AS label
    FROM docs)
SELECT docs.doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places ON docs.doc_id = places.doc_id AND label IS NOT NULL
GROUP BY docs.doc_id"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
       count(*) AS component_size
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

COMMON_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(pieces) AS text, generate_subscripts(pieces, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS pieces FROM documents)),
keyed AS (
    SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
              AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""

# Covers only the ``lattice_scores`` columns based on whole-token counts. Requires a ``crc32`` UDF.
TOKEN_BASELINE = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           unnest(list_append({_SPACED_WORDS}, '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS total, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (total + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, total"""
