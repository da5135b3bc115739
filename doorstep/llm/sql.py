"""Brute-force SQL reference implementations of selected corpus queries."""

from doorstep.llm.licenses import PHRASES, TEMPLATES, WORD

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

LICENSE_SCAN = rf"""
WITH phrases(phrase, label) AS (VALUES {", ".join(map(str, PHRASES.items()))}),
templates AS (
    SELECT label, list_distinct(regexp_extract_all({_LOWER_CASE}, '{WORD}')) AS wanted
    FROM (VALUES {", ".join(map(str, TEMPLATES))}) AS given(label, text)
), texts AS (
    SELECT doc_id, {_LOWER_CASE} AS lowered, regexp_extract_all(lowered, '{WORD}') AS words FROM documents
), places AS (
    SELECT doc_id, label, unnest([
        i FOR i IN range(len(words)) IF words[i + 1 : i + len(split(phrase, ' '))] = split(phrase, ' ')
    ]) AS word
    FROM texts JOIN phrases ON list_has_all(words, split(phrase, ' '))
), blocks AS (
    SELECT doc_id,
        regexp_extract_all(unnest(regexp_split_to_array(lowered, '[.!?]\r?\n|\n[ \t\r]*\n')), '{WORD}') AS words
    FROM texts
), findings AS (
    SELECT doc_id, label, word, 1::DOUBLE AS score FROM places
    UNION ALL
    SELECT doc_id, label, NULL, len(list_intersect(words, wanted)) / len(wanted)
    FROM blocks JOIN templates ON 100 * len(list_intersect(words, wanted)) >= 90 * len(wanted)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label) FILTER (word IS NOT NULL), '') AS base_labels,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS labels, coalesce(max(score), 0) AS score
FROM texts LEFT JOIN findings USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS total FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(total - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
