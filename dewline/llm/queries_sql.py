"""Independent DuckDB SQL reference implementations of some corpus queries, not designed to scale."""

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
passages AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM items WHERE len(words) > 0
),
windows AS (
    SELECT doc_id, unnest(starts) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN starts]) AS passage
    FROM (SELECT *, generate_series(1, len(words) - size + 1) AS starts
          FROM texts, (SELECT DISTINCT size FROM passages))
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS item_ids
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
          FROM windows JOIN passages USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 1], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 1, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

COLLAPSED_CHATS = """
WITH turns AS (
    SELECT *, sha256(length(role) || ':' || role || ':' || text) AS digest
    FROM (SELECT DISTINCT conv_id, coalesce(turn, -1) AS turn,
                 coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
          FROM conversations)
),
different AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies, said
    FROM (SELECT conv_id, list([role, text] ORDER BY turn, digest) AS said FROM turns GROUP BY 1)
    GROUP BY said
),
maximal AS (
    SELECT * FROM different shorter
    WHERE NOT EXISTS (
        SELECT 1 FROM different longer
        WHERE len(longer.said) > len(shorter.said)
          AND longer.said[1:len(shorter.said)] = shorter.said
    )
)
SELECT conv_id, turn // 1024 AS part, count(*) AS n_turns, n_copies,
       string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10), ''
                  ORDER BY turn, digest) AS rendered
FROM turns JOIN maximal USING (conv_id) GROUP BY ALL
"""
