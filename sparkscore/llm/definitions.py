"""Single-node reference SQL (DuckDB dialect) for two of the queries, used by the tests to verify their results."""

WORDS_WITHOUT_REPEATS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words,
        unnest([md5(array_to_string(words[i:i + 34], ' ')) FOR i IN range(1, len(words) + 1)]) AS passage
    FROM split
), starts AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS starts_repeat FROM numbered
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_HITS = r"""
WITH split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), items AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM split WHERE doc_id IS NULL AND len(words) > 0
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM stretches JOIN items USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
