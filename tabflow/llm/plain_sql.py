"""Reference implementations of three queries in plain DuckDB SQL, used by the tests.

The statements are written to be easy to verify on small data, and share no logic with the Spark
implementations.
"""

EXACT_DUPLICATES = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS content
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), windows AS (
    SELECT doc_id, place,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           ) AS passage
    FROM words
    QUALIFY place + 50 <= n_words
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), removed AS (
    SELECT doc_id, unnest(range(place, place + 50)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), items AS (
    SELECT item_id::VARCHAR AS item, words, least(len(words), 10) AS width
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item, unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items
), doc_windows AS (
    SELECT doc_id, width,
           unnest(range(len(words) - width + 1)) AS place,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM (
        SELECT doc_id, words, unnest((SELECT list(DISTINCT width) FROM items)) AS width
        FROM texts WHERE doc_id IS NOT NULL
    )
), hit_words AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS place
    FROM doc_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""
