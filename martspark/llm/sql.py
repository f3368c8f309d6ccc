"""DuckDB reference queries for testing decontamination and substring deduplication."""

DECONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, size, array_to_string(words[start : start + size - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 13) AS size,
                 unnest(range(1, greatest(len(words) - 11, 2))) AS start
          FROM texts WHERE is_item AND len(words) > 0)
), passages AS (
    SELECT id, start, array_to_string(words[start : start + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start
          FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
          WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT place) AS places, list_distinct(list(item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS place
          FROM passages JOIN windows USING (passage))
    GROUP BY id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(places, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

SUBSTRING_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(split) AS word, unnest(range(len(split))) AS place, len(split) AS size
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM words
), judged AS (
    SELECT *, place + 50 <= size AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
