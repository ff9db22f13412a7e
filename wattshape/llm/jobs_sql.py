"""DuckDB reference queries for the reports in ``jobs`` that can be expressed in SQL."""

CONTAMINATION = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL SELECT NULL, NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS MATERIALIZED (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM split WHERE NOT is_document AND len(words) > 0
), document_words AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM split WHERE is_document
), document_windows AS (
    SELECT row_no, start, string_agg(word, ' ') OVER ahead AS passage
    FROM document_words, (SELECT DISTINCT size FROM item_windows)
    WINDOW ahead AS (PARTITION BY row_no, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
    QUALIFY start + size - 1 <= n_words
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT row_no, item_id, unnest(range(start, start + size)) AS word_no
          FROM document_windows JOIN item_windows USING (passage))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE is_document"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages), judged AS (
    SELECT *, nullif(max(page_id) FILTER (strlen(payload) >= 1000) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM judged"""
