"""DuckDB SQL reference implementations of selected corpus jobs, written for clarity and testing, not for scale."""

REPEATED_PASSAGE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

BOILERPLATE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
), placed AS (
    SELECT doc_id, source, host_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM placed
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS pages FROM trimmed
), judged AS (
    SELECT doc_id, line, place,
           source IS NOT NULL AND bare <> '' AND pages >= 3 AND pages / host_pages > 0.05::DOUBLE AS is_dropped
    FROM counted
)
SELECT doc_id, source, count(line) AS n_lines, count(line) FILTER (is_dropped) AS n_dropped,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
"""
