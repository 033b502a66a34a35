"""DuckDB equivalents of the ``jobs`` that can be expressed in SQL. The queries read a ``documents`` view."""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER by_rank AS keep_id, count(*) OVER (PARTITION BY squeezed) AS group_size,
       row_number() OVER by_rank = 1 AS kept, sha256(squeezed) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed FROM documents)
WINDOW by_rank AS (PARTITION BY squeezed ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

SUBSTRING_DEDUP_WORDS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
kept AS (
    SELECT * FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS recurs FROM windows)
    QUALIFY NOT bool_or(recurs) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING))
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (row_no)
GROUP BY row_no, doc_id, n_words
"""
