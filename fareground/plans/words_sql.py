"""DuckDB reference queries for ``words``."""

from fareground.plans import common_sql as sql

COMPLAINT_TOKENS = f"""{sql.WITH_CORPUS},
joined AS (
    SELECT doc_id, string_agg(term, ' ' ORDER BY word_no) AS text, count(*) AS n FROM tokens GROUP BY doc_id)
SELECT doc_id, label, regexp_replace({sql.lower("narrative")}, '[^a-z ]+', ' ', 'g') AS letters_text,
       coalesce(text, '') AS tokens, CAST(coalesce(n, 0) AS INT) AS n_tokens
FROM documents LEFT JOIN joined USING (doc_id)
"""

WORD_COUNT = f"""{sql.WITH_CORPUS}
SELECT term, count(*) AS term_count, count(DISTINCT doc_id) AS n_documents FROM tokens GROUP BY term
"""

VOCABULARY = f"{sql.WITH_CORPUS} SELECT term_index, term, term_count FROM vocabulary"

ENCODED_COMPLAINTS = f"""{sql.WITH_CORPUS}
SELECT doc_id, coalesce(string_agg(CAST(term_index AS VARCHAR), ' ' ORDER BY word_no), '') AS term_indexes,
       CAST(count(term_index) AS INT) AS n_known, CAST(count(word_no) - count(term_index) AS INT) AS n_unknown
FROM documents LEFT JOIN tokens USING (doc_id) LEFT JOIN vocabulary USING (term) GROUP BY doc_id
"""

DOCUMENT_KEYWORDS = f"""{sql.WITH_CORPUS},
scored AS (
    SELECT doc_id, term,
           count(*) / sum(count(*)) OVER (PARTITION BY doc_id)
           * ln((SELECT count(*) FROM documents) / count(*) OVER (PARTITION BY term)) AS tfidf
    FROM tokens GROUP BY doc_id, term)
SELECT doc_id,
       CAST(row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 9) DESC, term) AS INT) AS place,
       term, tfidf
FROM scored QUALIFY place <= 5
"""

VOCABULARY_COVERAGE = f"""{sql.WITH_CORPUS},
indexed AS (SELECT doc_id, term_index FROM tokens JOIN ranked USING (term))
SELECT size AS vocabulary_size,
       (SELECT CAST(count(*) AS INT) FROM ranked WHERE term_index < size) AS n_terms,
       (SELECT count(*) FROM indexed) AS n_tokens,
       (SELECT count(*) FROM indexed WHERE term_index < size) AS n_tokens_covered,
       (SELECT count(*) FROM documents) AS n_documents,
       (SELECT count(DISTINCT doc_id) FROM indexed WHERE term_index < size) AS n_documents_covered,
       (SELECT count(DISTINCT (doc_id, term_index)) FROM indexed WHERE term_index < size) AS n_entries
FROM (VALUES (32), (128), (512), (2048), (8192)) sizes(size)
"""

TERM_LABEL_CHI_SQUARE = f"""{sql.WITH_CORPUS},
sizes AS (SELECT label, count(*) AS size FROM documents WHERE label <> '' GROUP BY label),
held AS (SELECT term, label, count(DISTINCT doc_id) AS n FROM tokens GROUP BY term, label),
cells AS (
    SELECT term, doc_freq, unnest((SELECT list(label) FROM sizes)) AS label,
           doc_freq / (SELECT sum(size) FROM sizes) AS share
    FROM ranked WHERE doc_freq >= 5 AND doc_freq < (SELECT sum(size) FROM sizes))
SELECT term, doc_freq,
       sum(pow(coalesce(n, 0) - size * share, 2) / (size * share)
           + pow(size - coalesce(n, 0) - size * (1 - share), 2) / (size * (1 - share))) AS chi_square
FROM cells JOIN sizes USING (label) LEFT JOIN held USING (term, label) GROUP BY term, doc_freq
"""
