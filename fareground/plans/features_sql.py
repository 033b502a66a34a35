"""DuckDB reference queries for ``features``."""

from fareground.plans import common_sql as sql

TERM_FREQUENCY = (
    f"{sql.WITH_CORPUS} SELECT doc_id, term_index, term_count, tf FROM weights"
)

INVERSE_DOCUMENT_FREQUENCY = f"""{sql.WITH_CORPUS}
SELECT term_index, term, doc_freq, n_documents, idf FROM vocabulary WHERE doc_freq > 0
"""

TFIDF_WEIGHTS = f"{sql.WITH_CORPUS} SELECT doc_id, term_index, tfidf FROM weights"

VECTOR_SUMMARIES = f"""{sql.WITH_CORPUS}
SELECT doc_id, label, (SELECT CAST(count(*) AS INT) FROM vocabulary) AS vector_size,
       string_agg(CAST(term_index AS VARCHAR), ' ' ORDER BY term_index) AS term_indexes,
       sum(tfidf) AS weight_sum, max(tfidf) AS top_weight, sqrt(sum(tfidf * tfidf)) AS weight_norm
FROM weights GROUP BY doc_id, label
"""

TFIDF_OF_NEW_LINES = f"""{sql.WITH_CORPUS},
new_words AS (SELECT line_id, unnest({sql.WORDS}) AS term FROM {sql.COMPLAINT_LINES} WHERE {sql.IS_VALID})
SELECT line_id, term_index, count(*) / sum(count(*)) OVER (PARTITION BY line_id) * coalesce(idf, 0) AS tfidf
FROM new_words JOIN vocabulary USING (term) GROUP BY line_id, term_index, idf
"""

LABEL_INDEX = f"""{sql.WITH_CORPUS}
SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS label_index,
       count(*) AS n_examples
FROM examples GROUP BY label
"""

TRAINING_SPLIT = f"{sql.WITH_CORPUS} SELECT doc_id, label, is_train FROM examples"

UNSEEN_EXAMPLES = f"""{sql.WITH_CORPUS},
vectors AS (
    SELECT doc_id, list((term_index, tf) ORDER BY term_index) AS shares FROM weights GROUP BY doc_id)
SELECT min(doc_id) AS doc_id, label, count(*) AS n_copies, CAST(len(shares) AS INT) AS n_terms
FROM examples JOIN vectors USING (doc_id) GROUP BY label, shares HAVING NOT bool_or(is_train)
"""

LABEL_TOP_TERMS = f"""{sql.WITH_CORPUS},
sizes AS (SELECT label, count(*) AS size FROM examples GROUP BY label),
means AS (
    SELECT label, term, sum(tfidf) / size AS mean_weight
    FROM weights JOIN sizes USING (label) GROUP BY label, term, size)
SELECT label,
       CAST(row_number() OVER (PARTITION BY label ORDER BY round(mean_weight, 9) DESC, term) AS INT) AS place,
       term, mean_weight
FROM means QUALIFY place <= 10
"""
