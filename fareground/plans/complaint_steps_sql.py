"""DuckDB reference queries for ``complaint_steps``."""

from fareground.plans import common_sql as sql
from fareground.plans.words_sql import COMPLAINT_TOKENS

VALID_COMPLAINTS = f"SELECT doc_id, date_received, product, narrative FROM complaints WHERE {sql.IS_VALID}"

LABELLED_COMPLAINTS = (
    f"{sql.WITH_CORPUS} SELECT doc_id, label FROM documents WHERE label <> ''"
)

NUMBERED_COMPLAINTS = f"""
SELECT doc_id, label, row_number() OVER (ORDER BY doc_id) - 1 AS doc_no FROM ({LABELLED_COMPLAINTS})
"""

CORPUS_SIZE = f"SELECT count(*) AS n_documents FROM ({VALID_COMPLAINTS})"

DISTINCT_LABELS = f"SELECT DISTINCT label FROM ({LABELLED_COMPLAINTS})"

LOWERCASED_COMPLAINTS = f"""{sql.WITH_CORPUS}
SELECT doc_id, label, {sql.lower("narrative")} AS narrative FROM documents
"""

COMPLAINT_LETTERS = f"SELECT doc_id, letters_text FROM ({COMPLAINT_TOKENS})"

COMPLAINT_WORDS = f"""
SELECT doc_id, coalesce(array_to_string({sql.WORDS}, ' '), '') AS words FROM ({VALID_COMPLAINTS})
"""

STOP_WORD_REMOVAL_COUNTS = f"""
SELECT doc_id, tokens, CAST(len({sql.WORDS}) - n_tokens AS INT) AS n_removed
FROM ({COMPLAINT_TOKENS}) JOIN complaints USING (doc_id)
"""

COMPLAINT_TERM_COUNTS = f"""{sql.WITH_CORPUS}
SELECT doc_id, term, count(*) AS term_count FROM tokens GROUP BY doc_id, term
"""

LABELLED_DOCUMENT_FREQUENCY = (
    f"{sql.WITH_CORPUS} SELECT term, doc_freq FROM ranked WHERE doc_freq > 0"
)

COMPLAINT_TERM_LISTS = f"""{sql.WITH_CORPUS}
SELECT doc_id, label, string_agg(term_index || ':' || term_count, ' ' ORDER BY term_index) AS terms
FROM weights GROUP BY doc_id, label
"""

UNSEEN_NARRATIVES = f"""{sql.WITH_CORPUS}
SELECT label, narrative FROM documents WHERE label <> ''
EXCEPT
SELECT label, narrative FROM documents WHERE {sql.uniform_draw("doc_id")} < 0.75
"""
