"""DuckDB reference queries for the final output of the streaming jobs in ``complaints``."""

from fareground.plans import common_sql as sql

VOCABULARY_WITH_IDF = f"{sql.WITH_CORPUS} SELECT term_index, term, term_count, doc_freq, idf FROM vocabulary"
