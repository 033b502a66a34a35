"""DuckDB reference queries for the ``complaint_lines`` jobs."""

from fareground.plans import common_sql as sql

NUMBERED_RECORDS = f"""
SELECT line_id,
       CASE WHEN product <> '' THEN count(*) FILTER (product <> '') OVER (ORDER BY line_id) - 1 END AS doc_no,
       date_received, {sql.lower("product")} AS label, {sql.lower("narrative")} AS narrative
FROM {sql.COMPLAINT_LINES} WHERE {sql.IS_VALID}
"""

LINE_FUNNEL = f"""{sql.with_corpus(sql.COMPLAINT_LINES)}
SELECT file_name,
       CASE WHEN n_fields < 3 THEN 'too_few_fields'
            WHEN NOT starts_with(date_received, '201') THEN 'wrong_date'
            WHEN narrative = '' THEN 'empty_text'
            WHEN product = '' THEN 'no_label'
            WHEN examples.label IS NULL THEN 'no_term'
            ELSE 'usable' END AS outcome,
       count(*) AS n_lines, count(*) FILTER (n_fields > 3) AS n_cut
FROM {sql.COMPLAINT_LINES} LEFT JOIN examples USING (doc_id) GROUP BY 1, 2
"""
