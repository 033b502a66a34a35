"""DuckDB reference queries for ``loading``."""

from fareground.plans import common_sql as sql

TYPED_TRIP_LINES = f"SELECT line_id, id, {sql.TRIP_VALUE_COLUMNS} FROM {sql.CSV_TRIPS} WHERE line <> ''"

TYPED_VENDOR_LINES = (
    f"SELECT vendor_line_id AS line_id, id, vendor FROM {sql.CSV_VENDORS}"
)

REJECTED_TRIP_LINES = f"""
SELECT * FROM (
    SELECT line_id, file_name, line,
           CASE WHEN line = '' THEN 'empty'
                WHEN n_fields < 8 THEN 'too_few_fields'
                WHEN id IS NULL THEN 'no_id'
                WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
                WHEN NOT ({sql.IS_COMPLETE}) THEN 'bad_coordinate'
                WHEN NOT {sql.HAS_POSITION} THEN 'zero_coordinate' END AS reason
    FROM {sql.CSV_TRIPS})
WHERE reason IS NOT NULL
"""

QUOTED_COMPLAINT_RECORDS = f"""
WITH counted AS (SELECT *, length(line) - length(replace(line, '"', '')) AS n_quotes FROM complaint_lines),
marked AS (
    SELECT *, (sum(n_quotes) OVER (PARTITION BY file_name ORDER BY line_id) - n_quotes) % 2 = 0 AS is_first
    FROM counted),
placed AS (
    SELECT *, max(line_id) FILTER (is_first) OVER (PARTITION BY file_name ORDER BY line_id) AS first_line_id
    FROM marked),
records AS (
    SELECT first_line_id, file_name, string_agg(line, chr(10) ORDER BY line_id) AS line
    FROM placed GROUP BY first_line_id, file_name)
SELECT first_line_id AS line_id, file_name, nullif(f[1], '') AS date_received, nullif(f[2], '') AS product,
       nullif(f[3], '') AS narrative
FROM (SELECT *, {sql.CSV_FIELDS} AS f FROM records WHERE line <> '')
"""
