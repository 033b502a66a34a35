"""DuckDB SQL equivalents of the ``trends`` plans."""

from fareground.plans import common_sql as sql

COMPLAINTS_PER_PRODUCT_AND_MONTH = rf"""
WITH months AS (
    SELECT nullif({sql.lower("product")}, '') AS label,
           CASE WHEN regexp_full_match(date_received, '\d\d\d\d-\d\d-\d\d') AND date_received NOT LIKE '0000%'
                THEN CAST(date_trunc('month', TRY_CAST(date_received AS DATE)) AS DATE) END AS month_start,
           count(*) AS n_complaints
    FROM complaints GROUP BY ALL)
SELECT *, n_complaints / sum(n_complaints) OVER (PARTITION BY month_start) AS month_share,
       CASE WHEN month_start IS NOT NULL THEN (
           SELECT CAST(coalesce(sum(n_complaints), 0) AS BIGINT) FROM months
           WHERE label IS NOT DISTINCT FROM own.label
             AND date_diff('month', month_start, own.month_start) = 12) END AS n_year_before,
       CASE WHEN month_start IS NOT NULL THEN (
           SELECT CAST(sum(n_complaints) AS BIGINT) FROM months
           WHERE label IS NOT DISTINCT FROM own.label
             AND date_diff('month', month_start, own.month_start) BETWEEN 0 AND 11) END AS n_last_12_months
FROM months AS own
"""
