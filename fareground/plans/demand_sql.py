"""DuckDB reference queries for ``demand``."""

from fareground.plans import common_sql as sql


def _cell(lon: str, lat: str) -> str:
    return f"CAST(floor({lon} * 100) AS INT) AS cell_x, CAST(floor({lat} * 100) AS INT) AS cell_y"


NEXT_PICKUP_WAIT_TIMES = f"""
WITH kept AS (SELECT * FROM trips WHERE {sql.HAS_VALID_COORDINATES} AND end_ts > start_ts),
waits AS (
    SELECT d.cell_x, d.cell_y, end_ts, date_diff('second', end_ts, start_ts) AS wait_s
    FROM (SELECT {_cell("lon_end", "lat_end")}, end_ts FROM kept) AS d
    ASOF LEFT JOIN (SELECT {_cell("lon_start", "lat_start")}, start_ts FROM kept) AS p
    ON d.cell_x = p.cell_x AND d.cell_y = p.cell_y AND end_ts <= start_ts)
SELECT cell_x, cell_y, CAST(hour(end_ts) AS INT) AS hour_of_day, count(*) AS n_dropoffs, count(wait_s) AS n_followed,
       count(*) FILTER (wait_s <= 600) AS n_within_10min, avg(wait_s) AS mean_wait_s
FROM waits GROUP BY ALL
"""

BUSY_CELL_MARCH_PICKUPS = f"""
WITH pickups AS (
    SELECT {_cell("lon_start", "lat_start")}, date_trunc('hour', start_ts) AS hour_start, start_ts
    FROM trips WHERE {sql.HAS_VALID_COORDINATES}),
slots AS (
    SELECT cell_x, cell_y, unnest(range(TIMESTAMP '2015-03-01', TIMESTAMP '2015-04-01', INTERVAL 1 HOUR)) AS hour_start
    FROM pickups WHERE start_ts < '2015-03-01' GROUP BY cell_x, cell_y HAVING count(*) >= 50)
SELECT cell_x, cell_y, hour_start, count(start_ts) AS n_pickups
FROM slots LEFT JOIN pickups USING (cell_x, cell_y, hour_start) GROUP BY ALL
"""

RIDE_SHARING_PARTNERS = f"""
WITH kept AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM trips WHERE {sql.HAS_VALID_COORDINATES} AND id IS NOT NULL AND start_ts IS NOT NULL),
partners AS (
    SELECT a.row_no, b.id AS partner_id, abs(date_diff('second', a.start_ts, b.start_ts)) AS gap_s
    FROM kept AS a JOIN kept AS b
    ON b.start_ts BETWEEN a.start_ts - INTERVAL 600 SECOND AND a.start_ts + INTERVAL 600 SECOND
    WHERE a.id <> b.id
      AND {sql.haversine_km("a.lon_start", "a.lat_start", "b.lon_start", "b.lat_start")} <= 0.5
      AND {sql.haversine_km("a.lon_end", "a.lat_end", "b.lon_end", "b.lat_end")} <= 0.5
    QUALIFY row_number() OVER (PARTITION BY a.row_no ORDER BY gap_s, partner_id) = 1)
SELECT id, start_ts, partner_id, gap_s FROM kept LEFT JOIN partners USING (row_no)
"""
