"""DuckDB SQL fragments shared by the reference queries. Each table is exposed as a view of the same name."""


def haversine_km(from_lon: str, from_lat: str, to_lon: str, to_lat: str) -> str:
    """Return SQL for the great-circle distance in km between two points given in degrees."""
    return f"""2 * 6371 * asin(sqrt(least(1, greatest(0,
        pow(sin((radians({to_lat}) - radians({from_lat})) / 2), 2)
        + cos(radians({from_lat})) * cos(radians({to_lat}))
        * pow(sin((radians({to_lon}) - radians({from_lon})) / 2), 2)))))"""


def has_position(*coordinates: str) -> str:
    """Return a SQL predicate that checks that all coordinates are finite and non-zero."""
    return (
        "("
        + " AND ".join(f"isfinite({name}) AND {name} <> 0" for name in coordinates)
        + ")"
    )


def lower(text: str) -> str:
    """Return SQL that lowercases ``text`` by full Unicode rules, special-casing dotted capital I and final sigma."""
    return rf"lower(regexp_replace(replace({text}, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def uniform_draw(key: str) -> str:
    """Return SQL that hashes ``key`` to a deterministic uniform value in [0, 1) using the default seed."""
    return f"CAST('0x' || substr(md5('1234:' || {key}), 1, 8) AS BIGINT) / 4294967296.0"


def _parse_timestamp(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    is_well_formed = (
        f"regexp_full_match({field}, '{pattern}') AND {field} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({field} AS TIMESTAMP) END"


def _parse_double(field: str) -> str:
    value = f"TRY_CAST(trim({field}) AS DOUBLE)"
    is_decimal = (
        rf"regexp_full_match({field}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def _parse_trips(fields: str) -> str:
    return f"""(
    SELECT line_id, file_name, line, len(f) AS n_fields, nullif(f[1], '') AS id,
           {_parse_timestamp("f[2]")} AS start_ts, {_parse_timestamp("f[3]")} AS end_ts,
           {_parse_double("f[4]")} AS lon_start, {_parse_double("f[5]")} AS lat_start,
           {_parse_double("f[6]")} AS lon_end, {_parse_double("f[7]")} AS lat_end, {_parse_double("f[8]")} AS cost
    FROM (SELECT *, {fields} AS f FROM trip_lines))"""


def _parse_vendors(fields: str) -> str:
    return rf"""(
    SELECT line_id AS vendor_line_id, nullif(f[1], '') AS id,
           CASE WHEN regexp_full_match(f[2], ' *[+-]?\d+ *') THEN TRY_CAST(trim(f[2]) AS INT) END AS vendor
    FROM (SELECT *, {fields} AS f FROM vendor_lines WHERE line <> ''))"""


PLAIN_FIELDS = "string_split(line, ',')"
CSV_FIELDS = """list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)"""

PLAIN_TRIPS = _parse_trips(PLAIN_FIELDS)
CSV_TRIPS = _parse_trips(CSV_FIELDS)
PLAIN_VENDORS = _parse_vendors(PLAIN_FIELDS)
CSV_VENDORS = _parse_vendors(CSV_FIELDS)

TRIP_VALUE_COLUMNS = "start_ts, end_ts, lon_start, lat_start, lon_end, lat_end, cost"
HAS_POSITION = has_position("lon_start", "lat_start", "lon_end", "lat_end")
HAS_VALID_COORDINATES = f"""({HAS_POSITION}
    AND greatest(abs(lon_start), abs(lon_end)) <= 180 AND greatest(abs(lat_start), abs(lat_end)) <= 90)"""
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL"
    for name in (
        "id",
        "start_ts",
        "end_ts",
        "lon_start",
        "lat_start",
        "lon_end",
        "lat_end",
    )
)
HOUR = "CAST(hour(start_ts) AS INT)"
DATE = "CAST(start_ts AS DATE)"
DISTANCE = haversine_km("lon_start", "lat_start", "lon_end", "lat_end")
DURATION = "date_diff('second', start_ts, end_ts)"
DURATION_WITH_SENTINEL = f"CASE WHEN {DURATION} = 0 THEN 100000 ELSE {DURATION} END"
CENTROID = "avg(lat_start) AS avg_lat, avg(lon_start) AS avg_lon"

TRIP_METRICS = f"(SELECT *, {DISTANCE} AS distance_km, {DURATION} AS duration_s FROM trips WHERE {HAS_POSITION})"
TRIP_METRICS_WITH_VENDOR = (
    f"(SELECT * FROM {TRIP_METRICS} JOIN trip_vendors USING (id))"
)

IS_VALID = "starts_with(date_received, '201') AND narrative <> ''"
WORDS = f"regexp_extract_all({lower('narrative')}, '[a-z]+')"
COMPLAINT_LINES = f"""(
    SELECT line_id, line_id AS doc_id, file_name, len(f) AS n_fields,
           f[1] AS date_received, f[2] AS product, f[3] AS narrative
    FROM (SELECT *, {PLAIN_FIELDS} AS f FROM complaint_lines))"""


def with_corpus(complaints: str = "complaints") -> str:
    """Return a WITH clause whose CTEs derive tokens, vocabulary, TF-IDF weights and examples from ``complaints``."""
    return f"""
WITH documents AS (SELECT *, {lower("product")} AS label FROM {complaints} WHERE {IS_VALID}),
tokens AS (
    SELECT * FROM (
        SELECT doc_id, label, unnest(words) AS term, generate_subscripts(words, 1) AS word_no
        FROM (SELECT doc_id, label, {WORDS} AS words FROM documents))
    WHERE term NOT IN (SELECT word FROM stop_words)),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS INT) AS term_index, term,
           count(*) AS term_count, count(DISTINCT doc_id) FILTER (label <> '') AS doc_freq,
           (SELECT count(*) FROM documents) AS n_documents
    FROM tokens GROUP BY term),
vocabulary AS (SELECT *, ln(n_documents / nullif(doc_freq, 0)) AS idf FROM ranked WHERE term_index < 128),
weights AS (
    SELECT doc_id, label, term_index, term, count(*) AS term_count,
           count(*) / sum(count(*)) OVER (PARTITION BY doc_id) AS tf, tf * idf AS tfidf
    FROM tokens JOIN vocabulary USING (term) WHERE label <> ''
    GROUP BY doc_id, label, term_index, term, idf),
examples AS (SELECT DISTINCT doc_id, label, {uniform_draw("doc_id")} < 0.75 AS is_train FROM weights)"""


WITH_CORPUS = with_corpus()
