"""Helpers for building test inputs and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fareground.sources.schemas import TABLES
from fareground.sources.snapshots import SnapshotTable

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def write_parquet_file(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir, **rows_by_table):
    """Write every table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet_file(
            Path(data_dir) / f"{name}.parquet", rows_by_table.get(name, []), schema
        )
    return str(data_dir)


def write_text(path, lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def unpack_lines(data_dir, table_name, output_dir):
    """Reconstruct the source text files from a Parquet table of raw lines."""
    lines_by_file = {}
    for record in (
        pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("line_id").to_pylist()
    ):
        lines_by_file.setdefault(record["file_name"], []).append(record["line"])
    for file_name, lines in lines_by_file.items():
        write_text(Path(output_dir) / file_name, lines)
    return str(output_dir)


def as_lines(lines, file_name="delivery.csv", first_id=1):
    return [(line_id, file_name, line) for line_id, line in enumerate(lines, first_id)]


def trip(
    trip_id="1",
    start="2015-03-01 08:00:00",
    seconds=600,
    pickup=(-74.0, 40.0),
    dropoff=(-74.0, 40.1),
    cost=9.0,
):
    start_ts = datetime.fromisoformat(start) if isinstance(start, str) else start
    end_ts = (
        None
        if start_ts is None or seconds is None
        else start_ts + timedelta(seconds=seconds)
    )
    return (trip_id, start_ts, end_ts, *pickup, *dropoff, cost)


def trip_line(*args, **kwargs):
    return ",".join(
        "" if value is None else str(value) for value in trip(*args, **kwargs)
    )


def query(data_dir, sql):
    """Run DuckDB SQL over ``data_dir`` and return the rows and the schema in ``DataFrame.dtypes`` format."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(data_type, data_type))
            for name, data_type, *_ in schema
        ]
        return connection.execute(sql).fetchall(), dtypes


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), (
        len(actual),
        len(expected),
        list(Counter(actual) - Counter(expected))[:3],
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, data_dir, sql):
    expected_rows, expected_dtypes = query(data_dir, sql)
    assert df.dtypes == expected_dtypes
    try:
        assert_same_rows(df.collect(), expected_rows)
    except AssertionError as error:
        raise AssertionError(f"On {data_dir}: {error}") from None


def executed_plan(df):
    """Execute ``df`` and return its final physical plan, omitting the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("\n+- == Initial Plan ==", 1)[0]
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def interrupt_writes(table_name, committed=False):
    """Simulate a job failure after a version of ``table_name`` is written, leaving it uncommitted by default."""
    original_write = SnapshotTable.write

    def write_and_fail(table, df, version):
        original_write(table, df, version)
        if Path(table.path).name == table_name:
            if not committed:
                max(Path(table.path).glob(f"version-{version}/*/_SUCCESS")).unlink()
            raise InterruptedError("stopped by the test")

    return mock.patch.object(SnapshotTable, "write", write_and_fail)


@contextmanager
def scans_of(spark, path):
    """Yield a list that is populated on exit with every file scan of ``path`` executed inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList()

    prior_executions = list_executions()
    last_id = (
        -1 if prior_executions.isEmpty() else prior_executions.last().executionId()
    )
    yield scans
    newest_first = list_executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution_id := newest_first.next().executionId()) > last_id
    ):
        nodes = status_store.planGraph(execution_id).allNodes()
        descriptions = (nodes.apply(i).desc() for i in range(nodes.size()))
        scans += [
            desc
            for desc in descriptions
            if desc.startswith("FileScan") and str(path) in desc
        ]
