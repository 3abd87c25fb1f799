"""Helpers for building small test inputs and comparing results."""

import datetime
import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillstream.plans.statements import load_sql
from tillstream.schemas import INPUT_TABLES, ROW_IMAGE, to_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    f"array<{ROW_IMAGE}>": pa.list_(
        pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))
    ),
}


def local(timestamp):
    """Parse a timestamp string in the shop's time zone (UTC+8)."""
    return datetime.datetime.fromisoformat(f"{timestamp}+08:00")


def to_epoch_millis(timestamp):
    return round(local(timestamp).timestamp() * 1000)


def append_parquet_file(data_dir, table, rows):
    """Append rows to an input table as one Parquet file and return the table's path."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in INPUT_TABLES[table].items()
        }
    )
    temp_path = path / "_draft"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(path)


def write_tables(data_dir, files=1, **tables):
    """Write all input tables and return the data directory. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        for file_index in range(files):
            append_parquet_file(
                data_dir, table, tables.get(table, [])[file_index::files]
            )
    return str(data_dir)


def with_delivery_metadata(records, first_offset=1, arrival_time="2021-04-23 12:00:00"):
    """Add increasing offsets, a row position and an arrival time to records, keeping existing values."""
    return [
        {"msg_offset": offset, "row_pos": 0, "arrived_at": local(arrival_time)} | record
        for offset, record in enumerate(records, first_offset)
    ]


def message(topic, offset, arrival_time="2021-04-23 12:00:00", **fields):
    return {
        "topic": topic,
        "msg_offset": offset,
        "arrived_at": local(arrival_time),
        "payload": json.dumps(fields),
    }


def make_dataframe(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(
        [tuple(row.get(name) for name in schema) for row in rows], to_ddl(schema)
    )


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_rows(rows):
    return sorted(
        map(_to_nested_tuples, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted by their non-float values."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def _values_match(found, expected):
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12)
    if isinstance(found, datetime.datetime):
        return found.astimezone(datetime.UTC).replace(tzinfo=None) == expected
    return found == expected


def assert_matches_sql(result_df, query, data_dir):
    """Assert that a DataFrame matches the output of the reference SQL for `query`; return its row count."""
    reference = connect_duckdb(data_dir).sql(load_sql(query))
    actual = collect_sorted_rows(result_df)
    expected = _sort_rows(reference.fetchall())
    assert result_df.columns == reference.columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    return len(actual)


@contextmanager
def started_ahead(request, check):
    """Submit `check` to a thread pool for each selected parametrized test in the module.

    Yields futures keyed by test node ID. Planning dominates the runtime of queries over tiny tables,
    so running them concurrently saves minutes.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(6)
    try:
        yield {
            test.nodeid: pool.submit(check, **test.callspec.params) for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
