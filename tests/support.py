"""Helpers for building test tables, running DuckDB reference queries and comparing results."""

from __future__ import annotations

import importlib
import importlib.util
import io
import json
import math
import os
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from cliplake.plans.registry import QUERIES
from cliplake.sources.schemas import TABLES

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
NOON = datetime(2024, 1, 30, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_STDOUT_LOCK = threading.Lock()
_JSON_COLUMNS = ("payload", "message_value", "nested_json")


def make_arrow_table(columns: Mapping[str, str], rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the given columns, filling missing values with null."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from a ``"name type, ..."`` schema string and row tuples."""
    columns = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(
        make_arrow_table(columns, [dict(zip(columns, row)) for row in rows])
    )


def write_rows(
    data_dir: Path, table_name: str, rows: Sequence[dict] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(TABLES[table_name], rows)
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables, leaving unspecified ones empty, and return the directory path."""
    for name in TABLES:
        write_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def message(msg_no: int, hit_id: str | None, **fields) -> dict:
    """Build a ``hit_events`` row."""
    payload = json.dumps({"id": hit_id, "search_id": "s", "video_id": "v", **fields})
    return {"msg_no": msg_no, "payload": payload, "received_at": NOON}


def read_parquet_as_text(data_dir: Path) -> str:
    """Read all Parquet files under ``data_dir`` into one string, to assert a value is absent."""
    files = [path for path in data_dir.rglob("*.parquet") if path.is_file()]
    return "".join(str(pq.ParquetFile(path).read().to_pylist()) for path in files)


def load_reference_sql(query_name: str) -> str | None:
    """Return a query's DuckDB reference SQL from its sibling ``_sql`` module, if any."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def normalize_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return deterministically sorted row tuples with naive UTC timestamps and canonical JSON."""
    table = data.toArrow() if isinstance(data, DataFrame) else data

    def normalize_value(column: str, value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        if column in _JSON_COLUMNS and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        return value

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | None)
        ]
        return exact_values, repr(row)

    rows = [
        tuple(normalize_value(*item) for item in row.items())
        for row in table.to_pylist()
    ]
    return sorted(rows, key=sort_key)


def diff_results(actual: pa.Table, expected: pa.Table) -> str:
    """Describe how two results differ, or return an empty string if they match."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9)
        return a == b and type(a) is type(b)

    actual_rows = normalize_rows(actual)
    expected_rows = normalize_rows(expected)
    if len(actual_rows) == len(expected_rows) and all(
        all(map(values_match, a, b)) for a, b in zip(actual_rows, expected_rows)
    ):
        return ""
    unexpected = set(actual_rows) - set(expected_rows)
    missing = set(expected_rows) - set(actual_rows)
    return (
        f"{len(actual_rows)} rows, expected {len(expected_rows)}; "
        f"surplus {sorted(unexpected, key=repr)[:3]}, missing {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame matches the result of the DuckDB query."""
    diff = diff_results(df.toArrow(), run_duckdb_query(sql, data_dir))
    assert not diff, diff


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan in Spark's formatted explain mode."""
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator incremented on every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
