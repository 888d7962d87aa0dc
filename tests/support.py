"""Test helpers for building small tables and comparing results."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticktally.sources.tables import SCHEMAS

BASE_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds)


def epoch_seconds_at(seconds: int) -> int:
    """Return ``timestamp_at(seconds)`` as epoch seconds."""
    return int(timestamp_at(seconds).timestamp())


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: list[tuple] | pa.Table) -> Path:
    """Append one Parquet file to each named table. Streams read the files in write order."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        path = table_dir / f"{file_index:04d}.parquet"
        pq.write_table(
            (
                rows
                if isinstance(rows, pa.Table)
                else create_arrow_table(rows, SCHEMAS[name])
            ),
            path,
        )
        os.utime(path, (epoch_seconds_at(file_index), epoch_seconds_at(file_index)))
    return data_dir


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{file_glob}'")
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC and maps as dicts."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*map(_column_to_list, table.columns)), key=_row_sort_key)


def assert_rows(result: DataFrame, expected: list[tuple]) -> None:
    """Assert that rows match, ignoring row order, float rounding and JSON object formatting."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_row_sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or _values_match(
            row, expected_row
        ), f"{row} should be {expected_row}"
    assert len(actual) == len(expected), (
        actual[len(expected) :] + expected[len(actual) :]
    )[:3]


def assert_matches_sql(result: DataFrame, data_dir: Path, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_rows(result, collect_sorted_rows(expected))


def text_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all part files under ``output_dir``."""
    texts = (path.read_bytes().decode() for path in Path(output_dir).rglob("part-*"))
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def _column_to_list(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        naive_timestamps = column.cast(pa.timestamp("us")).to_pylist()
        return [value and value.replace(tzinfo=UTC) for value in naive_timestamps]
    return column.to_pylist(maps_as_pydicts="strict")


def _row_sort_key(row: tuple) -> tuple:
    sort_values = [value for value in row if not isinstance(value, float | dict)]
    return tuple((value is not None, value) for value in sort_values)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, tuple | list) and isinstance(other, tuple | list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, dict) and isinstance(other, dict):
        return one.keys() == other.keys() and all(
            _values_match(one[key], other[key]) for key in one
        )
    if one != other and all(
        isinstance(value, str) and value[:2] == '{"' for value in (one, other)
    ):
        return _values_match(json.loads(one), json.loads(other))
    return type(one) is type(other) and one == other
