"""Test helpers for building small event logs and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stayline.operators.bounded import create_local_dataframe
from stayline.schema import EVENT_SCHEMA
from stayline.sources import files


def at(time_of_day: str, day: int = 9) -> datetime:
    return datetime.fromisoformat(f"2020-06-{day:02d} {time_of_day}")


def event(period: int, account: str | None, name: str | None, **fields) -> dict:
    return {"period": period, "account_id": account, "event_name": name, **fields}


def make_event_log(
    spark: SparkSession, events: list[dict], schema=EVENT_SCHEMA
) -> DataFrame:
    """Build an event log DataFrame, defaulting ``seq`` to each event's index in the list."""
    rows = (
        [({"seq": seq} | e).get(name) for name in schema.names]
        for seq, e in enumerate(events)
    )
    return create_local_dataframe(spark, rows, schema)


def by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows as dictionaries indexed by key, asserting that the key is unique."""
    keys = keys or ("period", "account_id")
    rows = [row.asDict() for row in df.collect()]
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows with float64 columns last in the sort key, so rounding does not misalign rows."""
    column_order = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in column_order]
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_publishing(table_name: str) -> Iterator[None]:
    """Simulate a crash after a table's files are written but before its version is committed."""
    original_publish_line = files.publish_line

    def publish_or_fail(spark: SparkSession, path: str, line: str) -> None:
        if f"/{table_name}/_versions/" in path:
            raise Stopped
        original_publish_line(spark, path, line)

    with patch.object(files, "publish_line", publish_or_fail):
        yield
