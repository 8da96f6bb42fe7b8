"""Helpers for comparing a job's output with its DuckDB reference query."""

import json
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "listing_requests",
    "probe_requests",
    "stored_payloads",
    "archived_payloads",
    "store_objects",
    "store_outages",
)


def connect(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(tables_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def _parse_reply(reply: str) -> list:
    """Parse a reply as a client would, preserving key order but ignoring JSON formatting."""
    return [
        [
            key,
            (
                [list(json.loads(row).items()) for row in value]
                if isinstance(value, list)
                else value
            ),
        ]
        for key, value in json.loads(reply).items()
    ]


def canonical_json(text: str) -> str:
    """Return JSON with sorted keys and normalized numbers, which remain distinct from strings and booleans."""
    return json.dumps(
        json.loads(
            text, parse_int=float, parse_float=lambda literal: float(literal) + 0.0
        ),
        sort_keys=True,
    )


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return (2, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.6g}") if isinstance(value, float) else value)
    )


def _sort_rows(rows: list, columns: list[str]) -> list[list]:
    parsers = {"reply": _parse_reply, "envelope": canonical_json}
    normalized = [
        [
            parsers[name](value) if name in parsers else value
            for name, value in zip(columns, row)
        ]
        for row in rows
    ]
    return sorted(normalized, key=_sort_key)


def _same(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str | Path) -> int:
    """Assert that ``result_df`` matches the query's columns and rows, ignoring row order, and return the row count."""
    with connect(tables_dir) as connection:
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        expected = _sort_rows(cursor.fetchall(), columns)
    assert result_df.columns == columns
    actual = _sort_rows(result_df.collect(), columns)
    for actual_row, expected_row in zip(actual, expected):
        assert _same(
            actual_row, expected_row
        ), f"{len(actual)} rows, {len(expected)} expected; first difference:\n{actual_row}\n{expected_row}"
    assert len(actual) == len(expected)
    return len(actual)
