"""Helpers for comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from importlib import import_module
from importlib.util import find_spec

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from raincheck import queries, schemas
from raincheck.sources.tables import Table

# Exercise large-scale code paths on small data: no automatic broadcasts, many partitions, and nearly all keys hot.
# The time zone has a daylight saving gap within the sample data, and must not change any result.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.raincheck.hotKeyRows": "3",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in schemas.INPUT_TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
    return connection


def run_sql(input_dir: str, sql: str) -> pa.Table:
    with connect(input_dir) as connection:
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, ignoring floating-point noise in the sort order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual, expected) -> None:
    """Assert that two collections of rows are equal, ignoring order, with a float tolerance of 1e-9."""
    actual, expected = (
        collect_sorted_rows(r) if isinstance(r, (DataFrame, pa.Table)) else sort_rows(r)
        for r in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"extra {actual[len(expected) :][:3]}, missing {expected[len(actual) :][:3]}"


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match DuckDB's result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(input_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, expected)
    return actual.num_rows


def get_queries_with_sql() -> dict[str, tuple]:
    """Map names to ``(query, sql)`` for queries with a matching constant in their sibling ``_sql`` module."""
    queries_with_sql = {}
    for name, query in queries.by_name().items():
        if find_spec(f"{query.__module__}_sql"):
            if sql := getattr(
                import_module(f"{query.__module__}_sql"), name.upper(), None
            ):
                queries_with_sql[name] = (query, sql)
    return queries_with_sql


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


class Stopped(Exception):
    """Raised to simulate a crash."""


def crash_after_each_commit(monkeypatch, only: str | None = None) -> set:
    """Simulate a crash after each commit to any table, or to ``only``. Return the set of commits that triggered one.

    Untagged commits to the same table count as one commit, unless that table is named by ``only``.
    """
    original_write = Table._write
    crashed_commits = set()

    def write_and_crash(table, df, kind, tag):
        result = original_write(table, df, kind, tag)
        commit = (table.path, len(table.tags()) if only else tag)
        if commit not in crashed_commits and table.path.endswith(
            f"/{only}" if only else ""
        ):
            crashed_commits.add(commit)
            raise Stopped
        return result

    monkeypatch.setattr(Table, "_write", write_and_crash)
    return crashed_commits
