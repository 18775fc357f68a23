"""Comparing a query's result with what DuckDB computes from the same files."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema


def run_sql(sql, data_dir):
    with duckdb.connect() as database:
        database.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            database.read_parquet(str(files)).create_view(path.stem)
        return database.sql(sql).to_arrow_table()


def assert_matches_sql(frame, sql, data_dir):
    """Require equal column names and types, and equal rows in any order."""
    expected = run_sql(sql, data_dir)
    assert (
        frame.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(frame.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    def exact_part(row):
        return str(
            [str(value) for value in row.values() if not isinstance(value, float)]
        )

    def tolerant(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    for found, wanted in zip(
        sorted(actual, key=exact_part), sorted(expected, key=exact_part)
    ):
        assert found == {name: tolerant(value) for name, value in wanted.items()}, (
            found,
            wanted,
        )
    assert len(actual) == len(expected)
