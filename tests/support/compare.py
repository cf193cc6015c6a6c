"""Helpers for comparing DataFrames with expected rows, other DataFrames and DuckDB results."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cdcmart.models.catalog import MODELS
from cdcmart.plans.warehouse import Warehouse
from cdcmart.sources.feed import SCHEMAS


def rows_of(rows: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, selecting only `columns` if given."""
    return to_multiset((rows.select(*columns) if columns else rows).collect())


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Return a multiset for order-independent comparison, with floats rounded to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def collect_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping the unique `key` column to one column's value, or to a tuple for multiple columns."""
    collected_rows = rows.select(key, *columns).collect()
    assert len({row[0] for row in collected_rows}) == len(
        collected_rows
    ), f"{key} repeats"
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:])
        for row in collected_rows
    }


def collect_tables(
    warehouse: Warehouse, table_names: Iterable[str] = tuple(MODELS)
) -> dict[str, Counter]:
    """Collect each table as a multiset of rows, keyed by table name."""
    return {name: rows_of(warehouse.read(name)) for name in table_names}


def create_duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(source_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def assert_matches_sql(
    rows: DataFrame, sql: str, source_dir: str, allow_empty: bool = False
) -> None:
    """Assert that `rows` matches the result of running `sql` against the source tables in DuckDB."""
    expected = create_duckdb_connection(source_dir).sql(sql)
    assert sorted(rows.columns) == sorted(expected.columns)
    expected_rows = to_multiset(expected.fetchall())
    assert expected_rows or allow_empty, "the comparison would prove nothing"
    actual_rows = rows_of(rows, *expected.columns)
    assert (list(actual_rows - expected_rows), list(expected_rows - actual_rows)) == (
        [],
        [],
    )
