"""Helpers for validating query results against their reference SQL."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from seasonbook.queries.catalog import all_queries
from seasonbook.queries.definitions import sql_definition
from seasonbook.sources.tables import SCHEMAS, table_path

QUERIES_WITH_SQL = [query for query in all_queries().values() if sql_definition(query)]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(query: Callable, data_dir: str) -> pd.DataFrame:
    """Run a query's reference SQL in DuckDB to get the expected result without Spark."""
    return run_sql(sql_definition(query), data_dir).to_pandas()


def assert_matches_reference(
    result_df: DataFrame, query: Callable, data_dir: str | Path
) -> None:
    expected = run_sql(sql_definition(query), data_dir)
    assert expected.num_rows > 0, "the tables do not exercise this query"
    assert_tables_equal(result_df.toArrow(), expected)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_keys])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
