"""Helpers for comparing Spark results with DuckDB or plain Python results."""

import math
from collections.abc import Iterable
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from glyphtide.schemas import TABLE_SCHEMAS


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over a folder of exported tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples of Python values, with timezone-aware timestamps."""
    return list(zip(*[column.to_pylist() for column in _to_arrow(result).columns]))


def to_dicts(result: DataFrame) -> list[dict[str, Any]]:
    """Like ``to_tuples``, but return each row as a dict keyed by column name."""
    return result.toArrow().to_pylist()


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row
        if not isinstance(value, float | list | None)
    ]
    null_mask = [value is None for value in row]
    return (
        null_mask,
        exact_values,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    )


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(left, right), f"{left} instead of {right}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return (
        "instant"
        if pa.types.is_timestamp(data_type) and data_type.tz
        else str(data_type)
    )


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for ``sql``."""
    tables = _to_arrow(actual), run_duckdb_query(data_dir, sql)
    actual_schema, expected_schema = [
        [(f.name, _type_name(f.type)) for f in table.schema] for table in tables
    ]
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert_same_rows(tables[0], to_tuples(tables[1]))
