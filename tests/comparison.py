"""Helpers for comparing Spark results with DuckDB results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmetrics.plain_sql import prepend_input_ctes


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a complete DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(statement: str, data_dir: str) -> list[dict]:
    """Run a statement that may reference the parsed input CTEs and return its rows as dicts."""
    return run_sql(prepend_input_ctes(statement), data_dir).to_pylist()


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted with nulls first."""
    selected_df = frame.select(*columns) if columns else frame
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def assert_results_equal(
    actual: DataFrame, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that columns, types and rows match, allowing for floating-point rounding error."""
    actual_table = _strip_time_zones(actual.toArrow())
    expected_table = _strip_time_zones(
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    )
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(
        _to_tuples(actual_table, ordered), _to_tuples(expected_table, ordered)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _strip_time_zones(table: pa.Table) -> pa.Table:
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _to_tuples(table: pa.Table, ordered: bool) -> list[tuple]:
    records = list(zip(*[column.to_pylist() for column in table.columns]))
    # Sort by non-float columns first, so that rounding errors cannot misalign the compared rows.
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.schema[i].type == pa.float64()
    )
    return (
        records
        if ordered
        else sorted(records, key=lambda row: _sort_key([row[i] for i in sort_indices]))
    )


def _sort_key(row) -> list[tuple]:
    return [(v is not None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
