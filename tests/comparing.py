"""Helpers for comparing Spark results with DuckDB's, and with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from searoom.queries import sql


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(path.stem)
    return connection


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    """Run the reference SQL for query ``name`` in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, with a float tolerance for summation order."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nshould be\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), f"column {name} differs"
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls of {name} differ"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-10, atol=1e-7, err_msg=name
        )
