"""Helpers for comparing a Spark result with an expected table, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.queries.sql import statement
from wakeline.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the standard tables present in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in (*TABLE_SCHEMAS, "documents", "benchmark"):
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    return run_sql(data_dir, statement(query_name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list, atol: float = 1e-7
) -> None:
    """Assert that columns, types and rows match, with a tolerance for floats. `expected` may be a list of tuples."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    if not isinstance(expected, pa.Table):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(
            rows, pa.schema(zip(actual.column_names, actual.schema.types))
        )
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    assert actual.num_rows == expected.num_rows

    is_float = {field.name: pa.types.is_floating(field.type) for field in actual.schema}
    sort_keys = [(name, "ascending") for name in sorted(is_float, key=is_float.get)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if is_float[name]:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=atol,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            row = next(
                index
                for index in range(len(actual_col))
                if actual_col[index] != expected_col[index]
            )
            raise AssertionError(
                f"{name}: {actual.slice(row, 1).to_pylist()} != {expected.slice(row, 1).to_pylist()}"
            )


def _type_names(table: pa.Table) -> list[str]:
    return [
        "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
        for data_type in table.schema.types
    ]
