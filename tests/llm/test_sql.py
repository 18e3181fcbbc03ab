"""Check report queries against their reference SQL on the sample corpus."""

import duckdb
import pytest

from tests.comparing import assert_same_rows
from wakeline.llm import queries, sql


@pytest.mark.parametrize(
    ("query", "statement", "findings"),
    [
        pytest.param(
            queries.benchmark_contamination,
            sql.BENCHMARK_CONTAMINATION,
            "n_items",
            id="contamination",
        ),
        pytest.param(
            queries.repeated_substrings,
            sql.REPEATED_SUBSTRINGS,
            "n_spans",
            id="substrings",
        ),
    ],
)
def test_report_matches_reference_sql(spark, samples, query, statement, findings):
    data_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(statement).to_arrow_table()
    assert any(expected[findings].to_pylist())
    assert_same_rows(query(spark, str(data_dir)), expected)
