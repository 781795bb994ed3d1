"""Compare a DataFrame with the result of a DuckDB query over the same data directory."""

from pathlib import Path

import duckdb
import pytest

from chainhouse.sources.exports import TABLES
from tests.rows import sort_rows


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that columns and rows match the SQL result, ignoring row order and floating-point rounding errors."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        relation = conn.sql(sql)
        columns = relation.columns
        expected = sort_rows(relation.fetchall())
    actual = sort_rows(result_df.collect())

    assert result_df.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"
