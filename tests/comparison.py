"""Compare Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantroom.entities import ENTITIES


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query with each table in ``folder`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for entity in ENTITIES:
            for name in (entity.stored_name, entity.log_name):
                path = Path(folder, f"{name}.parquet")
                file_glob = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_glob)).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, query: str, folder: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(query, folder)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    if not ordered:
        actual = _sort_table(actual)
        expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
