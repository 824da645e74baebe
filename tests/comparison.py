"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa

from kerbside.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            pa.types.is_list(actual_col.type) or actual_col.type == expected_col.type
        ), (name, actual_col.type, expected_col.type)
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
            matches = is_close | (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        if not matches.all():
            first_mismatch = int(matches.argmin())
            rows = (
                actual.slice(first_mismatch, 1).to_pylist(),
                expected.slice(first_mismatch, 1).to_pylist(),
            )
            raise AssertionError(
                f"{(~matches).sum()} rows differ in {name}: {rows[0]} != {rows[1]}"
            )
