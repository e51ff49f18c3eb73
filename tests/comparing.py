"""Helpers for comparing Spark results with DuckDB and with each other."""

import math
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def as_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that ignores floating-point noise."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_row_key,
    )


def assert_rows_equal(
    actual: pa.Table | DataFrame, expected: list, tolerance: float = 1e-9
) -> None:
    """Assert that two collections contain the same rows, ignoring order."""
    actual_rows = as_tuples(actual)
    expected_rows = sorted(map(tuple, expected), key=_row_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert [*map(_type_name, actual.schema.types)] == [
        *map(_type_name, expected.schema.types)
    ]
    assert_rows_equal(actual, as_tuples(expected))


def assert_is_converged(points: Any, centroids: Any, wssse: float) -> np.ndarray:
    """Assert the WSSSE is correct and another iteration lowers it by at most 1%; return the labels."""
    points = np.asarray(points)
    squared_distances = ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)
    labels = squared_distances.round(12).argmin(axis=1)
    clusters = (points[labels == cluster_id] for cluster_id in set(labels))
    assert math.isclose(wssse, squared_distances.min(axis=1).sum())
    assert (
        sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)
        >= 0.99 * wssse
    )
    return labels


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _row_key(value: Any) -> tuple:
    if isinstance(value, tuple | list):
        return 1, tuple(map(_row_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value + 1e-10, 5))
    return (0, 0) if value is None else (1, value)


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return False
