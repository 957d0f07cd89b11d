"""Helpers for comparing Spark results with DuckDB query results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from warmtrail.queries.archive_sql import ARCHIVED_VECTORS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def load_archived_matrix(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted archived client IDs and a matrix with one row vector per client."""
    ids, vectors = zip(*sorted(connect(data_dir).sql(ARCHIVED_VECTORS).fetchall()))
    return np.array(ids, dtype=object), np.array(vectors)


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    floats_last = sorted(range(len(is_float)), key=is_float.__getitem__)
    return sorted(rows, key=lambda row: [repr(row[index]) for index in floats_last])


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs
