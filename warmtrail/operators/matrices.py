"""Pairwise category aggregates computed as per-partition matrix products.

Each task emits one small partial matrix, and Spark sums the partials. A client's category pairs
are never exploded into rows, so shuffle size does not grow with the number of clients.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from warmtrail.functions.sql import Sql, columns


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_indicators(category_lists: pa.Array, category_count: int) -> np.ndarray:
    """Convert an Arrow column of category lists to a boolean matrix; category 1 is column 0."""
    indicators = np.zeros((len(category_lists), category_count), dtype=bool)
    row_indices = np.repeat(
        np.arange(len(category_lists)), category_lists.value_lengths().to_numpy()
    )
    indicators[row_indices, category_lists.flatten().to_numpy() - 1] = True
    return indicators


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def cooccurrence(df: DataFrame, categories: Sql, category_count: int) -> DataFrame:
    """Return ``a, b, together``, counting rows whose ``categories`` array contains both categories.

    Covers every ``a <= b``, so the diagonal holds per-category counts. ``row_count`` is the
    number of rows in ``df``.
    """
    partials = df.selectExpr(f"{categories} AS categories").mapInArrow(
        partial(_count_cooccurrences, category_count=category_count),
        "a int, b int, together bigint, row_count bigint",
    )
    return partials.groupBy("a", "b").agg(
        *columns("sum(together) AS together", "sum(row_count) AS row_count")
    )


def covariance(df: DataFrame, vector: Sql, width: int) -> DataFrame:
    """Return ``a, b, mean_a, covariance`` for all zero-based indices ``a <= b`` of ``vector``.

    Computes the population covariance. Data is shifted by an observed value before summing, so the
    result is numerically stable for large means and exactly 0 for a constant component. Empty
    input returns no rows.
    """
    partials = df.selectExpr(f"{vector} AS vector").mapInArrow(
        partial(_compute_scatter_matrix, width=width),
        "a int, b int, n bigint, mean_a double, mean_b double, scatter double",
    )
    shifted = partials.selectExpr(
        "*",
        "mean_a - min(mean_a) OVER (PARTITION BY a, b) AS shift_a",
        "mean_b - min(mean_b) OVER (PARTITION BY a, b) AS shift_b",
    )
    between_partition_scatter = (
        "sum(n * shift_a * shift_b) - sum(n * shift_a) * sum(n * shift_b) / sum(n)"
    )
    return shifted.groupBy("a", "b").agg(
        *columns(
            "sum(n * mean_a) / sum(n) AS mean_a",
            f"(sum(scatter) + {between_partition_scatter}) / sum(n) AS covariance",
        )
    )


def symmetric_matrix(
    pairs: pa.Table, value_col: str, width: int, first: int = 0
) -> np.ndarray:
    """Build a symmetric matrix of size ``width`` from pairs ``a <= b`` indexed from ``first``."""
    a, b = (pairs[column].to_numpy() - first for column in "ab")
    matrix = np.zeros((width, width))
    matrix[a, b] = matrix[b, a] = pairs[value_col].to_numpy()
    return matrix


def _count_cooccurrences(
    batches: Iterable[pa.RecordBatch], category_count: int
) -> Iterator[pa.RecordBatch]:
    pair_counts = np.zeros((category_count, category_count))
    row_count = 0
    for batch in batches:
        indicators = as_indicators(batch["categories"], category_count).astype(
            np.float64
        )
        pair_counts += indicators.T @ indicators
        row_count += batch.num_rows
    if row_count:
        a, b = np.triu_indices(category_count)
        yield pa.record_batch(
            {
                "a": (a + 1).astype(np.int32),
                "b": (b + 1).astype(np.int32),
                "together": pair_counts[a, b].astype(np.int64),
                "row_count": np.full(len(a), row_count),
            }
        )


def _compute_scatter_matrix(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    origin = None
    sums = np.zeros(width)
    products = np.zeros((width, width))
    count = 0
    for batch in batches:
        rows = as_matrix(batch["vector"], width)
        origin = rows[0].copy() if origin is None else origin
        shifted = rows - origin
        sums += shifted.sum(axis=0)
        products += shifted.T @ shifted
        count += len(rows)
    if count:
        means = origin + sums / count
        a, b = np.triu_indices(width)
        yield pa.record_batch(
            {
                "a": a.astype(np.int32),
                "b": b.astype(np.int32),
                "n": np.full(len(a), count),
                "mean_a": means[a],
                "mean_b": means[b],
                "scatter": products[a, b] - sums[a] * sums[b] / count,
            }
        )
