"""Split input into bounded-size batches for NumPy kernels."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, expr

from warmtrail.functions.sql import Sql
from warmtrail.session import get_shuffle_partitions

# Small enough for a kernel's working arrays to fit in the CPU cache.
SLICE_BYTES = 2**18

# Per-row overhead added to the text size, which also caps the number of rows per slice.
_ROW_BYTES = 64


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``column`` holds at most ``slice_bytes`` plus one text."""
    for batch in batches:
        yield from (
            batch[start:end] for start, end in _slice_bounds(batch[column], slice_bytes)
        )


def slice_text_array(texts: pa.Array) -> list[pa.Array]:
    """Split a single array in the same way as :func:`slice_text_batches`."""
    return [texts[start:end] for start, end in _slice_bounds(texts, SLICE_BYTES)]


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text: Sql, result_type: str
) -> Column:
    """Apply ``kernel`` to ``text`` as an Arrow UDF, one slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in slice_text_array(texts)])

    return arrow_udf(apply, result_type)(expr(text))


def group_by_shard(df: DataFrame, group_key: Sql, shard_count: int) -> GroupedData:
    """Hash groups into shards so that each kernel call processes many small groups."""
    shard_count = max(shard_count, get_shuffle_partitions(df.sparkSession))
    shard_expr = f"pmod(xxhash64({group_key}), {shard_count}) AS shard"
    return df.selectExpr("*", shard_expr).groupBy("shard")


def bytes_and_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view of ``texts`` and their start offsets, followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., count - 1`` for each count in ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _slice_bounds(texts: pa.Array, slice_bytes: int) -> Iterable[tuple[int, int]]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    return pairwise([*run_starts(cumulative_bytes // slice_bytes).tolist(), len(texts)])
