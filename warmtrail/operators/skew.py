"""Detect hot keys that are too large for one task, so only they incur the cost of skew handling."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col

from warmtrail.functions.sql import Sql, columns, identifier
from warmtrail.operators.sizing import estimate_row_bytes, estimate_task_count
from warmtrail.session import get_shuffle_partitions
from warmtrail.sources.scratch import cached

HOT_ROWS_SETTING = "spark.warmtrail.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000

# An ordinary (non-hot) key contributes at most 1/N of the average shuffle partition's load.
_PORTIONS_PER_PARTITION = 4

# Approximate number of sampled rows needed to identify a key as hot.
_HOT_KEY_SAMPLE_ROWS = 100


class SkewSplit(NamedTuple):
    """All rows of a table, split by whether their key is hot.

    Attributes:
        ordinary: Rows whose key fits in one task. They are partitioned by key, so all aggregations
            and windows within a key reuse a single shuffle. The task count scales with the data.
        hot: Rows with a hot key, not partitioned by key.
    """

    ordinary: DataFrame
    hot: DataFrame


class _LoadEstimate(NamedTuple):
    """Hot key hashes and the size in bytes of each split, estimated from a sample."""

    hot_hashes: list[int]
    ordinary_bytes: float
    hot_bytes: float


def hot_rows(frame: DataFrame) -> int:
    """Return ``spark.warmtrail.hotKeyRows``, the row count up to which a key is never hot."""
    return int(frame.sparkSession.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def get_sample_fraction(frame: DataFrame) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    threshold = hot_rows(frame)
    return min(_HOT_KEY_SAMPLE_ROWS, threshold) / threshold


def key_hash(keys: Sequence[str]) -> Sql:
    """Return a 64-bit hash expression for a key of any length, independent of integer width."""
    return f"xxhash64({', '.join(f'string({identifier(name)})' for name in keys)})"


def hottest_keys(frame: DataFrame, keys: Sequence[str], above: int) -> DataFrame:
    """Return ``_key, _portions``: the hash and bucket count of each key needing multiple buckets.

    A bucket holds a quarter of the average shuffle partition's rows, and at least ``above`` rows.
    The result therefore has fewer than four keys per partition, regardless of table size.
    """
    counts = frame.selectExpr(f"{key_hash(keys)} AS _key").groupBy("_key").count()
    total_buckets = _PORTIONS_PER_PARTITION * get_shuffle_partitions(frame.sparkSession)
    bucket_size = counts.selectExpr(
        f"greatest({above}, sum(count) / {total_buckets})"
    ).scalar()
    bucket_count = ceil(col("count") / bucket_size).cast("int")
    return counts.select("_key", bucket_count.alias("_portions")).filter(
        "_portions > 1"
    )


def estimate_hot_keys(
    frame: DataFrame, keys: Sequence[str], sample_by: str
) -> DataFrame:
    """Estimate :func:`hottest_keys` from all rows of a hash-based sample of ``sample_by`` values.

    Unlike a row sample, this filter is pushed down to the scan, ahead of any grouping by that
    column or any explode. No single value may have enough rows to fill a task.
    """
    threshold = hot_rows(frame)
    sample_threshold = min(_HOT_KEY_SAMPLE_ROWS, threshold)
    sample = frame.filter(
        f"pmod({key_hash([sample_by])}, {threshold}) < {sample_threshold}"
    )
    return hottest_keys(sample, keys, sample_threshold)


def split_hot(
    frame: DataFrame, keys: Sequence[str], spread_by: Sequence[str] = ()
) -> SkewSplit:
    """Split rows with hot keys from the rest.

    Sizes are estimated from a sample, which only affects routing and task counts: every row is in
    exactly one split, and all rows of a key are in the same one. Hot rows are only repartitioned
    if they need more tasks and ``spread_by`` provides finer-grained columns.
    """
    return _split(frame, keys, _estimate_load(frame, keys), spread_by)


def aggregate_with_skew_handling(
    frame: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Apply a chain of aggregations that all group by ``keys`` or a superset of them.

    Ordinary keys are shuffled once for the whole chain. Hot keys are shuffled once per aggregation,
    by the finer grouping and after partial aggregation. If their rows need more tasks, they are
    first repartitioned by all columns, which co-locates duplicate rows.

    To save a pass over ``frame``, pass an existing random ``sample`` taken at
    :func:`get_sample_fraction`. It only affects how keys are routed, never the result.
    """
    load = _estimate_load(frame, keys, sample)
    ordinary, hot = _split(frame, keys, load, spread_by=frame.columns)
    aggregated = aggregate(ordinary)
    return aggregated.unionByName(aggregate(hot)) if load.hot_hashes else aggregated


def _estimate_load(
    frame: DataFrame, keys: Sequence[str], sample: DataFrame | None = None
) -> _LoadEstimate:
    """Estimate skew as in :func:`hottest_keys`, with the partition count scaled to the table."""
    spark = frame.sparkSession
    fraction = get_sample_fraction(frame)
    sample_threshold = min(_HOT_KEY_SAMPLE_ROWS, hot_rows(frame))
    if sample is None:
        sample = frame.sample(fraction, seed=0)
    key_stats = (
        sample.selectExpr(
            f"{key_hash(keys)} AS _key", f"{estimate_row_bytes(frame)} AS size"
        )
        .groupBy("_key")
        .agg(*columns("count(*) AS count", "sum(size) AS size"))
    )
    with cached(key_stats):
        count, size = (
            total or 0 for total in key_stats.groupBy().sum("count", "size").first()
        )
        partitions = max(
            get_shuffle_partitions(spark),
            estimate_task_count(spark, size / fraction) or 0,
        )
        bucket_size = max(
            sample_threshold, count // (_PORTIONS_PER_PARTITION * partitions)
        )
        hot_keys = (
            key_stats.filter(f"count > {bucket_size}").collect()
            if count > bucket_size
            else []
        )
    hot_size = sum(row["size"] for row in hot_keys)
    return _LoadEstimate(
        [row["_key"] for row in hot_keys],
        (size - hot_size) / fraction,
        hot_size / fraction,
    )


def _split(
    frame: DataFrame, keys: Sequence[str], load: _LoadEstimate, spread_by: Sequence[str]
) -> SkewSplit:
    hash_literals = ", ".join(f"{key}L" for key in load.hot_hashes)
    is_hot = f"{key_hash(keys)} IN ({hash_literals})" if load.hot_hashes else "false"
    ordinary = frame.filter(f"NOT ({is_hot})")
    hot = frame.filter(is_hot)
    if spread_by and (tasks := estimate_task_count(frame.sparkSession, load.hot_bytes)):
        hot = hot.repartition(tasks, *spread_by)
    if tasks := estimate_task_count(frame.sparkSession, load.ordinary_bytes):
        return SkewSplit(ordinary.repartition(tasks, *keys), hot)
    return SkewSplit(ordinary.repartition(*keys), hot)
