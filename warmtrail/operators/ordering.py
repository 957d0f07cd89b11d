"""Order-dependent operations that avoid sending a whole table or hot key to a single task."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from warmtrail.functions.sql import Sql
from warmtrail.operators.skew import split_hot
from warmtrail.sources.scratch import cached, checkpoint

# Number of low bits monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33
_TOP_SHARDS = 32


def with_global_row_number(
    df: DataFrame, *order_by: Column | str
) -> tuple[DataFrame, int]:
    """Add a 1-based global row number, ``place``, and return the DataFrame and its row count.

    ``order_by`` must define a total order. Rows are range-partitioned and sorted, numbered within
    each partition, and offset by the sizes of the preceding partitions. The sorted rows are
    checkpointed so task retries cannot renumber them.
    """
    with cached(df):
        sorted_df = checkpoint(
            df.orderBy(*order_by).selectExpr(
                "*",
                "spark_partition_id() AS _part",
                f"monotonically_increasing_id() & {2**_ROW_BITS - 1} AS _row",
            )
        )
    partition_sizes = dict(sorted_df.groupBy("_part").count().collect())
    ordered_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(ordered_sizes, initial=1))
    row_number = f"array({offsets})[_part] + _row AS place"
    return sorted_df.selectExpr("* EXCEPT (_part, _row)", row_number), sum(
        partition_sizes.values()
    )


def top_per_group(
    df: DataFrame, group: str, shard_by: str, order_by: Sql, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group, with their 1-based rank in ``place``.

    ``order_by`` must define a total order. Groups are sharded on ``shard_by``, and only each
    shard's top rows are shuffled for the final ranking.
    """
    shard = f"pmod(hash({shard_by}), {_TOP_SHARDS})"
    for partition_by in (f"{group}, {shard}", group):
        row_number = (
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
        )
        df = (
            df.drop("place")
            .selectExpr("*", f"{row_number} AS place")
            .filter(f"place <= {count}")
        )
    return df


def adjacent_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Sql,
    value: str,
) -> DataFrame:
    """Return ``source, target`` pairs of ``value`` for consecutive rows within each key.

    Rows are deduplicated first. ``slice_expr``, typically a time bucket, must be non-decreasing in
    ``order_by`` order. Each slice of a hot key is sorted separately, and only its first and last
    rows are paired across slices, so the key is spread over as many tasks as it has slices.
    """
    sliced_df = df.selectExpr(
        *keys, *order_by, f"{value} AS target", f"{slice_expr} AS _slice"
    )
    regular_df, hot_df = split_hot(sliced_df, keys, spread_by=[*keys, "_slice"])
    key_list = ", ".join(keys)
    order_list = ", ".join(order_by)
    key_window = f"OVER (PARTITION BY {key_list} ORDER BY {order_list})"
    slice_window = f"OVER (PARTITION BY {key_list}, _slice ORDER BY {order_list})"

    def with_source(input_df: DataFrame, window: Sql) -> DataFrame:
        return input_df.selectExpr(
            "*",
            f"lag(target) {window} AS source",
            f"lag(true, 1, false) {window} AS has_source",
        )

    slice_pairs = with_source(hot_df.distinct(), slice_window)
    slice_boundaries = (
        slice_pairs.selectExpr(
            "*", f"lead(false, 1, true) {slice_window} AS closes_slice"
        )
        .filter("NOT has_source OR closes_slice")
        .selectExpr(*keys, *order_by, "target", "NOT has_source AS opens_slice")
    )
    parts = (
        with_source(regular_df.drop("_slice").distinct(), key_window),
        slice_pairs,
        with_source(slice_boundaries, key_window).filter("opens_slice"),
    )
    pairs = (part.filter("has_source").select("source", "target") for part in parts)
    return reduce(DataFrame.union, pairs)
