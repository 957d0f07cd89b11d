"""Estimate audience sizes and heavy hitters with bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from warmtrail.analytics.traffic import week_start
from warmtrail.functions.sql import columns, identifier, literal
from warmtrail.operators.joins import lookup_join
from warmtrail.parameters import CATEGORY_COUNT

# Hash client ids first: sketches ignore the empty string, which is a valid client id.
_CLIENT_HASH_EXPR = "xxhash64(client_id)"

# 2**14 HyperLogLog buckets: at most 16 KiB, with a standard error of 0.8 %.
_REACH_PRECISION = 14

# 2**13 retained hashes: at most 128 KiB, with a standard error of 1.1 %.
_OVERLAP_PRECISION = 13
_OVERLAP_SKETCH_BYTES = 16 * 2**_OVERLAP_PRECISION

# Number of map tasks whose frequent-item sketches are merged by one reduce task.
_TASKS_PER_SHARD = 256


def daily_reach_sketches(category_hits: DataFrame) -> DataFrame:
    """Return ``category, hit_date, sketch`` with a mergeable HLL sketch of distinct clients."""
    return category_hits.groupBy("category", "hit_date").agg(
        *columns(f"hll_sketch_agg({_CLIENT_HASH_EXPR}, {_REACH_PRECISION}) AS sketch")
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per category for each week (keyed by its Monday) and ``all`` days.

    For any other period, filter the sketches by ``hit_date`` first.
    """
    periods_expr = f"explode(array(string({week_start('hit_date')}), 'all')) AS period"
    return (
        sketches.selectExpr("category", "sketch", periods_expr)
        .groupBy("category", "period")
        .agg(*columns("hll_sketch_estimate(hll_union_agg(sketch)) AS client_estimate"))
    )


def audience_sketches(category_hits: DataFrame) -> DataFrame:
    """Return ``category, sketch`` with a Theta sketch of clients, for unions and intersections."""
    return category_hits.groupBy("category").agg(
        *columns(
            f"theta_sketch_agg({_CLIENT_HASH_EXPR}, {_OVERLAP_PRECISION}) AS sketch"
        )
    )


def estimate_overlap(
    sketches: DataFrame, category_count: int = CATEGORY_COUNT
) -> DataFrame:
    """Estimate the union and intersection sizes for each pair of non-empty category audiences."""
    category_pairs = (
        sketches.filter(f"category < {category_count}")
        .repartition(
            min(category_count, sketches.sparkSession.sparkContext.defaultParallelism)
        )
        .selectExpr(
            "category AS category_a",
            "sketch AS a",
            f"explode(sequence(category + 1, {category_count})) AS category_b",
        )
    )
    lookup = sketches.selectExpr("category AS category_b", "sketch AS b")
    max_bytes = category_count * _OVERLAP_SKETCH_BYTES
    return lookup_join(
        category_pairs, lookup, ["category_b"], "inner", max_bytes
    ).selectExpr(
        "category_a",
        "category_b",
        f"theta_sketch_estimate(theta_union(a, b, {_OVERLAP_PRECISION})) AS union_estimate",
        "theta_sketch_estimate(theta_intersection(a, b)) AS overlap_estimate",
    )


def heavy_hitters(
    df: DataFrame, cols: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Return ``kind, item, row_estimate`` for the frequent values of each column in ``cols``.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below
    half of that. Only frequent-item sketches are shuffled, never the long-tail values.

    Sketches are merged in shards of tasks. A value missing from a shard's top k occurs in at most
    ``min_support / 8`` of that shard's rows, and the error of a reported count is below that bound.
    """
    top_k = round(8 / min_support)
    stack_args = ", ".join(
        f"{literal(name)}, string({identifier(name)})" for name in cols
    )
    return (
        df.selectExpr(f"stack({len(cols)}, {stack_args}) AS (kind, item)")
        .filter("item IS NOT NULL")
        .selectExpr("*", f"spark_partition_id() DIV {_TASKS_PER_SHARD} AS shard")
        .groupBy("shard", "kind")
        .agg(*columns(f"approx_top_k(item, {top_k}, {4 * top_k}) AS frequent"))
        .selectExpr("kind", "inline(frequent)")
        .groupBy("kind", "item")
        .agg(*columns("sum(count) AS row_estimate"))
        .filter(f"row_estimate >= {literal(0.75 * min_support * df.count())}")
    )
