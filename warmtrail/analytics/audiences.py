"""Select, size and compare audiences. ``scores`` always holds sparse scores for scored clients."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from warmtrail.functions.sql import columns, literal
from warmtrail.operators.clients import unpack_views
from warmtrail.operators.dictionary import with_category
from warmtrail.operators.matrices import cooccurrence
from warmtrail.operators.ordering import top_per_group, with_global_row_number
from warmtrail.parameters import CATEGORY_COUNT
from warmtrail.sources.scratch import cached

_POSITIVE_TOTALS_EXPR = "map_filter(totals, (category, total) -> total > 0)"


def top_clients_per_category(scores: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` clients by total per category, breaking ties by heat, then id."""
    interests = scores.selectExpr(
        "client_id",
        "heat",
        f"explode({_POSITIVE_TOTALS_EXPR}) AS (category, total_freq)",
    )
    order_by = "total_freq DESC, heat DESC, client_id"
    top_clients = top_per_group(interests, "category", "client_id", order_by, count)
    return top_clients.select("category", "place", "client_id", "total_freq", "heat")


def top_categories_per_client(scores: DataFrame, count: int = 3) -> DataFrame:
    """Return each client's top ``count`` categories and their share of its positive totals."""
    ranked_expr = f"""sort_array(transform(map_entries({_POSITIVE_TOTALS_EXPR}),
        entry -> struct(-entry.value AS negated, entry.key AS category)))"""
    return (
        scores.selectExpr("client_id", f"{ranked_expr} AS ranked")
        .selectExpr(
            "*",
            "aggregate(ranked, 0L, (total, entry) -> total - entry.negated) AS total",
        )
        .selectExpr(
            "client_id",
            "total",
            f"posexplode(slice(ranked, 1, {count})) AS (pos, entry)",
        )
        .selectExpr(
            "client_id",
            "pos + 1 AS place",
            "entry.category",
            "-entry.negated AS total_freq",
            "-entry.negated / total AS share",
        )
    )


def heat_deciles(heat: DataFrame) -> DataFrame:
    """Rank all clients by descending heat and assign each to a decile."""
    ranked, row_count = with_global_row_number(
        heat.select("client_id", "heat"), desc("heat"), "client_id"
    )
    return ranked.selectExpr(
        "*", f"int(1 + 10 * (place - 1) DIV {max(row_count, 1)}) AS decile"
    )


def find_lookalikes(
    scores: DataFrame,
    seeds: DataFrame,
    top_fraction: Fraction = Fraction(1, 10),
    category_count: int = CATEGORY_COUNT,
) -> DataFrame:
    """Return the ``top_fraction`` of non-seed clients with interests most similar to the ``seeds``.

    ``similarity`` is the cosine similarity between a client's interest vector and the centroid of
    the seeds' L2-normalized interest vectors. The result is empty if no seed has any interests.
    """
    norm_expr = "sqrt(aggregate(map_values(interests), 0D, (total, x) -> total + double(x) * x))"
    profiles = (
        scores.selectExpr("client_id", f"{_POSITIVE_TOTALS_EXPR} AS interests")
        .selectExpr("*", f"{norm_expr} AS length")
        .join(
            seeds.selectExpr("client_id", "true AS is_seed").distinct(),
            "client_id",
            "left",
        )
    )
    with cached(profiles):
        centroid = _compute_unit_centroid(profiles.filter("is_seed"), category_count)
        dot_product_expr = f"""aggregate(map_entries(interests), 0D, (total, entry) ->
            total + entry.value * array({', '.join(map(literal, centroid))})[entry.key - 1])"""
        candidates = profiles.filter(
            f"is_seed IS NULL AND length > 0 AND {any(centroid)}"
        )
        ranked, row_count = with_global_row_number(
            candidates.selectExpr(
                "client_id", f"{dot_product_expr} / length AS similarity"
            ),
            F.round("similarity", 9).desc(),
            "client_id",
        )
    return ranked.filter(f"place <= {math.ceil(row_count * top_fraction)}").drop(
        "place"
    )


def category_reach(clients: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Aggregate clients, views and frequency by category and client flags, with ``all`` subtotals.

    Each client is pre-aggregated within its existing partition to one row per category, plus one
    for all categories. Distinct client counts then become plain counts, which are summed to get
    the flag subtotals.
    """
    client_cols = ("client_id", "is_fictive", "is_valid")
    sum_exprs = ("sum(view_count) AS view_count", "sum(total_freq) AS total_freq")
    per_client = (
        with_category(unpack_views(clients), dictionary, sample_by="client_id")
        .groupBy(*client_cols, "category")
        .agg(*columns("count(*) AS view_count", "sum(freq) AS total_freq"))
        .selectExpr(
            "* EXCEPT (category)",
            "explode(array(coalesce(string(category), 'unmapped'), 'all')) AS category",
        )
        .groupBy(*client_cols, "category")
        .agg(*columns(*sum_exprs))
    )
    reach = per_client.groupBy("category", "is_fictive", "is_valid").agg(
        *columns("count(*) AS client_count", *sum_exprs)
    )
    for flag in ("is_fictive", "is_valid"):
        reach = reach.withColumn(flag, expr(f"explode(array(string({flag}), 'all'))"))
    return reach.groupBy("category", "is_fictive", "is_valid").agg(
        *columns("sum(client_count) AS client_count", *sum_exprs)
    )


def category_affinity(
    scores: DataFrame, category_count: int = CATEGORY_COUNT
) -> DataFrame:
    """Compute co-occurrence lift for every pair of categories with a client in common."""
    diagonal_expr = "max(IF(a = b, together, NULL))"
    return (
        cooccurrence(scores, f"map_keys({_POSITIVE_TOTALS_EXPR})", category_count)
        .selectExpr(
            "a AS category_a",
            "b AS category_b",
            f"{diagonal_expr} OVER (PARTITION BY a) AS clients_a",
            f"{diagonal_expr} OVER (PARTITION BY b) AS clients_b",
            "together AS both_clients",
            "row_count",
        )
        .filter("category_a < category_b AND both_clients > 0")
        .selectExpr(
            "* EXCEPT (row_count)",
            "double(both_clients) * row_count / (double(clients_a) * clients_b) AS lift",
        )
    )


def _compute_unit_centroid(profiles: DataFrame, category_count: int) -> list[float]:
    """Return the unit-length centroid of the L2-normalized profiles, or zeros if there are none."""
    sums = dict(
        profiles.selectExpr("length", "explode(interests) AS (category, total)")
        .groupBy("category")
        .agg(*columns("sum(total / length)"))
        .collect()
    )
    norm = math.hypot(*sums.values()) or 1.0
    return [sums.get(category, 0.0) / norm for category in range(1, category_count + 1)]
