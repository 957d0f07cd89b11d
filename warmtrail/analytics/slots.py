"""Per-slot diagnostics for a scoring run. ``vectors`` has ``client_id`` and dense ``features``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from warmtrail.functions.scores import dense_slots, log_scaled
from warmtrail.functions.sql import columns, literal
from warmtrail.operators.matrices import covariance
from warmtrail.parameters import CATEGORY_COUNT

# Above this magnitude, values are scaled down before summing and squaring to avoid overflow.
_LARGE_VALUE_THRESHOLD = 1e100
_SCALE = 2.0**600

# The relative rank error of approximate percentiles is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 4000


def slot_statistics(vectors: DataFrame) -> DataFrame:
    """Compute count, range, mean and population standard deviation per slot; heat is slot 0."""

    def overflow_safe(agg_func: str) -> str:
        scaled_agg = f"{agg_func}(value / {literal(_SCALE)}) * {literal(_SCALE)}"
        needs_scaling = (
            f"greatest(max(value), -min(value)) > {literal(_LARGE_VALUE_THRESHOLD)}"
        )
        return f"IF({needs_scaling}, {scaled_agg}, {agg_func}(value))"

    return (
        _explode_slots(vectors)
        .groupBy("slot")
        .agg(
            *columns(
                "count(*) AS client_count",
                "count_if(value != 0) AS nonzero_count",
                "min(value) AS min_value",
                "max(value) AS max_value",
                f"{overflow_safe('avg')} AS mean",
                f"IF(min(value) = max(value), 0D, {overflow_safe('stddev_pop')}) AS stddev",
            )
        )
    )


def slot_quantiles(
    vectors: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of each slot's positive values as ``slot, pct, value``."""
    fractions = ", ".join(literal(percentile / 100) for percentile in percentiles)
    estimates_expr = (
        f"percentile_approx(value, array({fractions}), {_PERCENTILE_ACCURACY})"
    )
    labels_expr = f"array({', '.join(map(literal, percentiles))})"
    return (
        _explode_slots(vectors)
        .filter("value > 0")
        .groupBy("slot")
        .agg(*columns(f"{estimates_expr} AS estimates"))
        .selectExpr(
            "slot",
            f"explode(map_from_arrays({labels_expr}, estimates)) AS (pct, value)",
        )
    )


def slot_correlation(
    vectors: DataFrame, category_count: int = CATEGORY_COUNT
) -> DataFrame:
    """Compute pairwise Pearson correlations of log-scaled slots; null if a slot is constant."""
    variance = "max(IF(a = b, covariance, NULL))"
    stddev_product = f"sqrt({variance} OVER (PARTITION BY a)) * sqrt({variance} OVER (PARTITION BY b))"
    correlations = covariance(
        vectors, log_scaled("features"), category_count + 1
    ).selectExpr(
        "a AS slot_a",
        "b AS slot_b",
        f"try_divide(covariance, {stddev_product}) AS correlation",
    )
    slot_pairs = vectors.sparkSession.range(
        0, category_count, numPartitions=1
    ).selectExpr(
        "int(id) AS slot_a",
        f"explode(sequence(int(id) + 1, {category_count})) AS slot_b",
    )
    return slot_pairs.join(correlations, ["slot_a", "slot_b"], "left")


def score_drift(
    old_vectors: DataFrame, new_scores: DataFrame, category_count: int = CATEGORY_COUNT
) -> DataFrame:
    """Compare an earlier run's vectors with the current sparse scores for each client.

    ``presence`` is ``both``, ``new`` or ``gone``. For clients in both runs, ``distance`` is the
    L1 distance between the old and new category slots.
    """
    old_slots = f"slice(features, 2, {category_count})"
    diffs = f"zip_with({old_slots}, {dense_slots('totals', category_count)}, (x, y) -> abs(x - y))"
    presence = "CASE WHEN features IS NULL THEN 'new' WHEN heat IS NULL THEN 'gone' ELSE 'both' END"
    return old_vectors.join(new_scores, "client_id", "full").selectExpr(
        "client_id",
        f"{presence} AS presence",
        "features[0] AS old_heat",
        "heat AS new_heat",
        f"IF(heat IS NULL, NULL, aggregate({diffs}, 0D, (total, gap) -> total + gap)) AS distance",
    )


def _explode_slots(vectors: DataFrame) -> DataFrame:
    # posexplode_outer avoids Spark's inferred non-empty filter, which would reparse each vector.
    return vectors.selectExpr("posexplode_outer(features) AS (slot, value)")
