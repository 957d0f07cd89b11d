"""Compare per-partition slot aggregations with NumPy and brute-force results over all rows."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, rows_of
from warmtrail.analytics.bundles import _count_candidates, find_frequent_itemsets
from warmtrail.analytics.slots import slot_correlation, slot_statistics
from warmtrail.operators.matrices import cooccurrence, covariance, symmetric_matrix
from warmtrail.session import session_settings


@pytest.fixture(autouse=True)
def small_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


def vectors(spark, matrix):
    return make_df(
        spark, zip(np.asarray(matrix, dtype=float).tolist()), "features array<double>"
    )


def test_covariance_is_accurate_for_large_means_and_zero_for_constants(spark):
    matrix = np.random.default_rng(0).normal(size=(100, 4)) * [1, 1, 0, 5] + [
        0,
        1e9,
        0.1,
        -3,
    ]
    pairs = covariance(vectors(spark, matrix).repartition(5), "features", 4).toArrow()
    actual = symmetric_matrix(pairs, "covariance", 4)
    assert actual == pytest.approx(np.cov(matrix.T, bias=True), abs=1e-6)
    assert not actual[2].any()


def test_cooccurrence_row_count_includes_rows_without_categories(spark):
    baskets_df = make_df(
        spark, zip([[1, 3], [], [3], [3, 1, 2]] * 10), "categories array<int>"
    )
    pairs = cooccurrence(baskets_df, "categories", 3).toArrow()
    pair_counts = symmetric_matrix(pairs, "together", 3, first=1)
    assert pair_counts.tolist() == [[20, 10, 20], [10, 10, 10], [20, 10, 30]]
    assert set(pairs["row_count"].to_pylist()) == {40}


@pytest.mark.parametrize("matrix", [[], [[1, 2, 3]]])
def test_correlations_are_null_with_fewer_than_two_clients(spark, matrix):
    correlations_df = slot_correlation(vectors(spark, matrix), category_count=2)
    assert rows_of(correlations_df) == [(0, 1, None), (0, 2, None), (1, 2, None)]


def test_statistics_do_not_overflow_near_max_double(spark):
    stats_df = slot_statistics(vectors(spark, [[1.5e308, 0.1], [0.5e308, 0.1]]))
    large_value_stats, constant_stats = rows_of(stats_df, "slot", "mean", "stddev")
    assert large_value_stats == pytest.approx((0, 1e308, 0.5e308))
    assert constant_stats == (1, 0.1, 0.0)


def test_frequent_itemsets_match_brute_force(spark):
    matrix = (
        np.random.default_rng(1).random((300, 11)) < np.linspace(0.9, 0.1, 11)
    ) * 3 - 1
    baskets = [np.flatnonzero(row[1:] > 0) + 1 for row in matrix]
    counts = Counter(
        items
        for row in baskets
        for size in (2, 3, 4)
        for items in combinations(row, size)
    )
    expected = [
        (",".join(map(str, items)), len(items), n)
        for items, n in counts.items()
        if n >= 16.5
    ]
    itemsets_df = find_frequent_itemsets(
        vectors(spark, matrix), 4, 2, min_percent=5.5, category_count=10
    )
    assert rows_of(itemsets_df) == sorted(expected)


def test_count_candidates_omits_absent_itemsets_and_those_with_infrequent_subsets(
    spark,
):
    frequent_pairs = np.array(
        [(1, 2), (1, 3), (1, 4), (1, 5), (2, 3), (2, 5)], np.int16
    )
    baskets = pa.record_batch({"categories": [[1, 2, 3, 4], [1, 2, 3]]})
    (counts,) = _count_candidates(
        [baskets], spark.sparkContext.broadcast(frequent_pairs), 5
    )
    assert counts.to_pylist() == [{"members": [1, 2, 3], "clients": 2}]
