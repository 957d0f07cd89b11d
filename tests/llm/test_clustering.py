"""Test that clustering matches naive Lloyd's algorithm with far fewer distance computations."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    PROPERTY_TEST_SETTINGS,
    collect_row_counts,
    embeddings,
    read_sample_rows,
)
from warmtrail.llm import clustering, queries, shallot
from warmtrail.llm.clustering import assign_clusters, cluster_embeddings
from warmtrail.llm.shallot import Bounds, Centroids, reassign_clusters
from warmtrail.llm.vectors import quantise_embeddings


def pairwise_squared_distances(vectors, centroids):
    return ((vectors[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def update_centroids(vectors, assignments, centroids):
    clusters = (
        vectors[assignments == cluster_id] for cluster_id in range(len(centroids))
    )
    means = [
        members.sum(axis=0) // len(members) if len(members) else centroid
        for members, centroid in zip(clusters, centroids)
    ]
    return np.array(means)


def reference_kmeans(rows, dimensions, cluster_count, rounds, seed):
    """Run naive k-means and return ``(vec_id, cluster, distance)`` rows and the centroids."""

    def get_sampling_key(row):
        return row[0] is None or hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest()

    valid_rows = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and np.isfinite(np.array(vector, float)).all()
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, get_sampling_key(row), row[1]))
    vectors = np.array([vector for _, vector in valid_rows])
    centroids = vectors[:cluster_count]
    for _ in range(rounds):
        centroids = update_centroids(
            vectors,
            pairwise_squared_distances(vectors, centroids).argmin(axis=1),
            centroids,
        )
    distances = pairwise_squared_distances(vectors, centroids)
    return (
        list(
            zip((row[0] for row in valid_rows), distances.argmin(1), distances.min(1))
        ),
        centroids,
    )


@PROPERTY_TEST_SETTINGS
@given(st.integers(0, 2**32), st.integers(1, 12), st.sampled_from([2, 5, 2**27]))
def test_reassignment_is_exact_with_ties_and_centroid_shifts(
    seed, cluster_count, max_value
):
    rng = np.random.default_rng(seed)
    vectors, centroids = (
        rng.integers(-max_value, max_value, (size, 3)) for size in (60, cluster_count)
    )
    bounds = Bounds.unknown(len(vectors))
    prev_centroids = centroids
    for _ in range(6):
        bounds = reassign_clusters(
            vectors, bounds, Centroids.at(centroids, prev_centroids)
        )
        assert (
            bounds.nearest.tolist()
            == pairwise_squared_distances(vectors, centroids).argmin(axis=1).tolist()
        )
        shifts = rng.integers(-1, 2, centroids.shape) * rng.choice(
            [0, 1, max_value // 4], (cluster_count, 1)
        )
        centroids, prev_centroids = centroids + shifts, centroids


def test_reassignment_tracks_second_nearest_and_prunes_most_distance_computations(
    monkeypatch,
):
    def spy_squared_distances(vectors, centroids):
        distance_counts.append(len(vectors))
        return squared_distances(vectors, centroids)

    rng = np.random.default_rng(1)
    distance_counts = []
    squared_distances = shallot.squared_distances
    monkeypatch.setattr(shallot, "squared_distances", spy_squared_distances)
    vectors = rng.integers(0, 100_000, (20_000, 3))
    bounds, centroids, prev_centroids = (
        Bounds.unknown(len(vectors)),
        vectors[:50],
        vectors[:50],
    )
    for _ in range(10):
        bounds = reassign_clusters(
            vectors, bounds, Centroids.at(centroids, prev_centroids)
        )
        sorted_distances = np.sqrt(
            np.sort(pairwise_squared_distances(vectors, centroids), axis=1)
        )
        assert (bounds.upper >= sorted_distances[:, 0]).all() and (
            bounds.lower <= sorted_distances[:, 1]
        ).all()
        searched_mask = bounds.lower == sorted_distances[:, 1]
        second_distances = np.sqrt(squared_distances(vectors, centroids[bounds.second]))
        assert (
            searched_mask.any()
            and (second_distances == sorted_distances[:, 1])[searched_mask].all()
        )
        centroids, prev_centroids = (
            update_centroids(vectors, bounds.nearest, centroids),
            centroids,
        )
    assert sum(distance_counts) < 0.2 * 10 * 50 * len(vectors)


@pytest.mark.parametrize("count, rounds", [(1, 1), (5, 5), (400, 0)])
def test_matches_reference_with_edge_cases_ties_and_skew(spark, count, rounds):
    grid = np.random.default_rng(2).integers(-3, 3, (200, 3)) / 1024
    rows = [
        *EDGE_CASE_VECTORS,
        *enumerate(grid.tolist()),
        *((n, [0.0] * 3) for n in range(200, 300)),
    ]
    result = cluster_embeddings(
        quantise_embeddings(embeddings(spark, rows), 1024), 3, count, rounds, seed=3
    )
    members, centroids = reference_kmeans(rows, 3, count, rounds, seed=3)
    assert collect_row_counts(result.members) == Counter(members)
    for cluster_id, centroid, size, inertia in sorted(result.clusters.collect()):
        distances = [
            distance for _, cluster, distance in members if cluster == cluster_id
        ]
        assert (centroid, size, int(inertia)) == (
            centroids[cluster_id].tolist(),
            len(distances),
            sum(distances),
        )
    assert cluster_id + 1 == len(centroids)


def test_recomputes_blocks_evicted_between_iterations(spark, monkeypatch):
    def add_changes_and_clear_cache(totals, blocks):
        add_changes(totals, blocks)
        spark.catalog.clearCache()

    rows = [(n, [n * n % 97 / 8]) for n in range(90)]
    add_changes = clustering._add_changes
    monkeypatch.setattr(clustering, "_add_changes", add_changes_and_clear_cache)
    result = cluster_embeddings(
        quantise_embeddings(embeddings(spark, rows), 1024), 1, 4, rounds=2
    )
    assert collect_row_counts(result.members) == Counter(
        reference_kmeans(rows, 1, 4, rounds=2, seed=0)[0]
    )


def test_stops_early_when_centroids_converge(spark, monkeypatch):
    def spy_add_changes(totals, blocks):
        calls.append(add_changes(totals, blocks))

    calls, add_changes = [], clustering._add_changes
    rows = [(n, [n % 2 * 50 + n / 64]) for n in range(40)]
    monkeypatch.setattr(clustering, "_add_changes", spy_add_changes)
    result = cluster_embeddings(
        quantise_embeddings(embeddings(spark, rows), 1024), 1, 2, rounds=30
    )
    assert collect_row_counts(result.members) == Counter(
        reference_kmeans(rows, 1, 2, rounds=30, seed=0)[0]
    )
    assert len(calls) <= 4


def test_assigns_new_vectors_to_nearest_given_cluster(spark):
    grid = np.random.default_rng(5).integers(-3, 3, (300, 3))
    train_df = quantise_embeddings(
        embeddings(spark, [*EDGE_CASE_VECTORS, *enumerate(grid[:50].tolist())]), 1
    )
    members_df, clusters_df = cluster_embeddings(train_df, 3, 6, rounds=1)
    assert collect_row_counts(
        assign_clusters(train_df, clusters_df)
    ) == collect_row_counts(members_df)

    new_vectors_df = quantise_embeddings(embeddings(spark, enumerate(grid.tolist())), 1)
    selected_clusters_df = clusters_df.filter("cluster % 2 = 1")
    distances = pairwise_squared_distances(
        grid, np.array([row.centroid for row in sorted(selected_clusters_df.collect())])
    )
    expected = Counter(
        zip(range(300), 2 * distances.argmin(axis=1) + 1, distances.min(axis=1))
    )
    assert (
        collect_row_counts(assign_clusters(new_vectors_df, selected_clusters_df))
        == expected
    )
    assert assign_clusters(new_vectors_df, selected_clusters_df.limit(0)).isEmpty()
    assert assign_clusters(new_vectors_df.limit(0), selected_clusters_df).isEmpty()


def test_rejects_values_too_large_for_exact_distances(spark):
    vectors_df = quantise_embeddings(
        embeddings(spark, [(1, [0.0]), (2, [-3e38])]), 1024
    )
    with pytest.raises(OverflowError, match="vector 2"):
        cluster_embeddings(vectors_df, 1, 2)


def test_matches_reference_on_sample_data(spark, large_sample_dir):
    rows = read_sample_rows(large_sample_dir, "embeddings", "vec_id", "embedding")
    members, centroids = reference_kmeans(rows, 64, 8, rounds=10, seed=3)
    inertias = [
        sum(row[2] for row in members if row[1] == cluster_id)
        for cluster_id in range(8)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = Counter(
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    )
    assert (
        collect_row_counts(queries.embedding_clusters(spark, large_sample_dir))
        == expected
    )
