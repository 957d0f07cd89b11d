"""K-means clustering of integer embeddings, with results identical to Lloyd's algorithm.

Vectors stay in their input partitions, packed into blocks with their :mod:`.shallot` bounds. Each
iteration is one pass over the blocks. Only the sums of reassigned vectors are shuffled, and only
the centroids are collected and broadcast.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from warmtrail.functions.sql import columns
from warmtrail.llm.batches import run_starts
from warmtrail.llm.shallot import (
    Bounds,
    Centroids,
    reassign_clusters,
    squared_distances,
)
from warmtrail.llm.vectors import IS_FINITE
from warmtrail.operators.matrices import as_lists, as_matrix
from warmtrail.sources.scratch import as_table

_VECTORS_PER_BLOCK = 2048
_ROUNDS_PER_CHECKPOINT = 4

# Squared distances between vectors with at most this L2 norm always fit in 64 bits.
_MAX_VECTOR_NORM = 1_500_000_000

# `changes` holds the last iteration's per-cluster deltas: cluster id, count and vector sum.
_BLOCK_SCHEMA = (
    "vec_ids array<bigint>, entries binary, nearest array<int>, second array<int>,"
    " upper array<double>, lower array<double>, changes array<array<bigint>>"
)
_MEMBERS_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_CENTROIDS_SCHEMA = "cluster int, centroid array<bigint>"


class Clustering(NamedTuple):
    """The result of :func:`cluster_embeddings`.

    Attributes:
        members: ``vec_id, cluster, distance`` for every vector; the distance is squared.
        clusters: ``cluster, centroid, size, inertia`` for every cluster, including empty ones.
            Inertia is the exact sum of squared distances, as a decimal.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    dimensions: int,
    cluster_count: int,
    rounds: int = 10,
    seed: int = 0,
) -> Clustering:
    """Run ``rounds`` k-means iterations, followed by a final assignment step.

    Expects the output of :func:`.vectors.quantise_embeddings`. The initial centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, numbered in that order. Each vector is
    assigned to its nearest centroid, with ties going to the lower cluster id. Each centroid is then
    updated to the floored mean of its vectors, or left unchanged if its cluster is empty. Integer
    arithmetic makes the result independent of row order and partitioning. Iteration stops early
    once the centroids converge.

    Vectors that are null, contain a null or do not have exactly ``dimensions`` elements are
    dropped. Duplicate rows count separately. During initialization, null ids sort last and equal
    ids are ordered by vector. With fewer than ``cluster_count`` vectors there are as many clusters
    as vectors, so empty input produces none. Other columns are ignored.

    Raises:
        OverflowError: A vector is so large that a squared distance might overflow 64 bits.
    """
    spark = embeddings.sparkSession
    vectors = _filter_valid_embeddings(embeddings, dimensions)
    centroids = prev_centroids = _init_centroids(vectors, cluster_count, seed)
    if not len(centroids):
        return _summarize_clusters(
            spark.createDataFrame([], _MEMBERS_SCHEMA), centroids
        )
    _validate_vector_norms(vectors)

    blocks = vectors.mapInArrow(
        partial(_pack_blocks, dimensions=dimensions), _BLOCK_SCHEMA
    )
    totals = np.zeros((len(centroids), 1 + dimensions), object)
    for iteration in range(rounds):
        centroids_bc = spark.sparkContext.broadcast(
            Centroids.at(centroids, prev_centroids)
        )
        next_blocks = blocks.mapInArrow(
            partial(_run_kmeans_step, shared=centroids_bc, is_first=iteration == 0),
            _BLOCK_SCHEMA,
        )
        # Caching preserves lineage, so lost blocks are recomputed from the last checkpoint table.
        should_checkpoint = (iteration + 1) % _ROUNDS_PER_CHECKPOINT == 0
        next_blocks = (
            as_table(next_blocks, "cluster-blocks")
            if should_checkpoint
            else next_blocks.persist()
        )
        _add_changes(totals, next_blocks)
        blocks.unpersist()
        counts, sums = totals[:, :1], totals[:, 1:]
        means = np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
            np.int64
        )
        blocks, centroids, prev_centroids = next_blocks, means, centroids
        if np.array_equal(centroids, prev_centroids):
            break

    centroids_bc = spark.sparkContext.broadcast(Centroids.at(centroids, prev_centroids))
    members = as_table(
        blocks.mapInArrow(partial(_members, shared=centroids_bc), _MEMBERS_SCHEMA),
        "members",
    )
    blocks.unpersist()
    return _summarize_clusters(members, centroids)


def assign_clusters(embeddings: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign new vectors to the nearest fitted cluster and return ``vec_id, cluster, distance``.

    ``clusters`` is :attr:`Clustering.clusters` or a subset of its rows; cluster ids are preserved.
    Centroids are not updated and vectors are not shuffled. Ties, invalid rows and oversized norms
    are handled as in :func:`cluster_embeddings`. The result is empty if ``clusters`` is empty.
    """
    spark = embeddings.sparkSession
    if not (cluster_rows := sorted(clusters.select("cluster", "centroid").collect())):
        return spark.createDataFrame([], _MEMBERS_SCHEMA)
    cluster_ids, centroids = map(np.array, zip(*cluster_rows))
    vectors = _filter_valid_embeddings(embeddings, centroids.shape[1])
    _validate_vector_norms(vectors)
    centroids_bc = spark.sparkContext.broadcast(Centroids.at(centroids, centroids))
    blocks = vectors.mapInArrow(
        partial(_pack_blocks, dimensions=centroids.shape[1]), _BLOCK_SCHEMA
    )
    members = blocks.mapInArrow(partial(_members, shared=centroids_bc), _MEMBERS_SCHEMA)
    return members.withColumn(
        "cluster", expr(f"array({', '.join(map(str, cluster_ids))})[cluster]")
    )


def _filter_valid_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<bigint>) AS embedding"
    ).filter(f"size(embedding) = {dimensions} AND {IS_FINITE}")


def _init_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    sort_key = expr(f"sha2(concat('{seed}:', string(vec_id)), 256)")
    sample = vectors.orderBy(sort_key.asc_nulls_last(), "embedding").limit(count)
    return np.array([row.embedding for row in sample.collect()], np.int64)


def _validate_vector_norms(vectors: DataFrame) -> None:
    norm_expr = (
        "sqrt(aggregate(embedding, 0D, (total, entry) -> total + pow(entry, 2)))"
    )
    if (
        invalid_row := vectors.filter(f"{norm_expr} > {_MAX_VECTOR_NORM}")
        .select("vec_id")
        .first()
    ):
        raise OverflowError(
            f"vector {invalid_row.vec_id} is longer than {_MAX_VECTOR_NORM}; scale it down"
        )


def _add_changes(totals: np.ndarray, blocks: DataFrame) -> None:
    """Update per-cluster counts and sums in place, using Python integers to avoid overflow."""
    changes = blocks.selectExpr("explode(changes) AS change").selectExpr(
        "change[0] AS cluster",
        f"posexplode(slice(change, 2, {totals.shape[1]})) AS (place, added)",
    )
    deltas = changes.groupBy("cluster", "place").agg(
        *columns("sum(CAST(added AS decimal(28)))")
    )
    for cluster, index, delta in zip(*deltas.toArrow().to_pydict().values()):
        totals[cluster, index] += int(delta)


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> Clustering:
    cluster_stats = members.groupBy("cluster").agg(
        *columns("count(*) AS size", "sum(CAST(distance AS decimal(28))) AS inertia")
    )
    centroids_df = members.sparkSession.createDataFrame(
        list(enumerate(centroids.tolist())), _CENTROIDS_SCHEMA
    )
    clusters = centroids_df.join(cluster_stats, "cluster", "left").fillna(
        0, ["size", "inertia"]
    )
    return Clustering(members, as_table(clusters, "clusters"))


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _VECTORS_PER_BLOCK):
            chunk = batch.slice(offset, _VECTORS_PER_BLOCK)
            vectors = as_matrix(chunk["embedding"], dimensions)
            downcast_vectors = vectors.astype(
                np.min_scalar_type(-1 - np.abs(vectors).max())
            )
            yield _block(
                chunk["vec_id"],
                downcast_vectors,
                Bounds.unknown(len(chunk)),
                vectors[:0],
            )


def _run_kmeans_step(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, is_first: bool
) -> Iterator[pa.RecordBatch]:
    for vec_ids, vectors, old_bounds in _unpack_blocks(batches, shared.value):
        new_bounds = reassign_clusters(vectors, old_bounds, shared.value)
        added_idx = np.flatnonzero(
            is_first | (new_bounds.nearest != old_bounds.nearest)
        )
        removed_idx = added_idx[:0] if is_first else added_idx
        signs = np.repeat([1, -1], [len(added_idx), len(removed_idx)])[:, None]
        deltas = np.hstack(
            [signs, signs * vectors[np.concatenate([added_idx, removed_idx])]]
        )
        cluster_ids = np.concatenate(
            [new_bounds.nearest[added_idx], old_bounds.nearest[removed_idx]]
        )
        order = np.argsort(cluster_ids)
        starts = run_starts(cluster_ids[order])
        changes = np.column_stack(
            [cluster_ids[order[starts]], np.add.reduceat(deltas[order], starts)]
        )
        yield _block(vec_ids, vectors, new_bounds, changes)


def _members(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for vec_ids, vectors, bounds in _unpack_blocks(batches, shared.value):
        nearest = reassign_clusters(vectors, bounds, shared.value).nearest
        distance = squared_distances(vectors, shared.value.points[nearest])
        yield pa.record_batch(
            {"vec_id": vec_ids, "cluster": nearest, "distance": distance}
        )


def _block(
    vec_ids: pa.Array, vectors: np.ndarray, bounds: Bounds, changes: np.ndarray
) -> pa.RecordBatch:
    def wrap_in_list(values: pa.Array | np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    return pa.record_batch(
        {
            "vec_ids": wrap_in_list(vec_ids),
            "entries": pa.array([vectors.tobytes()]),
            **{name: wrap_in_list(values) for name, values in bounds._asdict().items()},
            "changes": wrap_in_list(as_lists(changes)),
        }
    )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], centroids: Centroids
) -> Iterator[tuple[pa.Array, np.ndarray, Bounds]]:
    """Yield each block's ids, vectors and bounds. Vectors use the smallest dtype that fits."""
    dimensions = centroids.points.shape[1]
    for batch in batches:
        for row in range(len(batch)):
            vec_ids = batch["vec_ids"][row].values
            buffer = batch["entries"][row].as_buffer()
            itemsize = len(buffer) // (len(vec_ids) * dimensions)
            bounds = Bounds(
                *(batch[name][row].values.to_numpy() for name in Bounds._fields)
            )
            yield vec_ids, np.frombuffer(buffer, f"i{itemsize}").reshape(
                -1, dimensions
            ), bounds
