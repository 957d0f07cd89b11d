"""Approximate nearest neighbours by interests, at a cost that is linear in the number of clients.

Clients are sorted several times by their top categories, each time with different random category
weights: a weighted MinHash, used as in an LSH forest (Bawa et al., 2005). Similar clients end up
close together in most orderings. Each ordering is split into equal-sized blocks, which avoids skew
even when many clients are identical, and an exact nearest-neighbour search runs within each block.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from warmtrail.functions.sql import columns
from warmtrail.operators.matrices import as_matrix
from warmtrail.operators.ordering import with_global_row_number
from warmtrail.parameters import CATEGORY_COUNT

# Number of top categories encoded in a client's sort key.
_KEY_LENGTH = 8

# Totals are raised to this power before the random weighting, so that top categories dominate.
_WEIGHT_EXPONENT = 4

_KEYED_SCHEMA = "client_id string, ordering int, key binary, slots array<smallint>, weights array<double>"
_MATCHES_SCHEMA = (
    "client_id string, matches array<struct<similarity: double, neighbor_id: string>>"
)


def similar_clients(
    vectors: DataFrame,
    count: int = 5,
    orderings: int = 6,
    block_size: int = 512,
    category_count: int = CATEGORY_COUNT,
    seed: int = 0,
) -> DataFrame:
    """Return ``count`` neighbours per client as ``client_id, place, neighbor_id, similarity``.

    ``similarity`` is the exact cosine similarity of the two clients' positive category totals;
    clients without any are excluded. More ``orderings`` or a larger ``block_size`` improve recall.
    """
    if block_size <= count:
        raise ValueError(
            "a block must hold more clients than the number of neighbours wanted"
        )
    odds = 1 / np.random.default_rng(seed).exponential(size=(orderings, category_count))
    keyed = vectors.select("client_id", "features").mapInArrow(
        partial(_key, odds=odds), _KEYED_SCHEMA
    )
    ranked, row_count = with_global_row_number(keyed, "ordering", "key", "client_id")

    n_clients = max(row_count // orderings, 1)
    block_expr = f"(place - 1) % {n_clients} * {max(n_clients // block_size, 1)} DIV {n_clients} AS block"

    def find_neighbors(block: pa.Table) -> pa.Table:
        return _find_block_neighbors(block, count, category_count)

    top_k_expr = f"slice(sort_array(array_distinct(flatten(collect_list(matches))), false), 1, {count})"
    return (
        ranked.selectExpr("*", block_expr)
        .groupBy("ordering", "block")
        .applyInArrow(find_neighbors, _MATCHES_SCHEMA)
        .groupBy("client_id")
        .agg(*columns(f"{top_k_expr} AS best"))
        .selectExpr("client_id", "posexplode(best) AS (pos, match)")
        .selectExpr(
            "client_id", "pos + 1 AS place", "match.neighbor_id", "match.similarity"
        )
    )


def _key(
    batches: Iterable[pa.RecordBatch], odds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each client's sort key and sparse L2-normalized profile, once per ordering."""
    for batch in batches:
        totals = np.maximum(as_matrix(batch["features"], odds.shape[1] + 1)[:, 1:], 0)
        is_active = totals.any(axis=1)
        profiles = totals[is_active] / totals[is_active].max(axis=1, keepdims=True)
        profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)

        row_indices, slots = np.nonzero(profiles)
        offsets = np.searchsorted(row_indices, np.arange(len(profiles) + 1)).astype(
            np.int32
        )
        for ordering, category_weights in enumerate(odds):
            yield pa.record_batch(
                {
                    "client_id": batch["client_id"].filter(is_active),
                    "ordering": np.full(len(profiles), ordering, dtype=np.int32),
                    "key": _encode_top_slots(
                        profiles**_WEIGHT_EXPONENT * category_weights
                    ),
                    "slots": pa.ListArray.from_arrays(offsets, slots.astype(np.int16)),
                    "weights": pa.ListArray.from_arrays(
                        offsets, profiles[row_indices, slots]
                    ),
                }
            )


def _encode_top_slots(weights: np.ndarray) -> pa.Array:
    """Encode each row's top slots, by descending weight, as a lexicographic binary sort key."""
    top_slots = np.argsort(-weights, axis=1)[:, :_KEY_LENGTH]
    is_positive = np.take_along_axis(weights, top_slots, axis=1) > 0
    keys = np.where(is_positive, top_slots + 1, 0).astype(">u2")
    return pa.array([key.tobytes() for key in keys], pa.binary())


def _find_block_neighbors(block: pa.Table, count: int, category_count: int) -> pa.Table:
    """Return the ``count`` nearest neighbours of each client within one block."""
    [batch] = block.combine_chunks().to_batches()
    ids = batch["client_id"]
    slots = batch["slots"]
    weights = batch["weights"]
    profiles = np.zeros((len(ids), category_count))
    row_indices = np.repeat(np.arange(len(ids)), slots.value_lengths().to_numpy())
    profiles[row_indices, slots.flatten().to_numpy()] = weights.flatten().to_numpy()

    similarities = profiles @ profiles.T
    np.fill_diagonal(similarities, -1)
    count = min(count, len(ids) - 1)
    top_indices = np.argpartition(-similarities, count, axis=1)[:, :count]
    # Recompute with a fixed summation order, so a pair's similarity is bit-identical across blocks.
    top_similarities = (
        (profiles[:, np.newaxis, :] * profiles[top_indices]).sum(axis=2).clip(max=1)
    )
    pairs = pa.StructArray.from_arrays(
        [top_similarities.ravel(), ids.take(top_indices.ravel())],
        names=["similarity", "neighbor_id"],
    )
    offsets = np.arange(len(ids) + 1, dtype=np.int32) * count
    return pa.table(
        {"client_id": ids, "matches": pa.ListArray.from_arrays(offsets, pairs)}
    )
