"""Link 64-bit fingerprints within a given Hamming distance, using a self-join of binary tries.

Two fingerprints within ``max_distance`` match in at least one of any ``max_distance + 1`` disjoint
bit blocks. Each fingerprint is therefore assigned to one bucket per block, and each bucket's trie
is joined with itself.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from warmtrail.functions.sql import Sql
from warmtrail.llm.batches import group_by_shard, run_starts
from warmtrail.operators.graphs import union_components
from warmtrail.operators.joins import lookup_join
from warmtrail.sources.scratch import as_table

_BUCKET_COLUMNS = ["mask", "agreed"]
_PAIR_BATCH_SIZE = 2**17


def hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 2**16
) -> DataFrame:
    """Return ``node, parent`` edges connecting all ``fingerprint`` values within ``max_distance``.

    The values must be distinct. Each task reduces its matching pairs to a spanning forest before
    emitting them. Buckets larger than ``bucket_size`` are split again on their unmasked bits,
    without losing any pairs.
    """
    buckets = _build_bounded_buckets(
        fingerprints, max_distance, max(bucket_size, 2**max_distance)
    )
    shard_count = fingerprints.count() * (max_distance + 1) // bucket_size
    shards = group_by_shard(
        reduce(DataFrame.unionByName, buckets), ", ".join(_BUCKET_COLUMNS), shard_count
    )
    return shards.applyInArrow(
        lambda shard: _link_shard(shard, max_distance), "node bigint, parent bigint"
    )


def find_close_pairs(
    fingerprints: np.ndarray, bucket_starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``max_distance`` in each bucket.

    Each bucket's ``fingerprints`` must be sorted and distinct. A trie node is an index range from
    its first to its last leaf, and its path is the common bit prefix of those two. Nodes are
    traversed in pairs, and a pair is pruned once its paths differ in over ``max_distance`` bits.
    """
    count = len(fingerprints)
    split_keys = np.sort(
        _bit_length(fingerprints[:-1] ^ fingerprints[1:]) * count + np.arange(count - 1)
    )
    roots = np.stack([bucket_starts, np.append(bucket_starts[1:], count) - 1])
    stack = [(roots, roots)]
    while stack:
        left, right = stack.pop()
        heights = [
            _bit_length(fingerprints[first] ^ fingerprints[last])
            for first, last in (left, right)
        ]
        height = np.maximum(*heights)
        prefix_diff = (fingerprints[left[0]] ^ fingerprints[right[0]]) >> height.astype(
            np.uint64
        )
        within_distance = np.bitwise_count(prefix_diff) <= max_distance
        is_match = within_distance & (height == 0) & (left[0] != right[0])
        yield left[0, is_match], right[0, is_match]

        should_expand = within_distance & (height > 0)
        higher = np.where(heights[0] >= heights[1], left, right)[:, should_expand]
        lower = np.where(heights[0] >= heights[1], right, left)[:, should_expand]
        split_idx = (
            split_keys[
                np.searchsorted(split_keys, height[should_expand] * count + higher[0])
            ]
            % count
        )
        zero_child = np.stack([higher[0], split_idx])
        one_child = np.stack([split_idx + 1, higher[1]])
        is_self = higher[0] == lower[0]
        left = np.hstack([zero_child, one_child, zero_child[:, is_self]])
        right = np.hstack(
            [
                np.where(is_self, zero_child, lower),
                np.where(is_self, one_child, lower),
                one_child[:, is_self],
            ]
        )
        for offset in range(0, left.shape[1], _PAIR_BATCH_SIZE):
            batch_slice = slice(offset, offset + _PAIR_BATCH_SIZE)
            stack.append((left[:, batch_slice], right[:, batch_slice]))


def _build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield ``fingerprint, mask, agreed`` tables. Every matching pair shares at least one bucket."""
    members, masks = fingerprints.selectExpr("fingerprint", "0L AS mask"), [0]
    while True:
        extended_masks = ", ".join(
            f"{mask}L, {_extend_mask(mask, max_distance + 1)}" for mask in masks
        )
        members = members.selectExpr(
            "fingerprint", f"explode(map({extended_masks})[mask]) AS mask"
        )
        members = members.selectExpr("*", "fingerprint & mask AS agreed")
        oversized = as_table(
            members.groupBy(*_BUCKET_COLUMNS).count().filter(f"count > {max_size}"),
            "buckets",
        )
        masks = [mask for (mask,) in oversized.select("mask").distinct().collect()]
        if not masks:
            yield members
            return
        yield lookup_join(members, oversized, _BUCKET_COLUMNS, "anti")
        members = as_table(
            lookup_join(members, oversized, _BUCKET_COLUMNS, "semi"),
            "crowded-fingerprints",
        )


def _extend_mask(mask: int, block_count: int) -> Sql:
    """Split the unset bits into ``block_count`` disjoint blocks and OR ``mask`` with each."""
    unset_bits = np.array([bit for bit in range(64) if not mask >> bit & 1], np.int64)
    blocks = np.array_split(np.int64(1) << unset_bits, block_count)
    return f"array({', '.join(f'{mask | int(block.sum())}L' for block in blocks)})"


def _link_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    fingerprints, mask, masked_bits = (
        shard[name].to_numpy() for name in ("fingerprint", *_BUCKET_COLUMNS)
    )
    order = np.lexsort((fingerprints.view(np.uint64), masked_bits, mask))
    bucket_starts = np.union1d(run_starts(mask[order]), run_starts(masked_bits[order]))
    nodes, node_idx = np.unique(fingerprints[order], return_inverse=True)
    roots = np.arange(len(nodes))
    for left, right in find_close_pairs(
        fingerprints[order].view(np.uint64), bucket_starts, max_distance
    ):
        roots = union_components(roots, node_idx[left], node_idx[right])
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[children], "parent": nodes[roots[children]]})


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values).astype(np.int64)
