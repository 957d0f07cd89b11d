"""Mine frequent itemsets of categories that clients browse together.

MLlib's FP-growth cannot limit itemset size, so a few dozen bots that browse every category cause
a combinatorial explosion. This module uses level-wise Apriori instead: each task builds a client
bitmap per category and counts candidate support with bitwise ANDs, then Spark sums the counts.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from warmtrail.functions.sql import columns, literal
from warmtrail.operators.matrices import as_indicators, as_lists, as_matrix
from warmtrail.parameters import CATEGORY_COUNT
from warmtrail.sources.scratch import cached, checkpoint


def find_frequent_itemsets(
    vectors: DataFrame,
    max_size: int = 5,
    min_clients: int = 20,
    min_percent: float = 1.0,
    category_count: int = CATEGORY_COUNT,
) -> DataFrame:
    """Return ``bundle, bundle_size, client_count`` for frequent itemsets of size 2 to ``max_size``.

    An itemset is frequent if at least ``min_clients``, and ``min_percent`` of all clients, have a
    positive total in each of its categories. The counts are exact.

    The frequent itemsets of each size are broadcast to count the next size. Their number is bounded
    by the combinations of ``max_size - 1`` categories, regardless of the number of clients, so the
    broadcast is at most 31 MB with the defaults.
    """
    categories_expr = "filter(transform(features, (total, slot) -> IF(total > 0, slot, 0)), slot -> slot > 0)"
    with cached(vectors.selectExpr(f"{categories_expr} AS categories")) as baskets:
        min_support = float(max(min_clients, baskets.count() * min_percent / 100))
        previous_itemsets = np.arange(1, category_count + 1, dtype=np.int16).reshape(
            -1, 1
        )
        levels = []
        for size in range(2, max_size + 1):
            broadcast_itemsets = vectors.sparkSession.sparkContext.broadcast(
                np.unique(previous_itemsets, axis=0)
            )
            count_support = partial(
                _count_candidates,
                shared=broadcast_itemsets,
                category_count=category_count,
            )
            frequent_itemsets = checkpoint(
                baskets.mapInArrow(
                    count_support, "members array<smallint>, clients bigint"
                )
                .groupBy("members")
                .agg(*columns("sum(clients) AS client_count"))
                .filter(f"client_count >= {literal(min_support)}")
            )
            levels.append(frequent_itemsets)
            if size == max_size:
                break
            previous_itemsets = as_matrix(
                frequent_itemsets.select("members").toArrow()[0].combine_chunks(), size
            )
            if len(previous_itemsets) <= size:
                break
    return reduce(DataFrame.union, levels).selectExpr(
        "array_join(CAST(members AS array<string>), ',') AS bundle",
        "size(members) AS bundle_size",
        "client_count",
    )


def _count_candidates(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, category_count: int
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's support count for each candidate itemset, omitting zero counts."""
    blocks = [
        _pack_category_bitmaps(as_indicators(batch["categories"], category_count))
        for batch in batches
    ]
    if not blocks:
        return
    bitmaps = np.concatenate(blocks, axis=1)
    for candidates in _candidates(shared.value):
        prefix_bitmap = np.bitwise_and.reduce(bitmaps[candidates[0, :-2] - 1])
        suffix_chunks = np.array_split(
            candidates[:, -2:] - 1, len(candidates) // category_count + 1
        )
        intersections = (
            prefix_bitmap & bitmaps[chunk[:, 0]] & bitmaps[chunk[:, 1]]
            for chunk in suffix_chunks
        )
        counts = np.concatenate(
            [np.bitwise_count(bits).sum(1, np.int64) for bits in intersections]
        )
        if counts.any():
            has_support = counts > 0
            yield pa.record_batch(
                {
                    "members": as_lists(candidates[has_support]),
                    "clients": counts[has_support],
                }
            )


def _candidates(frequent_itemsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield candidates of the next size whose subsets are all in the sorted ``frequent_itemsets``.

    Candidates are grouped by common prefix, differing only in their last two items.
    """
    frequent_keys = _encode_sort_keys(frequent_itemsets)
    prefix_boundaries = (
        np.flatnonzero(np.diff(frequent_itemsets[:, :-1], axis=0).any(axis=1)) + 1
    )
    for prefix_group in np.split(frequent_itemsets, prefix_boundaries):
        left_idx, right_idx = np.triu_indices(len(prefix_group), k=1)
        candidates = np.column_stack(
            [prefix_group[left_idx], prefix_group[right_idx, -1]]
        )
        for drop_idx in range(frequent_itemsets.shape[1] - 1):
            subset_keys = _encode_sort_keys(np.delete(candidates, drop_idx, axis=1))
            candidates = candidates[
                frequent_keys.take(frequent_keys.searchsorted(subset_keys), mode="clip")
                == subset_keys
            ]
        if len(candidates):
            yield candidates


def _encode_sort_keys(itemsets: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(itemsets, ">i2").view(f"S{2 * itemsets.shape[1]}").ravel()
    )


def _pack_category_bitmaps(indicators: np.ndarray) -> np.ndarray:
    """Pack indicators into one row of 64-bit words per category, with one bit per client."""
    padded = np.pad(indicators, ((0, -len(indicators) % 64), (0, 0)))
    return np.ascontiguousarray(np.packbits(padded, axis=0).T).view(np.uint64)
