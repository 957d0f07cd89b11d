"""Build and probe a blocked Bloom filter with Spark.

A key sets one bit in each of the eight 64-bit words of one block, so a probe reads one cache line.
See Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from warmtrail.functions.sql import Sql, columns

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
_BIT_INDEX_WIDTH = 6


def build_filter(keys: DataFrame, bits_per_key: int, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter over the ``key`` column and return its blocks.

    The size is capped at ``max_bytes``; excess keys only raise the false positive rate.
    """
    block_count = max(
        min(keys.count() * bits_per_key // 8, max_bytes) // _BLOCK_BYTES, 1
    )
    bit_indices = (
        f"int(shiftrightunsigned(bits, {_BIT_INDEX_WIDTH * word}) & 63)"
        for word in range(_WORDS_PER_BLOCK)
    )
    populated_blocks = (
        keys.selectExpr(f"inline(array({_hash_to_block_and_bits('key', block_count)}))")
        .groupBy("block")
        .agg(
            *columns(
                *(f"bit_or(shiftleft(1L, {bit_index}))" for bit_index in bit_indices)
            )
        )
        .toArrow()
    )
    block_ids, *words = (column.to_numpy() for column in populated_blocks.columns)
    blocks = np.zeros((block_count, _WORDS_PER_BLOCK), np.int64)
    blocks[block_ids] = np.column_stack(words)
    return blocks


def might_contain(blocks: Broadcast, keys: Sql) -> Column:
    """Return a boolean per element of the ``keys`` array. False means definitely absent."""

    def probe(hashes: pa.Array) -> pa.Array:
        block_ids, bits = (field.to_numpy() for field in hashes.flatten().flatten())
        bit_indices = (
            bits[:, None] >> _BIT_INDEX_WIDTH * np.arange(_WORDS_PER_BLOCK)
        ) & 63
        is_match = ((blocks.value[block_ids] >> bit_indices) & 1).all(axis=1)
        offsets = hashes.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], is_match)

    hashes = expr(
        f"transform({keys}, key -> {_hash_to_block_and_bits('key', len(blocks.value))})"
    )
    return arrow_udf(probe, "array<boolean>")(hashes)


def _hash_to_block_and_bits(key: Sql, block_count: int) -> Sql:
    return f"struct(pmod(xxhash64({key}), {block_count}) AS block, xxhash64(1, {key}) AS bits)"
