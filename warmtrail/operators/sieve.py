"""Prefilter rows without a shuffle when the key set is too large to broadcast.

A *split-block Bloom filter* is broadcast instead: a flat table of blocks, in which each key sets
one bit in every word of its block. This costs a few bits per key rather than about fifty bytes.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from warmtrail.functions.sql import columns
from warmtrail.operators.skew import key_hash
from warmtrail.sources.scratch import as_table

# Maps each word column of a block to the key's bit position within that word.
_BIT_POSITION_EXPRS = {
    f"_word_{index}": f"int(shiftright(_bits, {6 * index}) & 63)" for index in range(8)
}

# Memory used by one block in a broadcast hash table.
_BLOCK_BYTES = 128

# Keys per block, giving false positive rates of 1 in 1,000 and 1 in 3 respectively.
_FEWEST_KEYS, _MOST_KEYS = 32, 128


class BloomFilterSplit(NamedTuple):
    """All rows of a table, split in two without a shuffle.

    Attributes:
        possible: Every row with a matching key, plus any false positives.
        ruled_out: The remaining rows, which definitely do not match.
    """

    possible: DataFrame
    ruled_out: DataFrame


def split_by_bloom_filter(
    facts: DataFrame, keys: DataFrame, max_bytes: int
) -> BloomFilterSplit | None:
    """Split ``facts`` by a Bloom filter of at most ``max_bytes``; None if not selective enough."""
    key_count = keys.count()
    block_count = min(key_count // _FEWEST_KEYS + 1, max_bytes // _BLOCK_BYTES)
    if key_count >= block_count * _MOST_KEYS:
        return None
    word_exprs = (
        f"bit_or(shiftleft(1L, {position})) AS {word}"
        for word, position in _BIT_POSITION_EXPRS.items()
    )
    hashed_keys = (
        _with_bloom_hashes(keys, keys.columns, block_count)
        .select("_block", "_bits")
        .repartition("_block")
    )
    bloom_filter = as_table(
        hashed_keys.groupBy("_block").agg(*columns(*word_exprs)), "sieve"
    )

    joined = _with_bloom_hashes(facts, keys.columns, block_count).join(
        broadcast(bloom_filter), "_block", "left"
    )
    might_contain = " AND ".join(
        f"bit_get({word}, {position}) = 1"
        for word, position in _BIT_POSITION_EXPRS.items()
    )
    splits = (
        joined.filter(f"({might_contain}) {predicate}")
        for predicate in ("IS TRUE", "IS NOT TRUE")
    )
    return BloomFilterSplit(
        *(split.drop("_block", "_bits", *_BIT_POSITION_EXPRS) for split in splits)
    )


def _with_bloom_hashes(
    df: DataFrame, key_columns: Sequence[str], block_count: int
) -> DataFrame:
    # Keep the join key non-nullable, or Spark would recompute every key just for a null check.
    block = f"coalesce(pmod(_key, {block_count}), 0) AS _block"
    hashed = df.selectExpr("*", f"{key_hash(key_columns)} AS _key")
    return hashed.selectExpr("* EXCEPT (_key)", block, "xxhash64(_key) AS _bits")
