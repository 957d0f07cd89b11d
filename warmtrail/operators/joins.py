"""Many-to-one joins that handle skewed join keys.

In all of them, ``table`` has one row per key, or at most a few, and ``how`` is ``inner``, ``left``,
``semi`` or ``anti``.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from warmtrail.functions.sql import Sql, identifier, is_one_of
from warmtrail.operators.sieve import BloomFilterSplit, split_by_bloom_filter
from warmtrail.operators.sizing import NESTED_TYPES, estimate_total_bytes
from warmtrail.operators.skew import hot_rows, hottest_keys, key_hash, estimate_hot_keys
from warmtrail.session import session_settings
from warmtrail.sources.scratch import checkpoint

BROADCAST_LIMIT_SETTING = "spark.warmtrail.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20

FEW_KEYS_SETTING = "spark.warmtrail.fewKeysLimitBytes"
DEFAULT_FEW_KEYS_LIMIT = 64 * 2**10


def join_one(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sample_by: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``table`` of any size, salting the hot keys in ``facts``.

    Fact rows with a hot key are salted by content hash, so task retries are deterministic.
    The matching ``table`` row is replicated once per salt.

    ``facts`` is read twice. With ``sample_by``, the first pass reads only the sample used by
    :func:`.skew.estimate_hot_keys`. Sampling affects which keys are salted, but not the result.
    """
    hot_keys = _find_hot_keys(facts, on, sample_by)
    return _join_salted(_salt_facts(facts, hot_keys, on), table, hot_keys, on, how)


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
    sample_by: str | None = None,
) -> DataFrame:
    """Join ``facts`` to a flat lookup ``table``, broadcasting small tables to avoid a shuffle.

    The table size is estimated unless ``table_bytes`` is given. Falls back to :func:`join_one`
    if the size exceeds the session's ``spark.warmtrail.broadcastLimitBytes``.
    """
    if fits_broadcast(
        table, estimate_broadcast_bytes(table) if table_bytes is None else table_bytes
    ):
        return facts.join(broadcast(table), list(on), how)
    return join_one(facts, table, on, how, sample_by)


def prefiltered_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Prefilter ``facts`` before :func:`join_one`. Suited to wide rows where only some match.

    If the table's keys or a Bloom filter of them (see :mod:`.sieve`) can be broadcast, fact rows
    known to have no match skip the shuffle.
    """
    keys = table.select(*on)
    if (split := _split_by_keys(facts, keys, estimate_broadcast_bytes(keys))) is None:
        return join_one(facts, table, on, how)
    joined = join_one(split.possible, table, on, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(split.ruled_out, allowMissingColumns=True)


def prefiltered_lookup_join(
    facts: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like :func:`lookup_join`, but fall back to :func:`prefiltered_join` for large tables."""
    if fits_broadcast(table, estimate_broadcast_bytes(table)):
        return facts.join(broadcast(table), list(on), how)
    return prefiltered_join(facts, table, on, how)


def prefilter_by_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop fact rows that do not match ``keys``, as far as is possible without a shuffle.

    ``keys`` has a single column of distinct values. A small key set (see
    :func:`collect_keys_if_small`) becomes a predicate that prunes buckets and row groups. Larger
    sets are broadcast, either directly or as a Bloom filter (see :mod:`.sieve`). If neither fits,
    ``facts`` is returned unchanged, to be joined after the shuffle the caller needs anyway.
    """
    (key_col,), size = keys.columns, estimate_broadcast_bytes(keys)
    if (values := collect_keys_if_small(keys, size)) is not None:
        return facts.filter(is_one_of(identifier(key_col), values))
    return (
        facts
        if (split := _split_by_keys(facts, keys, size)) is None
        else split.possible
    )


def collect_keys_if_small(keys: DataFrame, size: int | None = None) -> list | None:
    """Collect a one-column table's values if it fits ``spark.warmtrail.fewKeysLimitBytes``."""
    limit = int(
        keys.sparkSession.conf.get(FEW_KEYS_SETTING, str(DEFAULT_FEW_KEYS_LIMIT))
    )
    if (estimate_broadcast_bytes(keys) if size is None else size) > limit:
        return None
    return sorted(value for (value,) in keys.dropna().collect())


def prepare_lookup_join(
    facts: DataFrame, on: Sequence[str], how: str, table_bytes: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`lookup_join` of ``facts`` against tables of size ``table_bytes``.

    If the tables are too large to broadcast, the facts are salted, partitioned and sorted once.
    Each join then shuffles only its lookup table.
    """
    if fits_broadcast(facts, table_bytes):
        return lambda table: facts.join(broadcast(table), list(on), how)
    hot_keys = _find_hot_keys(facts, on)
    salted_facts = (
        _salt_facts(facts, hot_keys, on)
        .repartition(*on, "_salt")
        .sortWithinPartitions(*on, "_salt")
    )
    # Disable AQE because checkpointing an adaptive plan loses its output partitioning.
    with session_settings(facts.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        salted_facts = checkpoint(salted_facts)
    return lambda table: _join_salted(salted_facts, table, hot_keys, on, how)


def estimate_broadcast_bytes(table: DataFrame) -> int:
    """Estimate the memory needed to broadcast a flat table, in bytes."""
    for name, dtype in table.dtypes:
        if dtype.startswith(NESTED_TYPES):
            raise TypeError(f"cannot measure the nested column {name}")
    return estimate_total_bytes(table)


def fits_broadcast(df: DataFrame, size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast limit of the DataFrame's session."""
    return size <= _broadcast_limit(df)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _split_by_keys(
    facts: DataFrame, keys: DataFrame, size: int
) -> BloomFilterSplit | None:
    if not fits_broadcast(keys, size):
        return split_by_bloom_filter(facts, keys, _broadcast_limit(keys))
    return BloomFilterSplit(
        *(facts.join(broadcast(keys), keys.columns, how) for how in ("semi", "anti"))
    )


def _find_hot_keys(
    facts: DataFrame, on: Sequence[str], sample_by: str | None = None
) -> DataFrame:
    """Collect the hot keys once so both sides of the join use the same list.

    The result is small: fewer than four narrow rows per shuffle partition.
    """
    if sample_by:
        hot_keys = estimate_hot_keys(facts, on, sample_by)
    else:
        hot_keys = hottest_keys(facts, on, hot_rows(facts))
    records = [row.asDict() for row in hot_keys.collect()]
    records_expr = f"from_json('{json.dumps(records)}', 'array<struct<_key: bigint, _portions: int>>')"
    literal_df = facts.sparkSession.sql(f"SELECT inline({records_expr})")
    return broadcast(literal_df if records else literal_df.limit(0))


def _salt_facts(facts: DataFrame, hot_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    hash_cols = ", ".join(
        identifier(name) for name, dtype in facts.dtypes if "map<" not in dtype
    )
    return _with_salt(
        facts, hot_keys, on, f"pmod(hash({hash_cols}), coalesce(_portions, 1))"
    )


def _join_salted(
    salted_facts: DataFrame,
    table: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    how: str,
) -> DataFrame:
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a salted join cannot be {how!r}")
    replicated_table = _with_salt(
        table, hot_keys, on, "explode(sequence(0, coalesce(_portions, 1) - 1))"
    )
    return salted_facts.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], salt: Sql
) -> DataFrame:
    keyed = df.selectExpr("*", f"{key_hash(on)} AS _key")
    joined = keyed.join(hot_keys, "_key", "left")
    return joined.selectExpr("* EXCEPT (_key, _portions)", f"{salt} AS _salt")
