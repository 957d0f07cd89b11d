"""Find near-duplicate documents by exact Jaccard similarity of their word n-gram sets.

The first pass finds the distinct candidate sets, the second materializes their shingles, and
:mod:`.set_join` joins them. Texts are shuffled only if the candidate keys cannot be broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from warmtrail.functions.sql import columns
from warmtrail.llm.batches import run_starts, slice_text_batches
from warmtrail.llm.rows import TEXT, first_per_key, row_key
from warmtrail.llm.set_join import BITMAP_COLUMNS, OrderedSets, build_bitmap, order_sets
from warmtrail.llm.shingles import build_shingle_sets
from warmtrail.operators.joins import lookup_join, prefiltered_lookup_join
from warmtrail.sources.scratch import as_table

# Shingling more text at once lowers the proportion of distinct words.
_SLICE_BYTES = 2**20

# Minimum number of hash ranges per shingle by which a similar set is allowed to differ.
_RANGES_PER_DIFFERENCE = 1.25

_HASH_LIST_TYPE = pa.list_(pa.int64())
_PROFILE_SCHEMA = pa.schema(
    {
        "row_key": pa.binary(),
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "is_first": pa.bool_(),
        "differences": pa.int64(),
        "signatures": _HASH_LIST_TYPE,
    }
)
_SET_SCHEMA = pa.schema(
    {"set_id": pa.int64(), "shingles": _HASH_LIST_TYPE}
    | dict.fromkeys(BITMAP_COLUMNS, pa.int64())
)


class SimilarSets(NamedTuple):
    """The result of :func:`jaccard_links`.

    Attributes:
        members: ``doc_id, n_shingles, set_id`` for every document. Documents with identical sets
            share a ``set_id``, which may be null for a document with no match.
        links: ``left_id, right_id, overlap, union_size`` for each linked pair of distinct sets.
    """

    members: DataFrame
    links: DataFrame


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragments: int = 4,
) -> DataFrame:
    """Cluster similar documents and return ``doc_id, n_shingles, component_id`` for each.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its set
    of ``shingle_words``-word shingles; a shorter text forms a single shingle. Two documents are
    linked if their Jaccard similarity is at least ``threshold``. The comparison uses integer
    arithmetic, so pairs exactly at the threshold are included. ``component_id`` is the smallest
    document id in the connected component. Shingles are identified by 64-bit hashes.

    Null or blank texts have an empty set and no links. Texts are never truncated, and every input
    row produces an output row. Rows with the same id are linked only if their texts are similar,
    and a component with only null ids has a null ``component_id``. Empty input returns no rows.
    Other columns are ignored.

    Args:
        fragments: Number of partitions of the global shingle ordering. Does not affect the result.
    """
    members, ordered_sets = _deduplicate_sets(
        documents, shingle_words, threshold, fragments
    )
    with_roots = lookup_join(members, ordered_sets.components(), ["set_id"]).selectExpr(
        "doc_id", "n_shingles", "coalesce(root, set_id) AS root"
    )
    with_roots = as_table(with_roots, "similar-documents")
    clustered = with_roots.where("root IS NOT NULL")
    component_ids = clustered.groupBy("root").agg(
        *columns("min(doc_id) AS component_id")
    )
    singletons = with_roots.where("root IS NULL").select(
        "doc_id", "n_shingles", "doc_id"
    )
    return (
        lookup_join(clustered, component_ids, ["root"], "inner")
        .drop("root")
        .union(singletons)
    )


def jaccard_links(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    fragments: int = 4,
) -> SimilarSets:
    """Return all similarity links, handling edge cases as :func:`jaccard_components` does.

    Exact duplicates share one set and generate no pairs. Large clusters of near-duplicates generate
    very many links, so prefer the components unless the individual links are needed.
    """
    members, ordered_sets = _deduplicate_sets(
        documents, shingle_words, threshold, fragments
    )
    return SimilarSets(members, ordered_sets.links())


def count_links(similar_sets: SimilarSets) -> DataFrame:
    """Count each document's direct links to other rows, returning ``doc_id, n_shingles, n_links``.

    Exact duplicates, including repeated rows, count as linked. Their counts come from the group
    size, so their pairs are never materialized. Documents without words have no links.
    """
    members = as_table(similar_sets.members, "set-members")
    candidates = members.where("set_id IS NOT NULL")
    member_counts = as_table(candidates.groupBy("set_id").count(), "set-copies")
    edges = similar_sets.links.selectExpr(
        "stack(2, left_id, right_id, right_id, left_id)"
    )
    neighbors = lookup_join(
        as_table(edges.toDF("own_id", "set_id"), "link-ends"), member_counts, ["set_id"]
    )
    link_counts = member_counts.selectExpr("set_id", "count - 1 AS count").union(
        neighbors.drop("set_id")
    )
    totals = as_table(
        link_counts.groupBy("set_id").agg(*columns("sum(count) AS n_links")), "links"
    )
    singletons = members.where("set_id IS NULL").selectExpr(
        "doc_id", "n_shingles", "0L"
    )
    return (
        lookup_join(candidates, totals, ["set_id"], "inner")
        .drop("set_id")
        .union(singletons)
    )


def _deduplicate_sets(
    documents: DataFrame, width: int, threshold: float, fragments: int
) -> tuple[DataFrame, OrderedSets]:
    """Return every document with its ``set_id``, along with the distinct candidate sets."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    threshold_ratio = Fraction(threshold).limit_denominator()
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    texts = texts.selectExpr(f"{row_key(texts)} AS row_key", "*")
    signature_fn = partial(_compute_signatures, width=width, threshold=threshold_ratio)
    profiles = texts.mapInArrow(signature_fn, from_arrow_schema(_PROFILE_SCHEMA))
    profiles = as_table(
        profiles.selectExpr("*", "monotonically_increasing_id() AS id"), "profiles"
    )

    agg_exprs = columns("min(id) AS set_id", "min(row_key) AS row_key")
    set_ids = as_table(
        _filter_candidate_sets(profiles).groupBy("digest").agg(*agg_exprs), "set-ids"
    )
    candidates = prefiltered_lookup_join(
        texts, set_ids.drop("digest"), ["row_key"], "inner"
    ).select("set_id", "text")
    sets = candidates.mapInArrow(
        partial(_build_shingle_sets, width=width), from_arrow_schema(_SET_SCHEMA)
    )
    sets = as_table(first_per_key(sets, "set_id", "set_id"), "sets")

    doc_profiles = profiles.where("is_first").select("doc_id", "n_shingles", "digest")
    members = lookup_join(doc_profiles, set_ids.drop("row_key"), ["digest"]).drop(
        "digest"
    )
    return members, order_sets(sets, threshold_ratio, fragments)


def _filter_candidate_sets(profiles: DataFrame) -> DataFrame:
    """Drop empty sets and sets with more unshared signatures than allowed differences."""
    unshared_counts = (
        profiles.selectExpr("id", "explode(signatures) AS signature")
        .groupBy("signature")
        .agg(*columns("count(*) AS holders", "min(id) AS id"))
        .where("holders = 1")
        .groupBy("id")
        .agg(*columns("count(*) AS lone_count"))
    )
    with_counts = (
        profiles.drop("signatures")
        .where("n_shingles > 0")
        .join(unshared_counts, "id", "left")
    )
    return with_counts.where("coalesce(lone_count, 0) <= differences")


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Partition each set into equal-width hash ranges and sum each range into a *signature*.

    A shingle present in only one of two sets changes one signature, so similar sets share all but
    at most ``differences`` signatures. Two sets are compared using the range count of the smaller
    one, so each set emits one row per range count that a potential match could require.
    """

    def max_differences(size: int) -> int:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    def range_bits(size: int) -> int:
        return math.ceil(
            math.log2(_RANGES_PER_DIFFERENCE * (max_differences(size) + 1))
        )

    for batch in slice_text_batches(batches, "text", _SLICE_BYTES):
        rows = []
        keys = zip(batch["row_key"].to_pylist(), batch["doc_id"].to_pylist())
        for key, shingles in zip(keys, build_shingle_sets(batch["text"], width)):
            size, digest = len(shingles), xxh3_128_digest(shingles)
            min_match_size = -(-size * threshold.numerator // threshold.denominator)
            max_bits = range_bits(size)
            for bits in range(range_bits(min_match_size), max_bits + 1):
                range_sums = np.add.reduceat(
                    shingles, run_starts(shingles >> (64 - bits))
                )
                signatures = range_sums.view(np.int64) ^ bits
                rows.append(
                    (
                        *key,
                        size,
                        digest,
                        bits == max_bits,
                        max_differences(size),
                        signatures,
                    )
                )
        yield pa.record_batch(list(zip(*rows)), _PROFILE_SCHEMA)


def _build_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "text", _SLICE_BYTES):
        sets = build_shingle_sets(batch["text"], width)
        shingles = [shingle_set.view(np.int64) for shingle_set in sets]
        bitmap_words = np.column_stack(
            [build_bitmap(shingle_set) for shingle_set in sets]
        )
        yield pa.record_batch([batch["set_id"], shingles, *bitmap_words], _SET_SCHEMA)
