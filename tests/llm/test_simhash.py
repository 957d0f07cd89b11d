"""Tests that SimHash fingerprints and clusters match a brute-force, all-pairs reference."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    PROPERTY_TEST_SETTINGS,
    collect_row_counts,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from warmtrail.llm import queries
from warmtrail.llm.hamming import find_close_pairs, hamming_links
from warmtrail.llm.simhash import drop_near_duplicates, near_duplicates
from warmtrail.operators.graphs import connected_components

SET_BITS = st.frozensets(st.sampled_from([0, 1, 7, 31, 32, 62, 63]))
ORIGINAL_WORDS = generate_text("original", 300).split()
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (n, " ".join([*ORIGINAL_WORDS[: n * 3], "edit", *ORIGINAL_WORDS[n * 3 :]]))
        for n in range(80)
    ),
    (100, "two\twords"),
    (101, "É"),
    (102, "é"),
]


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_fingerprint_groups(fingerprints):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= 2 and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {value: min(members) for value, members in groups.items()}


def reference_simhash_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    roots = reference_fingerprint_groups(value for _, value in doc_fingerprints)
    component_ids = {}
    for doc_id, value in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        component_ids.setdefault(roots[value], doc_id)
    return [
        (doc_id, f"{value:016x}", component_ids.get(roots[value]))
        for doc_id, value in doc_fingerprints
    ]


@PROPERTY_TEST_SETTINGS
@given(st.lists(st.sets(SET_BITS, min_size=1), min_size=1), st.integers(0, 3))
def test_trie_join_finds_each_close_pair_once_per_bucket(buckets, max_distance):
    members = sorted(
        (bucket_index, sum(1 << bit for bit in bits))
        for bucket_index, bucket in enumerate(buckets)
        for bits in bucket
    )
    fingerprints = np.array([value for _, value in members], np.uint64)
    bucket_starts = np.cumsum([0, *map(len, buckets[:-1])])
    pairs = [
        pair
        for batch in find_close_pairs(fingerprints, bucket_starts, max_distance)
        for pair in zip(*batch)
    ]
    assert sorted(map(sorted, pairs)) == [
        [i, j]
        for (i, left), (j, right) in combinations(enumerate(members), 2)
        if left[0] == right[0] and (left[1] ^ right[1]).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("bucket_size", [40, 2**16])
def test_splitting_oversized_buckets_preserves_connected_components(spark, bucket_size):
    rng = Random(6)
    flipped_bits = (rng.sample(range(64), rng.randint(3, 4)) for _ in range(900))
    fingerprints = {sum(1 << bit for bit in bits) - 2**63 for bits in flipped_bits}
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    components_df = connected_components(hamming_links(df, 2, bucket_size))
    expected = {
        node: root
        for node, root in reference_fingerprint_groups(fingerprints).items()
        if node != root
    }
    assert dict(components_df.collect()) == expected and len(expected) > 300


def test_clusters_match_reference_on_edge_case_rows_and_near_duplicates(spark):
    clusters_df = near_duplicates(documents(spark, ROWS))
    actual = collect_row_counts(
        clusters_df, "doc_id", "lpad(lower(hex(fingerprint)), 16, '0')", "component_id"
    )
    assert actual == Counter(reference_simhash_clusters(ROWS))


def test_keeps_exactly_one_row_per_cluster(spark):
    df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.dtypes == df.dtypes
    roots = reference_fingerprint_groups(fingerprint(text) for _, text in ROWS)
    expected = {
        (component_id, roots[int(value, 16)])
        for _, value, component_id in reference_simhash_clusters(ROWS)
    }
    actual = Counter(
        (row.doc_id, roots[fingerprint(row.text)]) for row in deduped_df.collect()
    )
    assert actual == Counter(expected)


def test_sample_matches_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(queries.near_copies(spark, sample_dir)) == Counter(
        reference_simhash_clusters(rows)
    )
