"""Test that Jaccard links and connected components match a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    PROPERTY_TEST_SETTINGS,
    collect_row_counts,
    documents,
    generate_text,
    read_sample_rows,
)
from warmtrail.llm import queries, set_join
from warmtrail.llm.jaccard import jaccard_components, jaccard_links, count_links
from warmtrail.llm.set_join import BITMAP_COLUMNS, OrderedSets, order_sets
from warmtrail.llm.shingles import build_shingle_sets
from warmtrail.operators import joins
from warmtrail.session import session_settings


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def find_similar_pairs(shingle_sets, threshold_pct):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and threshold_pct * max(len(left), len(right)) <= 100 * min(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                yield i, j


def reference_jaccard_components(rows, width, threshold_pct):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in find_similar_pairs(shingle_sets, threshold_pct):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def apply_random_edits(rng, words, edit_count):
    words = list(words)
    for _ in range(edit_count):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = rng.sample("xyz", rng.randrange(2))
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate near-duplicates of varied length, above and below any threshold, without originals."""
    rng = Random(seed)
    originals = [
        generate_text(size, size).split() for size in (12, 20, 28, 45, 60, 110, 230)
    ]
    texts = [
        apply_random_edits(rng, original, rng.randint(1, 9))
        for original in originals
        for _ in range(40)
    ]
    chain_words = generate_text("chain", 160).split()
    return list(
        enumerate(texts + [" ".join(chain_words[n : n + 100]) for n in range(0, 60, 5)])
    )


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(st.text("aAbÉé \t\n\x1c\xa0", max_size=25), min_size=2), st.integers(1, 4)
)
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed_sets = [
        set(hashes.tolist())
        for hashes in build_shingle_sets(pa.array(["x y", *texts])[1:], width)
    ]
    raw_sets = [get_shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed_sets, raw_sets)
    )
    assert actual == expected


@pytest.mark.parametrize("width, percent, fragments", [(3, 90, 4), (2, 65, 1)])
def test_components_match_reference_for_edge_cases_and_near_duplicates(
    spark, monkeypatch, width, percent, fragments
):
    monkeypatch.setattr(set_join, "_PIVOT_GROWTH", 6)
    words = generate_text("exactly nine tenths", 12).split()
    rows = [
        *generate_near_duplicates(width),
        *EDGE_CASE_ROWS,
        (5000, " ".join(words)),
        (5001, " ".join(words[:-1])),
    ]
    rows += [
        (5002, "two  words"),
        (5003, f"{EDGE_CASE_ROWS[-1][1]} and more"),
        (None, "ONE"),
    ]
    components_df = jaccard_components(
        documents(spark, rows), width, percent / 100, fragments
    )
    assert collect_row_counts(components_df) == Counter(
        reference_jaccard_components(rows, width, percent)
    )


def test_finds_all_links_with_exact_overlap(spark):
    rows = generate_near_duplicates("links") + [
        (1000 + n, "a hot text") for n in range(100)
    ]
    members_df, links_df = jaccard_links(documents(spark, rows))
    sets_by_id = {
        row.set_id: get_shingles(dict(rows)[row.doc_id], 5)
        for row in members_df.collect()
    }
    actual = Counter(
        (frozenset([sets_by_id[a], sets_by_id[b]]), *sizes)
        for a, b, *sizes in links_df.collect()
    )
    distinct_sets = list({get_shingles(text, 5) for _, text in rows})
    pairs = [
        (distinct_sets[i], distinct_sets[j])
        for i, j in find_similar_pairs(distinct_sets, 80)
    ]
    assert pairs and actual == Counter(
        (frozenset([a, b]), len(a & b), len(a | b)) for a, b in pairs
    )


@pytest.mark.parametrize("limit", ["1000000", "0"], ids=["broadcast", "salted"])
def test_link_counts_include_duplicates_of_row_and_linked_rows(spark, limit):
    rows = [*generate_near_duplicates("counts"), *EDGE_CASE_ROWS]
    rows += [(9000 + n, rows[270 + n % 2][1]) for n in range(150)]
    shingle_sets = [get_shingles(text, 5) for _, text in rows]
    degrees = Counter(
        node for pair in find_similar_pairs(shingle_sets, 80) for node in pair
    )
    similarity_graph = jaccard_links(documents(spark, rows))
    with session_settings(spark, {joins.BROADCAST_LIMIT_SETTING: limit}):
        actual = collect_row_counts(count_links(similarity_graph))
    assert actual == Counter(
        (rows[n][0], len(shingles), degrees[n])
        for n, shingles in enumerate(shingle_sets)
    )


def test_empty_input_returns_no_link_counts(spark):
    assert count_links(jaccard_links(documents(spark, []))).collect() == []


def test_fragments_partition_frequency_ordered_shingles_and_count_partial_overlaps(
    spark,
):
    rare = [n << 56 for n in range(20, 40)]
    common = [n << 56 for n in range(20)]
    rows = [(1, common + rare), (2, common[:15] + rare), (3, common), (4, common)]
    sets_df = spark.createDataFrame(rows, "set_id bigint, shingles array<bigint>")
    sets_df = sets_df.selectExpr("*", *(f"0L AS {column}" for column in BITMAP_COLUMNS))
    ordered_sets = order_sets(sets_df, Fraction(1, 2), fragment_count=4)
    assert (
        ordered_sets.table.filter("set_id = 1").first().shingles
        == rare + common[15:] + common[:15]
    )
    overlaps_df = ordered_sets.partial_overlaps(
        spark.sql("SELECT 1L AS left_id, 3L AS right_id")
    )
    overlaps = [
        overlap
        for _, overlap in sorted(overlaps_df.select("fragment", "part").collect())
    ]
    assert sum(overlaps) == 20 and overlaps == pytest.approx([0, 0, 10, 10], abs=1)


def test_large_near_duplicate_group_compares_about_one_pair_per_document(
    spark, monkeypatch
):
    def spy_partial_overlaps(self, pairs):
        pair_counts.append(pairs.count())
        return partial_overlaps(self, pairs)

    pair_counts = []
    partial_overlaps = OrderedSets.partial_overlaps
    text = generate_text("crowd", 200)
    monkeypatch.setattr(OrderedSets, "partial_overlaps", spy_partial_overlaps)
    docs_df = documents(spark, [(n, f"{text} page {n}") for n in range(3000)])
    assert collect_row_counts(jaccard_components(docs_df), "component_id") == {
        (0,): 3000
    }
    assert sum(pair_counts) < 3000


def test_shuffles_only_candidate_texts_above_broadcast_limit(spark, monkeypatch):
    def spy_join_one(facts_df, lookup_df, *args):
        if "text" in facts_df.columns:
            row_counts.append((facts_df.count(), lookup_df.count()))
        return join_one(facts_df, lookup_df, *args)

    row_counts, join_one = [], joins.join_one
    rows = [(n, generate_text(n, 60)) for n in range(500)]
    rows += [(1000 + n, f"{text} more") for n, text in rows[:25]]
    monkeypatch.setattr(joins, "join_one", spy_join_one)
    with session_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "512"}):
        components_df = jaccard_components(documents(spark, rows))
    assert collect_row_counts(components_df) == Counter(
        reference_jaccard_components(rows, 5, 80)
    )
    ((shuffled_count, candidate_count),) = row_counts
    assert candidate_count <= shuffled_count < candidate_count + 10 < len(rows) / 5


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(documents(spark, []), threshold=0)


def test_matches_reference_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(queries.similar_documents(spark, sample_dir)) == Counter(
        reference_jaccard_components(rows, 3, 90)
    )
