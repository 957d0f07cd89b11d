"""Tests that substring deduplication matches a brute-force sliding-window reference."""

import hashlib
from collections import Counter
from random import Random

import numpy as np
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
from warmtrail.llm import queries, suffix_array
from warmtrail.llm.substring_dedup import remove_duplicate_substrings
from warmtrail.llm.suffix_array import compute_lcp_array, sort_suffixes
from warmtrail.sources.scratch import as_table

RESULT_EXPRS = (
    "doc_id",
    "n_bytes",
    "n_bytes - length(kept)",
    "size(spans)",
    "sha2(kept, 256)",
)


def hash_windows(data, window_size):
    return [
        hash(data[start : start + window_size])
        for start in range(len(data) - window_size + 1)
    ]


def reference_substring_dedup(rows, window_size):
    encoded_texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        window_hash
        for data in encoded_texts
        for window_hash in hash_windows(data, window_size)
    )
    for (doc_id, _), data in zip(rows, encoded_texts):
        removed_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(data, window_size)):
            if window_counts[window_hash] > 1:
                removed_mask[start : start + window_size] = True
        span_count = np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) == 1)
        kept_digest = hashlib.sha256(
            np.frombuffer(data, np.uint8)[~removed_mask]
        ).hexdigest()
        yield doc_id, len(data), int(removed_mask.sum()), span_count, kept_digest


def reference_shared_spans(rows, window_size):
    """Yield each row's ID and the ``(start, end, n_words)`` spans of windows shared with a distinct row."""
    first_row_by_hash, shared_hashes = {}, set()
    for row in set(rows):
        for window_hash in hash_windows((row[1] or "").encode(), window_size):
            if first_row_by_hash.setdefault(window_hash, row) is not row:
                shared_hashes.add(window_hash)
    for doc_id, text in rows:
        data = (text or "").encode()
        shared_mask = np.zeros(len(data) + 1, int)
        for start, window_hash in enumerate(hash_windows(data, window_size)):
            if window_hash in shared_hashes:
                shared_mask[start : start + window_size] = 1
        spans = np.flatnonzero(np.diff(shared_mask, prepend=0)).reshape(-1, 2).tolist()
        yield doc_id, tuple(
            (start, end, len(data[start:end].split())) for start, end in spans
        )


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(st.sampled_from(b"\x00aab\xff"), min_size=1, max_size=120),
    st.integers(1, 40),
)
def test_suffix_array_is_sorted_and_lcp_array_matches_reference(byte_values, depth):
    data = bytes(byte_values) * 2
    text = np.frombuffer(data, np.uint8)
    suffixes = sort_suffixes(text, depth)
    assert sorted(suffixes) == list(range(len(data)))
    prefixes = [data[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\x00") for prefix in prefixes]
    assert padded == sorted(padded)
    expected_lcp = [
        sum(
            previous[:size] == prefix[:size]
            for size in range(1, min(len(previous), len(prefix)) + 1)
        )
        for previous, prefix in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(text, suffixes, depth).tolist() == expected_lcp


def test_sorts_suffixes_with_small_memory_budget(monkeypatch):
    monkeypatch.setattr(suffix_array, "_WORKING_BYTES", 4096)
    data = (generate_text(1, 40) * 3 + "a" * 500 + "b").encode()
    suffixes = sort_suffixes(np.frombuffer(data, np.uint8), len(data))
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


def test_minimum_duplicate_length_is_inclusive(spark):
    rows = [
        (1, "<abcde>"),
        (2, "[abcde]"),
        (3, "wxyz.wxyz"),
        (4, "oooooo"),
        (5, "abc"),
        (6, "de"),
    ]
    results_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows), 5).collect()
    }
    assert {doc_id: (row.spans, row.kept) for doc_id, row in results_by_id.items()} == {
        1: ([(1, 6)], b"<>"),
        2: ([(1, 6)], b"[]"),
        3: ([], b"wxyz.wxyz"),
        4: ([(0, 6)], b""),
        5: ([], b"abc"),
        6: ([], b"de"),
    }


@pytest.mark.parametrize("length, group_bytes", [(400, 2**19), (24, 300)])
def test_handles_edge_case_rows_and_oversized_groups(spark, length, group_bytes):
    rng = Random(5)
    passage = generate_text("shared", 90)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 5000),
        (2, "xyz" * 900),
        (3, passage[:300]),
        (4, passage[300:]),
    ]
    rows.append((5, generate_text("very long", 60_000)[240_000:250_000]))
    for doc_id in range(10, 70):
        edit_pos = rng.randrange(len(passage))
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 9)}{passage[:edit_pos]}#{passage[edit_pos:]}{doc_id}",
            )
        )
    result_df = as_table(
        remove_duplicate_substrings(documents(spark, rows), length, None, group_bytes),
        "result",
    )
    assert collect_row_counts(result_df, *RESULT_EXPRS) == Counter(
        reference_substring_dedup(rows, length)
    )
    passages = Counter((row.doc_id, tuple(row.passages)) for row in result_df.collect())
    assert passages == Counter(reference_shared_spans(rows, length // 2))


def test_sample_matches_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = Counter()
    for result, (_, passages) in zip(
        reference_substring_dedup(rows, 400), reference_shared_spans(rows, 200)
    ):
        shared_word_count = sum(count for *_, count in passages if count > 50)
        expected[*result, shared_word_count > 0, shared_word_count] += 1
    assert any(
        has_passage and not removed_bytes
        for _, _, removed_bytes, *_, has_passage, _ in expected
    )
    assert (
        collect_row_counts(queries.repeated_substrings(spark, sample_dir)) == expected
    )
