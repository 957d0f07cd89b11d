"""Tests that sequence packing preserves token IDs and uses a near-minimal number of sequences."""

import zlib
from collections import Counter
from itertools import combinations
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    PROPERTY_TEST_SETTINGS,
    collect_row_counts,
    documents,
    read_sample_rows,
)
from warmtrail.llm import queries, settings
from warmtrail.llm.packing import (
    pack_minimum_slack_bins,
    pack_documents,
    explode_pieces,
)
from warmtrail.llm.tokenizing import Encoder

FRAGMENTS = [*"   \n\t\r\x1c\x85\xa0\u1680\u180e\u2003\u30001.é漢क😀"]
FRAGMENTS += ["the", " of", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(settings.tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(settings.tokenizer_path()).read_text(encoding="utf-8"))


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*encode_token_ids(tokenizer, text), 2]
        start = 0
        length = len(ids) % capacity or capacity
        piece_index = 0
        while start < len(ids):
            checksum = zlib.crc32(np.array(ids[start : start + length], "<u4"))
            yield doc_id, piece_index, start, length, checksum
            start = start + length
            length = capacity
            piece_index = piece_index + 1


@PROPERTY_TEST_SETTINGS
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=6)
)
def test_encoding_distinct_words_matches_tokenizer(tokenizer, encoder, texts):
    sliced = pa.array(["not these", *texts])[1:]
    encoded = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(sliced)]
    assert encoded == [encode_token_ids(tokenizer, text) for text in texts]


def test_encodes_slices_with_only_empty_texts(tokenizer, encoder):
    texts = [""] * 9000 + ["some words"] + [""] * 9000
    encoded = [
        np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert encoded == [encode_token_ids(tokenizer, text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(settings.tokenizer_path()).with_name("word_bpe_49k.json")
    text = "Some  MIXED text, é\nand more"
    (ids,) = Encoder(path.read_text(encoding="utf-8")).encode(pa.array([text]))
    assert np.frombuffer(ids, "<u4").tolist() == encode_token_ids(
        Tokenizer.from_file(str(path)), text
    )


@PROPERTY_TEST_SETTINGS
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_minimizes_slack_given_longest_remaining_item(lengths):
    remaining = set(range(len(lengths)))
    for item_indices in pack_minimum_slack_bins(lengths, 20):
        *other_lengths, longest = sorted(lengths[index] for index in remaining)
        subsets = (
            subset
            for size in range(len(remaining))
            for subset in combinations(other_lengths, size)
        )
        feasible_totals = {longest + sum(subset) for subset in subsets} & set(range(21))
        assert sum(lengths[index] for index in item_indices) == max(feasible_totals)
        assert remaining >= set(item_indices)
        remaining -= set(item_indices)
    assert not remaining


def test_minimum_slack_beats_best_fit_decreasing():
    assert len(pack_minimum_slack_bins([5, 4, 3, 3, 3, 2], 10)) == 2


def test_edge_case_rows_are_packed_without_token_loss_or_gaps(spark, tokenizer):
    df = documents(spark, EDGE_CASE_ROWS)
    sequences_df = pack_documents(
        df, settings.tokenizer_path(), capacity=128, pool_tokens=500
    )
    pieces = collect_row_counts(
        explode_pieces(sequences_df), "doc_id", "piece", "start", "length", "crc32(ids)"
    )
    assert pieces == Counter(expected_pieces(tokenizer, EDGE_CASE_ROWS, 128))
    rows = sequences_df.collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    for row in rows:
        end_offsets = np.cumsum([piece.length for piece in row.pieces]).tolist()
        assert [piece.offset for piece in row.pieces] == [0, *end_offsets[:-1]]
        assert end_offsets[-1] == row.n_tokens == len(row.input_ids) // 4 <= 128


def test_packs_pieces_across_partitions(spark):
    text_expr = "trim(repeat('a ', IF(id < 50, 5, 3))) AS text"
    df = spark.range(0, 100, 1, 2).selectExpr("id AS doc_id", text_expr)
    assert pack_documents(df, settings.tokenizer_path(), capacity=10).count() == 50


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir, tokenizer):
    layout_df = queries.packed_layout(spark, sample_dir)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = Counter(expected_pieces(tokenizer, rows, 1024))
    assert (
        collect_row_counts(layout_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lengths = [piece[3] for piece in expected.elements()]
    lower_bound = max(
        ceil(sum(lengths) / 1024), sum(length > 512 for length in lengths)
    )
    assert len(collect_row_counts(layout_df, "sequence_id")) <= ceil(
        lower_bound * 1.005
    )
