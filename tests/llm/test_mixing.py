"""Tests that source mixing is deterministic and meets its targets with exponentially tilted rates."""

import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from warmtrail.llm import queries
from warmtrail.llm.mixing import mix_sources, plan_mix


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan, rows, tolerance):
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    source_sizes = Counter()
    sampled_sizes = Counter()
    tilts = defaultdict(list)
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    expected = Counter((doc_id, len(split_words(text))) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row.size) for row in plan) == expected
    for row in plan:
        source = source_by_doc_id[row.doc_id]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
        sampled_sizes[source] += row.copies * row.size
        if 1e-200 < row.rate < 2:
            tilts[source].append(math.log(row.rate) / row.size)
    assert sampled_sizes == pytest.approx(targets, rel=tolerance)
    assert all(
        min(source_tilts) == pytest.approx(max(source_tilts))
        for source_tilts in tilts.values()
    )


def test_skewed_and_edge_case_sources_meet_targets_regardless_of_partitioning(spark):
    rng = Random(4)
    source_names = ["hot"] * 6 + ["", "Z", "é", "\uffee", "😀", None]
    rows = [
        (n, generate_text(n, rng.randint(1, 60)), rng.choice(source_names))
        for n in range(5000)
    ]
    rows += [
        (5000, None, "blank"),
        (5001, " ", "blank"),
        *[(5002, generate_text(1, 30), "hot")] * 25,
    ]
    df = documents(spark, rows, "source")
    plan = plan_mix(df, (5, 2, 1), 1.5).collect()
    assert_meets_targets(plan, rows, tolerance=0.002)

    mixed_df = mix_sources(df.repartition(7, "text"), (5, 2, 1), 1.5)
    assert mixed_df.dtypes == df.dtypes
    assert collect_row_counts(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in plan for _ in range(row.copies)
    )


def test_handles_edge_case_rows_with_named_weights(spark):
    rows = [(*row, "wanted") for row in EDGE_CASE_ROWS] + [(1, "not taken", "other")]
    plan_df = plan_mix(
        documents(spark, rows, "source"), {"wanted": 1}, scale=9, max_copies=3
    )
    expected = [
        (doc_id, 3 if split_words(text) else 0) for doc_id, text in EDGE_CASE_ROWS
    ] + [(1, 0)]
    assert collect_row_counts(plan_df, "doc_id", "copies") == Counter(expected)


def test_sample_mix_meets_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.copies * row.size for row in plan)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(plan, rows, tolerance=0.01)
