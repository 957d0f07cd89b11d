"""Tests that repetition metrics match a word-by-word reference implementation."""

from collections import Counter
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
from warmtrail.llm.quality import evaluate_quality

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def word_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def reference_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(word_ngrams(words, 8))
    repeat_starts = [
        start
        for start, ngram in enumerate(word_ngrams(words, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    word_chars = sum(map(len, words))
    return (
        doc_id,
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_ngram_coverage(text, n):
    words = split_words(text)
    seen = set()
    covered = set()
    for start, ngram in enumerate(word_ngrams(words, n)):
        if ngram in seen:
            covered.update(range(start, start + n))
        seen.add(ngram)
    return sum(len(words[index]) for index in covered) / max(sum(map(len, words)), 1)


def test_metrics_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = Random(8)
    fragments = ["a ", "bb ", "é#\n", "a ", "\n", "\r\n", "<|> "]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments[: 2 + n % 6], k=n))) for n in range(200)
    ]
    quality_df = evaluate_quality(documents(spark, rows))
    expected = [
        (
            *reference_base_metrics(*row),
            reference_ngram_coverage(row[1], 5),
            reference_ngram_coverage(row[1], 10),
        )
        for row in rows
    ]
    assert collect_row_counts(
        quality_df, *BASE_COLUMNS, "ngram_coverage[5]", "ngram_coverage[10]"
    ) == Counter(expected)


def test_quality_rules_at_threshold_boundaries(spark):
    repeated_text = generate_text("twice", 15)
    phrase = generate_text("phrase", 6)
    line = "x" * 200
    rows = [
        (1, generate_text(1, 19)),
        (2, generate_text(1, 20)),
        (3, f"{repeated_text} {generate_text(3, 70)} {repeated_text}"),
        (4, f"{repeated_text} {generate_text(3, 69)} {repeated_text}"),
        (5, " ".join(f"{phrase} {n} {n}" for n in range(9))),
        (6, f"{line}\n{generate_text(6, 30)}\n{line}"),
        (7, None),
    ]
    results_by_id = {
        row.doc_id: row for row in evaluate_quality(documents(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in results_by_id.items() if row.base_failed} == {
        1,
        4,
        7,
    }
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == {2}
    assert results_by_id[6].line_coverage == pytest.approx(200 / 580)


def test_sample_metrics_match_reference_and_high_quality_documents_are_kept(
    spark, sample_dir
):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_row_counts(quality_df, *BASE_COLUMNS) == Counter(
        reference_base_metrics(*row) for row in rows
    )
    quality_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    kept_flags = [
        row.kept
        for row in quality_df.collect()
        if quality_labels.get(row.doc_id) and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.97 * len(kept_flags)
