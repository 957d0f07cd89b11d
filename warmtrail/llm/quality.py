"""Evaluate document quality using text repetition metrics.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A.1.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from warmtrail.functions.sql import literal
from warmtrail.llm.batches import map_texts, run_starts
from warmtrail.llm.rows import TEXT

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Thresholds from the paper, keyed by n-gram length in words.
_NGRAM_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Coverage is a fraction of a document's non-whitespace characters.

    Attributes:
        min_words: Minimum word count (base rule).
        repeat_window: Window length in words for ``max_repeat_percent``.
        max_repeat_percent: Maximum percentage of words in windows that occur more than once,
            including the first occurrence (base rule).
        max_line_coverage: Maximum coverage of lines that duplicate an earlier line.
        max_ngram_coverage: Maximum coverage of word n-grams that duplicate an earlier n-gram,
            keyed by n.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=_NGRAM_COVERAGE.copy
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``base_failed`` and ``kept`` for each document.

    Words are split on ASCII whitespace and lines on line feeds. The metrics are ``n_words``,
    ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank duplicates of
    earlier lines), ``n_repeat_words``, ``line_coverage`` and the ``ngram_coverage`` map; see
    :class:`QualityRules`. No shuffle is needed, and each task holds one batch of texts at a time.

    Null or blank texts have no words and zero coverage. Each row is evaluated independently on its
    full text, regardless of its id. Empty input returns no rows. Other columns are ignored.
    """
    lengths = sorted(rules.max_ngram_coverage)
    metrics_fn = partial(
        _compute_text_metrics, lengths=lengths, window=rules.repeat_window
    )
    schema = ", ".join(
        f"{name} bigint" for name in [*_COUNT_COLUMNS, *(f"chars_{n}" for n in lengths)]
    )
    metrics = documents.select(
        "doc_id", map_texts(metrics_fn, TEXT, schema).alias("measures")
    )

    coverage_entries = ", ".join(
        f"{n}, chars_{n} / greatest(word_chars, 1)" for n in lengths
    )
    exceeds_repeat_limit = (
        f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    scored = metrics.select("doc_id", "measures.*").selectExpr(
        "doc_id",
        *_COUNT_COLUMNS[:-1],
        "dup_line_chars / greatest(word_chars, 1) AS line_coverage",
        f"CAST(map({coverage_entries}) AS map<int, double>) AS ngram_coverage",
        f"n_words < {rules.min_words} OR {exceeds_repeat_limit} AS base_failed",
    )
    keep_conditions = [
        "NOT base_failed",
        f"line_coverage <= {literal(rules.max_line_coverage)}",
        *(
            f"ngram_coverage[{n}] <= {literal(rules.max_ngram_coverage[n])}"
            for n in lengths
        ),
    ]
    return scored.selectExpr("*", f"{' AND '.join(keep_conditions)} AS kept")


def _compute_text_metrics(
    texts: pa.Array, lengths: Sequence[int], window: int
) -> pa.Array:
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    n_chars = pc.utf8_length(encoded.dictionary).to_numpy()[word_ids]
    text_ids = np.repeat(np.arange(len(texts)), tokens.value_lengths())
    # Drop the empty tokens produced by leading or trailing whitespace.
    word_ids, text_ids, n_chars = (
        word_ids[n_chars > 0],
        text_ids[n_chars > 0],
        n_chars[n_chars > 0],
    )

    def sum_by_text(weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts)).astype(np.int64)

    ngram_chars = []
    for n, starts, is_repeat in _find_duplicate_ngrams(
        word_ids, text_ids, max([window, *lengths])
    ):
        if n == window:
            repeat_words = sum_by_text(_build_coverage_mask(starts, n, len(word_ids)))
        if n in lengths:
            ngram_chars.append(
                sum_by_text(
                    n_chars * _build_coverage_mask(starts[is_repeat], n, len(word_ids))
                )
            )

    raw_texts = texts.cast(pa.binary()).to_pylist()
    symbol_counts = [
        len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts
    ]
    dup_lines, dup_line_chars = zip(*map(_count_duplicate_lines, raw_texts))
    word_counts = sum_by_text(n_chars > 0)
    word_chars = sum_by_text(n_chars)
    counts = [
        word_counts,
        word_chars,
        symbol_counts,
        dup_lines,
        repeat_words,
        dup_line_chars,
    ]
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in counts + ngram_chars],
        [*_COUNT_COLUMNS, *(f"chars_{n}" for n in lengths)],
    )


def _find_duplicate_ngrams(
    word_ids: np.ndarray, text_ids: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find n-grams duplicated within a text, for each n from 1 to ``max_length``.

    Yields n, the start offsets of all occurrences, and a mask of the occurrences after the first.
    Each 64-bit rolling hash is seeded with the text's index and extended by one word per iteration.
    Unique n-grams are pruned because they cannot be the prefix of a longer duplicate.
    """
    text_ends = np.cumsum(np.bincount(text_ids))[text_ids]
    starts = np.arange(len(word_ids))
    hashes = _mix_hash(text_ids.astype(np.uint64) + _HASH_MULTIPLIER)
    for n in range(1, max_length + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = _mix_hash(
            hashes[in_bounds] + word_ids[starts + n - 1].astype(np.uint64)
        )
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        group_starts = run_starts(hashes)
        group_sizes = np.diff(group_starts, append=len(hashes))
        is_repeat = starts > np.repeat(
            np.minimum.reduceat(starts, group_starts), group_sizes
        )
        is_duplicated = np.repeat(group_sizes > 1, group_sizes)
        starts = starts[is_duplicated]
        hashes = hashes[is_duplicated]
        yield n, starts, is_repeat[is_duplicated]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return (values ^ values >> 32) * _HASH_MULTIPLIER


def _build_coverage_mask(
    starts: np.ndarray, length: int, word_count: int
) -> np.ndarray:
    mask = np.zeros(word_count, bool)
    for offset in range(length):
        mask[starts + offset] = True
    return mask


def _count_duplicate_lines(text: bytes) -> tuple[int, int]:
    """Count non-blank duplicates of earlier lines and their non-whitespace characters."""
    line_count = char_count = 0
    for line, count in Counter(text.split(b"\n")).items():
        if count > 1 and (non_whitespace := line.translate(None, _WHITESPACE)):
            line_count += count - 1
            char_count += (count - 1) * len(non_whitespace.decode())
    return line_count, char_count
