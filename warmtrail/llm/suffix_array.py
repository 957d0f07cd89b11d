"""Build the suffix array of one shard using two-stage sorting.

See Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
Suffixes are ordered by their first ``depth`` bytes only, treating the text as zero-padded.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from warmtrail.llm.batches import concat_ranges, run_starts

# Number of suffix bytes copied per batch of comparisons.
_WORKING_BYTES = 2**18
_WORD_BYTES = 8


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``text``, in sorted suffix order."""
    starts = run_starts(text)
    run_lengths = np.diff(starts, append=len(text))
    is_s_type_run = np.diff(text[starts].astype(np.int16), append=-1) > 0
    is_s_type = np.repeat(is_s_type_run, run_lengths)
    s_suffixes = _sort_directly(
        _SuffixComparator(text, depth), np.flatnonzero(is_s_type)
    )
    return _induce_sort(text, s_suffixes, equal_before=concat_ranges(run_lengths))


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in ``suffixes``.

    Lengths are capped at ``depth``.
    """
    starts = np.arange(len(text))
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.append(len(text), suffixes[:-1])
    lcp = _SuffixComparator(text, depth).in_common(starts, predecessors)
    return np.minimum(lcp, len(text) - np.maximum(starts, predecessors))[suffixes]


class _SuffixComparator:
    """Compares the suffixes of a text one 8-byte word at a time."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self.depth = depth
        width = -(-depth // _WORD_BYTES) * _WORD_BYTES
        self.bytes = np.pad(text, (0, width + 1))
        self._prefixes = sliding_window_view(self.bytes, width)
        self.words = np.ascontiguousarray(
            self._prefixes[:, :_WORD_BYTES].view("<u8")[:, 0]
        )

    def in_common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length, capped at the depth. ``left`` must be sorted ascending.

        Within a repeated region, each pair is the previous pair shifted by a few bytes. Their common
        prefixes end at the same offset, so only the region's last pair needs a full comparison.
        """
        lcp = _count_trailing_zero_bytes(self.words[left] ^ self.words[right])
        lcp[left == right] = self.depth + _WORD_BYTES
        steps = np.diff(left)
        region_continues = np.append(
            (np.diff(right) == steps) & (steps <= lcp[:-1]), False
        )
        last_pairs = np.flatnonzero(~region_continues)
        unresolved = last_pairs[lcp[last_pairs] == _WORD_BYTES]
        for width in (
            min(4 * _WORD_BYTES, self._prefixes.shape[1]),
            self._prefixes.shape[1],
        ):
            for batch in np.array_split(
                unresolved, len(unresolved) * width // _WORKING_BYTES + 1
            ):
                lcp[batch] = self._read(left[batch], right[batch], width)
            unresolved = unresolved[lcp[unresolved] == width]
        ends = np.repeat(
            left[last_pairs] + lcp[last_pairs], np.diff(last_pairs, prepend=-1)
        )
        return np.minimum(ends - left, self.depth)

    def _read(self, left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        left_words, right_words = (
            self._prefixes[starts, :width].view("<u8") for starts in (left, right)
        )
        stop_mask = left_words != right_words
        stop_mask[:, -1] = True
        rows = np.arange(len(left))
        cols = stop_mask.argmax(axis=1)
        return cols * _WORD_BYTES + _count_trailing_zero_bytes(
            left_words[rows, cols] ^ right_words[rows, cols]
        )


def _count_trailing_zero_bytes(differences: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes in each word."""
    return (np.bitwise_count(~differences & (differences - 1)) // 8).astype(np.int64)


def _sort_directly(comparator: _SuffixComparator, starts: np.ndarray) -> np.ndarray:
    """Stage one: sort suffixes by their first word, then break ties against a pivot.

    Each tied group uses its first member as the pivot and is ordered by the offset and value of the
    first mismatching byte. An earlier mismatch sorts first among suffixes less than the pivot, and
    last among those greater than it.
    """
    ranks = np.zeros(len(starts), np.int64)
    pivots = starts.copy()
    tied, keys = np.arange(len(starts)), comparator.words[starts].byteswap()
    is_unresolved = np.ones(len(starts), bool)
    while len(tied):
        order = np.argsort(keys)
        ordered = tied[order]
        group_starts = run_starts(keys[order])
        sizes = np.diff(group_starts, append=len(tied))
        prev_ranks = ranks[ordered]
        ranks[ordered] += np.repeat(
            group_starts - prev_ranks.searchsorted(prev_ranks[group_starts]), sizes
        )
        pivots[ordered] = np.repeat(
            starts[np.minimum.reduceat(ordered, group_starts)], sizes
        )
        is_unresolved[ordered[group_starts[sizes == 1]]] = False
        if len(tied := np.flatnonzero(is_unresolved)):
            lcp = comparator.in_common(starts[tied], pivots[tied])
            is_unresolved[tied] = differs = lcp < comparator.depth
            suffix_byte, pivot_byte = (
                comparator.bytes[offsets[tied] + lcp] * differs
                for offsets in (starts, pivots)
            )
            mismatch_rank = np.where(
                suffix_byte > pivot_byte, 2 * comparator.depth - lcp, lcp
            )
            keys = (
                ranks[tied] * (2 * comparator.depth + 1) + mismatch_rank
            ) * 256 + suffix_byte
    return starts[
        np.sort(ranks * len(starts) + np.arange(len(starts))) % max(len(starts), 1)
    ]


def _induce_sort(
    text: np.ndarray, s_suffixes: np.ndarray, equal_before: np.ndarray
) -> np.ndarray:
    """Stage two: induce the order of the L-type suffixes from the sorted S-type suffixes.

    An L-type suffix is greater than its successor in the text, and an S-type suffix is smaller.
    L-type suffixes fill the front of their first byte's bucket, in the order of their successors.
    A single scan from the lowest bucket to the highest reaches each successor before it is needed.
    """
    bucket_sizes = np.bincount(text, minlength=256)
    s_counts = np.bincount(text[s_suffixes], minlength=256)
    ends = np.cumsum(bucket_sizes)
    heads = ends - bucket_sizes
    suffixes = np.empty(len(text), np.int64)
    suffixes[np.repeat(ends - s_counts, s_counts) + concat_ranges(s_counts)] = (
        s_suffixes
    )
    # The last suffix is induced from the empty suffix, which sorts before all others.
    suffixes[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1

    for byte in np.flatnonzero(bucket_sizes):
        bucket_start = ends[byte] - bucket_sizes[byte]
        # Each suffix induced into this bucket so far ends a run of this byte. Expand all runs at
        # once, in the order that a sequential scan would step backwards through them.
        run_ends = suffixes[bucket_start : heads[byte]]
        steps = concat_ranges(equal_before[run_ends]) + 1
        run_suffixes = np.repeat(run_ends, equal_before[run_ends]) - steps
        suffixes[heads[byte] : heads[byte] + len(steps)] = run_suffixes[
            np.argsort(steps, kind="stable")
        ]

        predecessors = suffixes[bucket_start : ends[byte]] - 1
        predecessors = predecessors[(predecessors >= 0) & (text[predecessors] > byte)]
        counts = np.bincount(text[predecessors], minlength=256)
        by_bucket = predecessors[np.argsort(text[predecessors], kind="stable")]
        suffixes[np.repeat(heads, counts) + concat_ranges(counts)] = by_bucket
        heads += counts
    return suffixes
