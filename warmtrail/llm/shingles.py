"""Build sets of word n-grams (shingles) from texts, represented as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from warmtrail.llm.batches import concat_ranges, run_starts

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    A text with fewer words yields one shingle, and a blank text yields none. Texts are split on
    ASCII whitespace, with A-Z lowercased. Each distinct word is hashed only once.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocab = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64)[
        words.indices.to_numpy()
    ]

    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_ends = np.repeat(np.cumsum(word_counts), shingle_counts)
    starts = (
        text_ends
        - np.repeat(word_counts, shingle_counts)
        + concat_ranges(shingle_counts)
    )
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        next_hashes = hashes.take(starts + offset, mode="clip") * (
            starts + offset < text_ends
        )
        shingles = _mix_hash(shingles + next_hashes)
    sorted_shingles = map(np.sort, np.split(shingles, np.cumsum(shingle_counts)[:-1]))
    return [
        text_shingles[run_starts(text_shingles)] for text_shingles in sorted_shingles
    ]


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _HASH_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _HASH_MULTIPLIERS[1]
    return values ^ values >> 31
