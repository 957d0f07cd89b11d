"""Encode full texts into token ids using a ``tokenizers`` definition."""

import json
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from warmtrail.llm.batches import slice_text_array, bytes_and_bounds

ID_TYPE = np.dtype("<u4")

_WORDS_PER_STRING = 200


class Encoder:
    """Produces the tokenizer's exact ids as :data:`ID_TYPE` bytes, without adding special tokens.

    A byte-level BPE encodes each word independently, so each distinct word is tokenized only once
    per call. Any other kind of tokenizer receives the texts unchanged.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(definition))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids. Only the word list is materialised for all texts at once."""
        if self._token_bytes is None or not pc.sum(pc.binary_length(texts)).as_py():
            yield from self._encode_apart(texts)
            return
        slices = [_split_words(batch) for batch in slice_text_array(texts)]
        dict_encoded = pa.chunked_array(
            [words for words, _ in slices]
        ).dictionary_encode()
        # Arrow would otherwise retain its hash table's pages, which the tokenizer and NumPy cannot use.
        pa.default_memory_pool().release_unused()
        ids_by_word = self._encode_words(dict_encoded.chunk(0).dictionary)
        indices = pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])
        for words, text_offsets in slices:
            slice_indices = indices[: len(words)].combine_chunks()
            indices = indices[len(words) :]
            ids, bounds = bytes_and_bounds(ids_by_word.take(slice_indices))
            yield from (
                ids[start:end].tobytes()
                for start, end in pairwise(bounds[text_offsets])
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as concatenated strings, then split the ids per word by token byte length."""
        encoded = []
        for data, bounds in map(bytes_and_bounds, slice_text_array(words)):
            is_string_start = ~_find_safe_token_boundaries(data)[bounds]
            is_string_start[::_WORDS_PER_STRING] = True
            ids = b"".join(
                self._encode_apart(
                    _split_buffer(data, bounds[is_string_start]).cast(pa.string())
                )
            )
            token_ends = np.cumsum(self._token_bytes[np.frombuffer(ids, ID_TYPE)])
            encoded.append(
                _split_buffer(
                    ids, token_ends.searchsorted(bounds, "right") * ID_TYPE.itemsize
                )
            )
        return pa.concat_arrays(encoded)

    def _encode_apart(self, texts: pa.Array) -> Iterator[bytes]:
        for batch in slice_text_array(texts):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            yield from (
                np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
            )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping spaces, and return them with each text's word offset."""
    data, text_bounds = bytes_and_bounds(texts)
    is_word_start = _find_safe_token_boundaries(data)
    is_word_start[text_bounds] = True
    word_bounds = np.flatnonzero(is_word_start)
    return _split_buffer(data, word_bounds), word_bounds.searchsorted(text_bounds)


def _find_safe_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces known to follow a non-whitespace character.

    The mask has one entry per byte, plus one for the end offset. In UTF-8, all non-ASCII whitespace
    starts with one of the bytes C2, E1, E2 or E3.
    """
    is_non_whitespace = (data > 0x20) & (data < 0x7F)
    is_non_whitespace[1:] |= data[:-1] > 0xC2
    is_non_whitespace[2:] |= (data[:-2] == 0xE0) | (data[:-2] > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & is_non_whitespace[:-1]
    return is_boundary


def _split_buffer(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if words cannot be encoded independently."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    can_encode_by_word = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and model["type"] == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
    if not can_encode_by_word:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)
