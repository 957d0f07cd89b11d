"""Pack tokenized documents into few training sequences using the minimum bin slack heuristic.

Implements MBS' from Fleszar and Hindi, "New Heuristics for One-Dimensional Bin-Packing" (2002),
with a bitset subset-sum in place of their search.
"""

import os
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from warmtrail.functions.sql import Sql
from warmtrail.llm.batches import slice_text_batches
from warmtrail.llm.rows import TEXT
from warmtrail.llm.tokenizing import ID_TYPE, Encoder
from warmtrail.sources.scratch import as_table

_ID_BYTES = ID_TYPE.itemsize
_SEQUENCES_PER_BATCH = 1000

# Encoding more text at once lowers the proportion of distinct words.
_BYTES_PER_ENCODE_BATCH = 2**25

_PLACEMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "pieces": pa.list_(_PLACEMENT_TYPE),
    }
)


class _Piece(NamedTuple):
    doc_id: int | None
    piece: int
    start: int
    length: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    pool_tokens: int = 2**23,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns ``sequence_id, n_tokens, input_ids, pieces``. Each document is encoded as its token ids
    followed by ``end_id``. Only documents longer than ``capacity`` are split, with the remainder
    first and full-length pieces after it. ``input_ids`` holds little-endian 32-bit ids, and
    ``pieces`` records each piece's position; :func:`explode_pieces` expands it into rows.

    Each task packs its own partition, ``pool_tokens`` at a time. Full sequences are final and never
    shuffled. Pieces of underfilled sequences are shuffled into new pools and repacked once.

    A null or empty text is encoded as just ``end_id``. Every row is packed, even with a null or
    duplicate id. Ties between equally full combinations go to the one with the longest pieces, and
    ties between equal-length pieces go to the one read last. Empty input returns no sequences.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    pack_fn = partial(
        _pack_partition,
        definition=definition,
        capacity=capacity,
        end_id=end_id,
        pool_tokens=pool_tokens,
    )
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    packed = texts.mapInArrow(pack_fn, from_arrow_schema(_SEQUENCE_SCHEMA))
    first_pass = as_table(_with_sequence_ids(packed, "0"), "sequences")

    underfilled = first_pass.where(f"n_tokens < {capacity}")
    underfilled_count, underfilled_tokens = underfilled.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    pool_expr = f"pmod(xxhash64(sequence_id, offset), {underfilled_tokens // pool_tokens + 1}) AS pool"
    pools = (
        explode_pieces(underfilled)
        .selectExpr(pool_expr, *_Piece._fields)
        .groupBy("pool")
    )
    repacked = pools.applyInArrow(lambda table: _repack(table, capacity), packed.schema)
    second_pass = as_table(_with_sequence_ids(repacked, "1"), "sequences")
    if second_pass.count() >= underfilled_count:
        return first_pass
    return first_pass.where(f"n_tokens = {capacity}").union(second_pass)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one ``doc_id, piece, start, length, offset, sequence_id, ids`` row per piece."""
    exploded = sequences.selectExpr("inline(pieces)", "sequence_id", "input_ids")
    ids_expr = f"substring(input_ids, int(offset * {_ID_BYTES} + 1), int(length * {_ID_BYTES})) AS ids"
    return exploded.selectExpr("* EXCEPT (input_ids)", ids_expr)


def pack_minimum_slack_bins(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return each bin as a list of indices into ``lengths``.

    Each bin is the fullest combination of remaining items that includes the longest one. That item
    needs a bin anyway, and deferring it would use up the shorter items that could fill its bin.
    """
    indices_by_length = defaultdict(list)
    for index, length in enumerate(lengths):
        indices_by_length[length].append(index)
    available_lengths = sorted(indices_by_length)
    bins = []

    def pop_index(length: int) -> int:
        if len(indices_by_length[length]) == 1:
            del available_lengths[bisect_right(available_lengths, length) - 1]
        return indices_by_length[length].pop()

    while available_lengths:
        longest_index = pop_index(available_lengths[-1])
        fill_lengths = _solve_subset_sum(
            available_lengths, indices_by_length, capacity - lengths[longest_index]
        )
        bins.append([longest_index, *map(pop_index, fill_lengths)])
    return bins


def _solve_subset_sum(
    available_lengths: Sequence[int],
    indices_by_length: Mapping[int, list],
    max_sum: int,
) -> list[int]:
    """Return the lengths with the largest sum up to ``max_sum``, preferring longer items on ties.

    Bit ``s`` of ``reachable[i]`` is set if items of the first ``i`` lengths can add up to ``s``.
    Table construction stops early once no longer item could produce a new sum.
    """
    if indices_by_length.get(max_sum):
        return [max_sum]
    mask, sums = (2 << max_sum) - 1, 1
    reachable = [sums]
    for length in available_lengths:
        if sums >> length == mask >> length:
            break
        for _ in range(min(len(indices_by_length[length]), max_sum // length)):
            sums |= (sums << length) & mask
        reachable.append(sums)

    remaining = sums.bit_length() - 1
    index = len(available_lengths)
    combination = []
    while (index := bisect_right(available_lengths, remaining, 0, index) - 1) >= 0:
        length = available_lengths[index]
        shorter_sums = reachable[min(index, len(reachable) - 1)]
        count = min(len(indices_by_length[length]), remaining // length)
        while not shorter_sums >> (remaining - count * length) & 1:
            count -= 1
        combination += [length] * count
        remaining -= count * length
    return combination


def _with_sequence_ids(sequences: DataFrame, parity: Sql) -> DataFrame:
    """Add an even or odd ``sequence_id``. The ids are stable once the rows are materialized."""
    return sequences.selectExpr(
        f"monotonically_increasing_id() * 2 + {parity} AS sequence_id", "*"
    )


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    definition: Broadcast,
    capacity: int,
    end_id: int,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism because Spark allocates one core to this task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = None
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")
    pool, token_count = [], 0
    for batch in slice_text_batches(batches, "text", _BYTES_PER_ENCODE_BATCH):
        encoder = encoder or Encoder(definition.value)
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            pool += _split_document(doc_id, ids + end_bytes, capacity)
            token_count += len(ids) // _ID_BYTES + 1
            if token_count >= pool_tokens:
                yield from _build_sequence_batches(pool, capacity)
                pool, token_count = [], 0
    yield from _build_sequence_batches(pool, capacity)


def _repack(table: pa.Table, capacity: int) -> pa.Table:
    sorted_table = table.sort_by([(name, "ascending") for name in _Piece._fields])
    pool = list(
        map(_Piece, *(sorted_table[name].to_pylist() for name in _Piece._fields))
    )
    return pa.Table.from_batches(
        _build_sequence_batches(pool, capacity), _SEQUENCE_SCHEMA
    )


def _split_document(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[_Piece]:
    token_count = len(ids) // _ID_BYTES
    for index, end in enumerate(
        range((token_count - 1) % capacity + 1, token_count + 1, capacity)
    ):
        start = max(end - capacity, 0)
        yield _Piece(
            doc_id, index, start, end - start, ids[start * _ID_BYTES : end * _ID_BYTES]
        )


def _build_sequence_batches(
    pool: Sequence[_Piece], capacity: int
) -> Iterator[pa.RecordBatch]:
    bins = pack_minimum_slack_bins([piece.length for piece in pool], capacity)
    for start in range(0, len(bins), _SEQUENCES_PER_BATCH):
        batch_bins = bins[start : start + _SEQUENCES_PER_BATCH]
        rows = [
            _build_sequence([pool[index] for index in indices])
            for indices in batch_bins
        ]
        yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)


def _build_sequence(pieces: Sequence[_Piece]) -> dict:
    placements, offset = [], 0
    for piece in pieces:
        placements.append(
            (piece.doc_id, piece.piece, piece.start, piece.length, offset)
        )
        offset += piece.length
    input_ids = b"".join(piece.ids for piece in pieces)
    return {"n_tokens": offset, "input_ids": input_ids, "pieces": placements}
