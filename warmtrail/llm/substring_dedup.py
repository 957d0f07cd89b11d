"""Remove long duplicate substrings from a corpus using sharded suffix arrays.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer)
is the smallest hash among its substrings of a fixed, shorter length, so equal windows have equal
anchors. A window with a unique anchor cannot be a duplicate. All other windows are extracted as
*excerpts* and sharded so that equal anchors are co-located, and each shard's suffix array finds the
actual duplicates. Anchors are only used for partitioning: a hash collision costs time, but cannot
change the result.

The same suffix arrays also find *passages*: shorter windows shared by several documents. A long
window is routed with the short window that is its prefix, unless their group is oversized.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from warmtrail.functions.sql import Sql, columns
from warmtrail.llm.batches import (
    SLICE_BYTES,
    bytes_and_bounds,
    concat_ranges,
    run_starts,
    slice_text_batches,
)
from warmtrail.llm.rows import TEXT_BYTES, row_key
from warmtrail.llm.suffix_array import compute_lcp_array, sort_suffixes
from warmtrail.operators.joins import (
    prefiltered_join,
    join_one,
    lookup_join,
    prefilter_by_keys,
)
from warmtrail.session import get_shuffle_partitions
from warmtrail.sources.scratch import as_table

_SHARD_BYTES = 2**18
_TASK_BYTES = 2**22
_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_PASSAGES_TYPE = "array<struct<start: bigint, end: bigint, n_words: bigint>>"

# Metadata carried with each text or excerpt: how many of its leading offsets start a window that
# it owns, its occurrence count, and the min and max hash of the documents that contain it.
_WINDOW_COLUMNS = ("long_windows", "short_windows")
_OCCURRENCE_COLUMNS = ("copies", "first_holder", "last_holder")


class _Routing(NamedTuple):
    """Parameters for partitioning windows of ``long`` and ``short`` bytes into groups.

    Attributes:
        level: Refinement level. At 0, anchors are grouped by the first text that contains them, so
            a duplicated passage is shuffled as one excerpt. At higher levels each anchor is its own
            group, and the hashed substrings get progressively longer.
    """

    long: int
    short: int
    level: int = 0

    def slack(self, length: int) -> int:
        """Return the difference in length between a window and its hashed substrings."""
        return length * 3 // 4 // 8 ** max(self.level - 1, 0)

    def finer(self) -> "_Routing | None":
        """Return a routing with smaller groups, or None once groups hold only identical windows."""
        is_last = self.level > 0 and self.slack(self.long) == 0
        return None if is_last else self._replace(level=self.level + 1)


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 400,
    passage_length: int | None = None,
    group_bytes: int = 2**19,
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, spans, kept, passages``.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes that also
    occurs at another position, in the same or another document, overlapping or not. All occurrences
    are removed. ``spans`` are the maximal removed byte ranges, with exclusive ends. ``kept`` is
    binary because a removal may split a multi-byte character.

    ``passages`` are only reported and do not affect removal. They are the maximal byte ranges, with
    word counts, covered by substrings of ``passage_length`` bytes that also occur in a document
    with a different id or text. That length defaults to half of ``length`` and cannot exceed it.

    Identical excerpts are pre-aggregated before the shuffle. A group whose distinct excerpts exceed
    ``group_bytes`` is repartitioned using longer anchors, so no task holds an oversized group.

    Null texts are treated as empty. Very long texts are searched in chunks, without truncation.
    Every input row produces an output row. Rows with a null or duplicate id are treated as separate
    documents, so identical rows count as duplicates of each other. Empty input returns no rows.
    Other columns are ignored.
    """
    routing = _Routing(length, passage_length or -(-length // 2))
    if not 0 < routing.short <= length:
        raise ValueError(
            f"the passage length must be from 1 to {length}, not {routing.short}"
        )
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES} AS bytes")
    texts = texts.selectExpr("*", f"{row_key(texts)} AS text_key")
    full_texts = texts.selectExpr(
        "text_key",
        "bytes",
        *(
            f"length(bytes) - {size - 1} AS {name}"
            for name, size in zip(_WINDOW_COLUMNS, routing)
        ),
        "1L AS copies",
        *(f"xxhash64(text_key) AS {name}" for name in _OCCURRENCE_COLUMNS[1:]),
    )
    duplicates = as_table(
        _find_duplicate_spans(full_texts, routing, group_bytes), "repeats"
    )
    with_spans = prefiltered_join(texts, duplicates, ["text_key"]).selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
        "coalesce(shared, array()) AS shared",
        "bytes",
    )
    schema = f"doc_id bigint, n_bytes bigint, spans {_SPANS_TYPE}, kept binary, passages {_PASSAGES_TYPE}"
    return with_spans.mapInArrow(_remove_spans, schema)


def _find_duplicate_spans(
    texts: DataFrame, routing: _Routing, group_bytes: int
) -> DataFrame:
    """Find the maximal spans covered by duplicate long windows and by shared short windows.

    Returns the columns ``text_key, spans, shared``.
    """
    excerpts = as_table(_extract_candidate_excerpts(texts, routing), "excerpts")
    shards = as_table(
        _assign_shards(excerpts, group_bytes if routing.finer() else None), "shards"
    )
    oversized_count, sharded_bytes = shards.selectExpr(
        "count_if(shard IS NULL)",
        "coalesce(sum(size) FILTER (WHERE shard IS NOT NULL), 0)",
    ).first()
    occurrence_aggs = "sum(copies)", "min(first_holder)", "max(last_holder)"
    aggregated = (
        lookup_join(excerpts, shards.drop("size"), ["group"], "inner")
        .groupBy("shard", "excerpt_key", "bytes", *_WINDOW_COLUMNS)
        .agg(*columns(*map("{} AS {}".format, occurrence_aggs, _OCCURRENCE_COLUMNS)))
    )
    # Suffix sorting costs far more per byte than Spark's automatic partition sizing assumes.
    task_count = max(
        get_shuffle_partitions(texts.sparkSession), sharded_bytes // _TASK_BYTES
    )
    sharded = (
        aggregated.filter("shard IS NOT NULL")
        .repartition(task_count, "shard")
        .groupBy("shard")
    )
    schema = f"excerpt_key binary, spans {_SPANS_TYPE}, shared {_SPANS_TYPE}"
    duplicates = sharded.applyInArrow(
        lambda shard: _find_duplicates_in_shard(shard, routing), schema
    )
    duplicates = as_table(duplicates, "excerpt-repeats")
    if oversized_count:
        oversized = as_table(
            _split_by_window_length(aggregated.filter("shard IS NULL"), routing),
            "crowded-excerpts",
        )
        finer_spans = _find_duplicate_spans(oversized, routing.finer(), group_bytes)
        duplicates = duplicates.union(
            finer_spans.selectExpr("substring(text_key, 2)", "spans", "shared")
        )

    def collect_spans(name: str) -> Sql:
        shifted = "struct(it.start + start AS start, it.end + start AS end)"
        return f"flatten(collect_set(transform({name}, it -> {shifted}))) AS {name}"

    with_offsets = join_one(
        excerpts.select("excerpt_key", "text_key", "start"), duplicates, ["excerpt_key"]
    )
    text_spans = with_offsets.groupBy("text_key").agg(
        *columns(collect_spans("spans"), collect_spans("shared"))
    )
    return _merge_spans(_merge_spans(text_spans, "spans"), "shared")


def _assign_shards(excerpts: DataFrame, group_bytes: int | None) -> DataFrame:
    """Pack groups into shards of roughly equal size and return ``group, size, shard``.

    Oversized groups get a null shard.
    """
    distinct = excerpts.select("group", "excerpt_key", "size").distinct()
    groups = distinct.groupBy("group").agg(*columns("sum(size) AS size"))
    within_limit = f"size <= {group_bytes}" if group_bytes else "true"
    bucket = f"pmod(group, {get_shuffle_partitions(excerpts.sparkSession)})"
    byte_offset = f"sum(IF({within_limit}, size, 0)) OVER (PARTITION BY {bucket} ORDER BY size DESC, group) - size"
    shard_expr = f"IF({within_limit}, xxhash64({bucket}, ({byte_offset}) DIV {_SHARD_BYTES}), NULL) AS shard"
    return groups.selectExpr("*", shard_expr)


def _split_by_window_length(excerpts: DataFrame, routing: _Routing) -> DataFrame:
    """Split each excerpt into one text for its long windows and one for its short windows."""
    stack_expr = f"""stack(2,
        X'00' || excerpt_key, long_windows, 0, long_windows + {routing.long - 1},
        X'01' || excerpt_key, 0, short_windows, short_windows + {routing.short - 1}
    ) AS (text_key, long_windows, short_windows, size)"""
    return (
        excerpts.selectExpr("bytes", *_OCCURRENCE_COLUMNS, stack_expr)
        .filter("long_windows + short_windows > 0")
        .selectExpr(
            "text_key",
            "substring(bytes, 1, size) AS bytes",
            *_WINDOW_COLUMNS,
            *_OCCURRENCE_COLUMNS,
        )
    )


def _merge_spans(texts: DataFrame, column: str) -> DataFrame:
    """Sort the spans in a column and merge those that overlap or are adjacent."""
    merge_expr = """zip_with(
        filter(starts, (start, place) -> (start <= get(ends, place - 1)) IS NOT TRUE),
        filter(ends, (end, place) -> (get(starts, place + 1) <= end) IS NOT TRUE),
        (start, end) -> named_struct('start', start, 'end', end))"""
    bounds = (
        f"sort_array({column}.start) AS starts",
        f"sort_array({column}.end) AS ends",
    )
    with_bounds = texts.selectExpr(f"* EXCEPT ({column})", *bounds)
    return with_bounds.selectExpr(
        "* EXCEPT (starts, ends)", f"{merge_expr} AS {column}"
    )


def _extract_candidate_excerpts(texts: DataFrame, routing: _Routing) -> DataFrame:
    """Extract runs of windows with recurring anchors. Each window belongs to at most one excerpt."""
    schema = "text_key binary, uses bigint, anchor bigint, start int, end int"
    runs = as_table(
        texts.mapInArrow(partial(_find_anchor_runs, routing=routing), schema), "anchors"
    )
    group_expr = "min(anchor)" if routing.level else "min(xxhash64(text_key))"
    anchors = runs.groupBy("anchor").agg(
        *columns(f"{group_expr} AS group", "sum(uses) AS uses")
    )
    recurring = join_one(runs.drop("uses"), anchors.filter("uses > 1"), ["anchor"])
    candidates = recurring.groupBy("text_key").agg(
        *columns("sort_array(collect_set(struct(start, end, group))) AS runs")
    )
    if routing.level:
        with_runs = texts.join(candidates, "text_key")
    else:
        candidates = as_table(
            candidates.selectExpr("text_key", f"{_merge_adjacent_runs()} AS runs"),
            "wanted-runs",
        )
        with_runs = join_one(
            prefilter_by_keys(texts, candidates.select("text_key")),
            candidates,
            ["text_key"],
        )
    schema = f"""text_key binary, {", ".join(f"{name} bigint" for name in _OCCURRENCE_COLUMNS)},
        group bigint, start int, long_windows int, short_windows int, bytes binary"""
    excerpts = with_runs.mapInArrow(partial(_copy_excerpts, routing=routing), schema)
    content = "binary(concat(long_windows, ':', short_windows, ':')) || bytes"
    digest = f"substring(unhex(sha2({content}, 256)), 1, 16)"
    return excerpts.selectExpr("*", "length(bytes) AS size", f"{digest} AS excerpt_key")


def _merge_adjacent_runs() -> Sql:
    """Build a SQL expression that merges contiguous ``runs`` belonging to the same group."""

    def has_boundary_after(index: Sql) -> Sql:
        run = f"get(runs, {index})"
        next_run = f"get(runs, {index} + 1)"
        return f"({run}.group = {next_run}.group AND {run}.end = {next_run}.start) IS NOT TRUE"

    return f"""zip_with(
        filter(runs, (run, place) -> {has_boundary_after("place - 1")}),
        filter(runs, (run, place) -> {has_boundary_after("place")}),
        (head, tail) -> struct(head.start AS start, tail.end AS end, head.group AS group))"""


def _find_anchor_runs(
    batches: Iterable[pa.RecordBatch], routing: _Routing
) -> Iterator[pa.RecordBatch]:
    """Yield the start and end of each run of windows that share an anchor.

    Uses a text's short windows if it has any, and its long windows otherwise.
    """
    for batch in slice_text_batches(batches, "bytes"):
        has_short = batch["short_windows"].to_numpy() > 0
        for mask, length in ((has_short, routing.short), (~has_short, routing.long)):
            for chunks in _iter_text_chunks(batch.filter(mask), length):
                yield _find_runs_in_slice(chunks, length, routing.slack(length))


def _find_runs_in_slice(
    chunks: pa.RecordBatch, length: int, slack: int
) -> pa.RecordBatch:
    """Find the anchor runs in one slice, splitting them into runs of at most ``length`` windows."""
    data, bounds = bytes_and_bounds(chunks["bytes"])
    starts, ends = bounds[:-1], bounds[1:]
    hashes = _rolling_hashes(data, length - slack)
    anchors = _sliding_minimum(hashes, slack + 1)
    splits = np.unique(np.concatenate([run_starts(anchors), starts, ends - length + 1]))
    run_counts = -(-np.diff(splits) // length)
    splits = np.append(
        np.repeat(splits[:-1], run_counts) + concat_ranges(run_counts) * length,
        splits[-1],
    )
    rows = np.searchsorted(ends, splits[:-1], "right")
    in_bounds = splits[:-1] + length <= ends[rows]
    rows = rows[in_bounds]
    run_start = splits[:-1][in_bounds]
    run_end = splits[1:][in_bounds]
    # In periodic text, one run can contain its anchor several times and so duplicate itself.
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    occurrences = sorted_hashes.searchsorted(
        anchors[run_start], "right"
    ) - sorted_hashes.searchsorted(anchors[run_start])
    base_offset = (starts - chunks["start"].to_numpy())[rows]
    return pa.record_batch(
        {
            "text_key": chunks["text_key"].take(rows),
            "uses": chunks["copies"].to_numpy()[rows] * occurrences,
            "anchor": anchors[run_start].view(np.int64),
            "start": (run_start - base_offset).astype(np.int32),
            "end": (run_end - base_offset).astype(np.int32),
        }
    )


def _iter_text_chunks(batch: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield bounded slices covering all windows, splitting long texts into overlapping chunks."""
    chunks = [
        (row, start, text[start : start + SLICE_BYTES + length - 1])
        for row, text in enumerate(batch["bytes"].to_pylist())
        for start in range(0, len(text) - length + 1, SLICE_BYTES)
    ]
    if chunks:
        rows, starts, texts = map(pa.array, zip(*chunks))
        metadata = batch.drop_columns("bytes").take(rows).append_column("start", starts)
        yield from slice_text_batches([metadata.append_column("bytes", texts)], "bytes")


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash, modulo 2**64, of every ``width`` consecutive bytes."""
    powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    inverses = np.cumprod(np.full(len(data), pow(_HASH_BASE, -1, 2**64), np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers, out=sums[1:])
    return (
        (sums[width:] - sums[:-width])
        * inverses[: len(sums) - width]
        * np.uint64(_HASH_BASE)
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _copy_excerpts(
    batches: Iterable[pa.RecordBatch], routing: _Routing
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, "bytes"):
        texts = batch["bytes"].to_pylist()
        rows = np.repeat(np.arange(len(texts)), batch["runs"].value_lengths())
        start, end, group = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        long_end, short_end = (batch[name].to_numpy()[rows] for name in _WINDOW_COLUMNS)
        if routing.level == 0:
            # A long window can only be a duplicate if all its short windows are candidates.
            is_contiguous = np.append(
                (end[:-1] == start[1:]) & (rows[:-1] == rows[1:]), False
            )
            last_runs = np.flatnonzero(~is_contiguous)
            contiguous_end = np.repeat(end[last_runs], np.diff(last_runs, prepend=-1))
            long_end = contiguous_end - (routing.long - routing.short)
        window_counts = [
            np.clip(limit, start, end) - start for limit in (long_end, short_end)
        ]
        sizes = (
            (count + length - 1) * (count > 0)
            for count, length in zip(window_counts, routing)
        )
        bounds = zip(
            rows.tolist(), start.tolist(), (start + np.maximum(*sizes)).tolist()
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(rows)
                    for name in ("text_key", *_OCCURRENCE_COLUMNS)
                },
                "group": group,
                "start": start,
                **dict(zip(_WINDOW_COLUMNS, window_counts)),
                "bytes": [
                    texts[row][byte_start:byte_end]
                    for row, byte_start, byte_end in bounds
                ],
            }
        )


def _find_duplicates_in_shard(shard: pa.Table, routing: _Routing) -> pa.Table:
    """Find the duplicate and shared spans of each excerpt in a shard.

    Equal windows are adjacent in the suffix array, with a common prefix of at least their length.
    """
    data, bounds = bytes_and_bounds(shard["bytes"].combine_chunks())
    suffixes = sort_suffixes(data, routing.long)
    lcp = compute_lcp_array(data, suffixes, routing.long)
    excerpt_rows = np.repeat(np.arange(len(shard)), np.diff(bounds))[suffixes]
    offsets = suffixes - bounds[excerpt_rows]
    copies, min_doc_hash, max_doc_hash = (
        shard[name].to_numpy() for name in _OCCURRENCE_COLUMNS
    )

    def is_duplicate(rows: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(copies[rows], group_starts) > 1

    def is_shared(rows: np.ndarray, group_starts: np.ndarray) -> np.ndarray:
        group_min = np.minimum.reduceat(min_doc_hash[rows], group_starts)
        return group_min != np.maximum.reduceat(max_doc_hash[rows], group_starts)

    span_arrays = []
    for name, length, predicate in zip(
        _WINDOW_COLUMNS, routing, (is_duplicate, is_shared)
    ):
        is_owned = offsets < shard[name].to_numpy()[excerpt_rows]
        group_starts = run_starts(np.cumsum(lcp < length)[is_owned])
        is_match = np.repeat(
            predicate(excerpt_rows[is_owned], group_starts),
            np.diff(group_starts, append=is_owned.sum()),
        )
        span_arrays.append(
            _windows_to_spans(np.sort(suffixes[is_owned][is_match]), length, bounds)
        )
    has_spans = sum(spans.value_lengths().to_numpy() for spans in span_arrays) > 0
    names = ["excerpt_key", "spans", "shared"]
    return pa.table(
        [shard["excerpt_key"].combine_chunks(), *span_arrays], names
    ).filter(has_spans)


def _windows_to_spans(
    window_starts: np.ndarray, length: int, bounds: np.ndarray
) -> pa.Array:
    """Merge sorted windows into byte spans, returning one list per excerpt."""
    # Windows from different excerpts start at least a window apart, so no span crosses excerpts.
    first = window_starts[np.diff(window_starts, prepend=-length) >= length]
    last = window_starts[np.diff(window_starts, append=bounds[-1]) >= length]
    base_offset = bounds[np.searchsorted(bounds, first, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [first - base_offset, last + length - base_offset], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(first, bounds).astype(np.int32), spans
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    passage_type = pa.struct(dict.fromkeys(["start", "end", "n_words"], pa.int64()))
    for batch in slice_text_batches(batches, "bytes"):
        deduplicated, passages, input_columns = [], [], ["bytes", "spans", "shared"]
        for text, spans, shared in zip(
            *(batch[name].to_pylist() for name in input_columns)
        ):
            bounds = [
                0,
                *(bound for span in spans for bound in span.values()),
                len(text),
            ]
            deduplicated.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
            ranges = map(dict.values, shared)
            passages.append(
                [(start, end, len(text[start:end].split())) for start, end in ranges]
            )
        result = batch.drop_columns(["bytes", "shared"])
        result = result.append_column("kept", pa.array(deduplicated, pa.binary()))
        yield result.append_column(
            "passages", pa.array(passages, pa.list_(passage_type))
        )
